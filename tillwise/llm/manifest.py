"""A Merkle tree over the rows of a table, which shows whether a row is still what it was.

Leaves are digests of rows.  The leaves of each group (such as a language) form a
tree, and the roots of the groups another one above them.  A parent's digest is
that of its children's, as hexadecimal text.  One such digest fills one block of
SHA-256, so the hash state between two children is just eight numbers.  Each parent
keeps the state before each of its children.  To see what root a changed row leads
to, its parent's hash resumes there: with the new digest and the siblings to its
right, but without those to its left.

Trees are kept in pages of a few levels, which are built and searched in Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import stored
from tillwise.operators.ranking import global_rank

FAN_OUT = 2
#: Levels of a page; with two children each, it has up to 4096 leaves.
LEVELS = 12

RECORDED = ("doc_id", "source", "lang", "n_chars", "text")


# ---------------------------------------------------------------- hash states

_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, int(n ** 0.5) + 1))]
#: SHA-256's start and constants: fractions of the first primes' square and cube roots.
_START = np.array([int(p ** 0.5 % 1 * 2 ** 32) for p in _PRIMES[:8]], np.uint32)[:, None]
_ADDED = np.array([int(p ** (1 / 3) % 1 * 2 ** 32) for p in _PRIMES], np.uint32)
#: Two bytes as four hexadecimal digits.
_HEX = np.frombuffer("".join(f"{i:04x}" for i in range(1 << 16)).encode(), ">u4").astype(np.uint32)


def _turned(x: np.ndarray, *by: int) -> np.ndarray:
    """XOR of ``x`` with its bits turned right by each of three counts."""
    a, b, c = (x >> np.uint32(n) | x << np.uint32(32 - n) for n in by)
    return a ^ b ^ c


def advance(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256 states (8, n) after one more block (16, n) each."""
    words = list(np.broadcast_to(block, (16, state.shape[1])))
    for i in range(16, 64):
        x, y = words[i - 15], words[i - 2]
        x = (x >> np.uint32(7) | x << np.uint32(25)) ^ (x >> np.uint32(18) | x << np.uint32(14)) ^ x >> np.uint32(3)
        y = (y >> np.uint32(17) | y << np.uint32(15)) ^ (y >> np.uint32(19) | y << np.uint32(13)) ^ y >> np.uint32(10)
        words.append(words[i - 16] + x + words[i - 7] + y)
    a, b, c, d, e, f, g, h = state
    for word, added in zip(words, _ADDED):
        new = h + _turned(e, 6, 11, 25) + (g ^ e & (f ^ g)) + added + word
        a, b, c, d, e, f, g, h = new + _turned(a, 2, 13, 22) + (a & b | c & (a | b)), a, b, c, d + new, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def _with_digest(state: np.ndarray, digest: np.ndarray, where: np.ndarray | bool = True) -> np.ndarray:
    """States after the hexadecimal text of a digest (8, n), which is one block."""
    text = np.stack([_HEX[digest >> np.uint32(16)], _HEX[digest & np.uint32(0xFFFF)]], axis=1).reshape(16, -1)
    return np.where(where, advance(state, text), state)


def _finished(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests of messages that so far had ``blocks`` whole blocks each."""
    end = np.zeros((16, state.shape[1]), np.uint32)
    end[0] = 1 << 31
    end[15] = 512 * blocks
    return advance(state, end)


def _numbers(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), ">u4").reshape(-1, 8).T.astype(np.uint32)


def _bytes(digests: np.ndarray) -> list[bytes]:
    raw = digests.T.astype(">u4").tobytes()
    return [raw[i:i + 32] for i in range(0, len(raw), 32)]


# ---------------------------------------------------------------- pages

class _Page:
    """The lowest ``height`` levels above some leaves: every digest, and each parent's state before each child."""

    def __init__(self, fan_out: int, leaves: np.ndarray, height: int, states: bytes | None = None) -> None:
        self.fan_out, self.digests, self.states = fan_out, [leaves], []
        kept = None if states is None else np.frombuffer(states, np.uint32)
        for _ in range(height):
            below = self.digests[-1]
            parents = -(-below.shape[1] // fan_out)
            if kept is not None:
                size = 8 * parents * (fan_out + 1)
                self.states.append(kept[:size].reshape(fan_out + 1, 8, parents))
                kept = kept[size:]
            else:
                state = np.repeat(_START, parents, axis=1)
                before = []
                for slot in range(fan_out):
                    before.append(state)
                    child = np.arange(parents) * fan_out + slot
                    state = _with_digest(state, below[:, np.minimum(child, below.shape[1] - 1)], child < below.shape[1])
                self.states.append(np.stack([*before, _finished(state, self._children(len(self.states)))]))
            self.digests.append(self.states[-1][fan_out])

    def _children(self, level: int) -> np.ndarray:
        """How many children each parent above ``level`` has."""
        below = self.digests[level].shape[1]
        return np.minimum(self.fan_out, below - np.arange(0, below, self.fan_out))

    def steps(self, leaf: int) -> list[dict]:
        """The way from a leaf to the top: the state before it, and its siblings to the left and right."""
        way = []
        for level, states in enumerate(self.states):
            parent, slot = divmod(leaf, self.fan_out)
            run = _bytes(self.digests[level][:, parent * self.fan_out:(parent + 1) * self.fan_out])
            way.append({"state": states[slot, :, parent].tobytes(), "left": run[:slot], "right": run[slot + 1:]})
            leaf = parent
        return way


class _Fold:
    """Changed leaves on their way up, with the digest of all siblings they have passed."""

    def __init__(self, digests: np.ndarray) -> None:
        self.digests = digests
        self._proof = np.repeat(_START, digests.shape[1], axis=1)
        self._passed = np.zeros(digests.shape[1], np.int64)

    def _pass(self, sibling: np.ndarray, where: np.ndarray | bool = True) -> None:
        self._proof = _with_digest(self._proof, sibling, where)
        self._passed += where

    def through(self, page: _Page, place: np.ndarray) -> None:
        """Go up a page from the leaves at ``place``."""
        for level, states in enumerate(page.states):
            below, fan_out = page.digests[level], page.fan_out
            parent, slot = place // fan_out, place % fan_out
            state = _with_digest(states[slot, :, parent].T, self.digests)
            for other in range(fan_out):
                child = parent * fan_out + other
                there = (other != slot) & (child < below.shape[1])
                sibling = below[:, np.minimum(child, below.shape[1] - 1)]
                self._pass(sibling, there)
                if other:
                    state = _with_digest(state, sibling, there & (other > slot))
            self.digests = _finished(state, page._children(level)[parent])
            place = parent

    def along(self, way: list[dict]) -> None:
        """Take the same steps with all."""
        many = self.digests.shape[1]
        for step in way:
            state = np.repeat(np.frombuffer(step["state"], np.uint32)[:, None], many, axis=1)
            state = _with_digest(state, self.digests)
            for side in ("left", "right"):
                for raw in step[side]:
                    sibling = np.repeat(np.frombuffer(raw, ">u4").astype(np.uint32)[:, None], many, axis=1)
                    self._pass(sibling)
                    if side == "right":
                        state = _with_digest(state, sibling)
            children = len(step["left"]) + 1 + len(step["right"])
            self.digests = _finished(state, np.full(many, children))

    def proof(self) -> np.ndarray:
        return _finished(self._proof, self._passed)


# ---------------------------------------------------------------- trees in Spark

_WAY = "array<struct<state:binary,left:array<binary>,right:array<binary>>>"


@dataclass
class _Forest:
    """Trees of (tree, place, digest) nodes; ``rounds`` hold their pages from the leaves up, ``roots`` their tops."""

    rounds: list[DataFrame]
    roots: DataFrame
    fan_out: int
    levels: int


def _grow(nodes: DataFrame, fan_out: int, levels: int) -> _Forest:
    """Build the trees over ``nodes`` (tree, place from 0, digest, n), where n is the tree's number of nodes."""
    size = fan_out ** levels

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, place, n = (rows[c][0].as_py() for c in ("tree", "place", "n"))
        height, covered = 0, 1
        while covered < min(n, size):
            height, covered = height + 1, covered * fan_out
        page = _Page(fan_out, _numbers(rows["digest"]), height)
        return pa.table({"tree": [tree], "place": [place // size], "n": [-(-n // size)], "height": [height],
                         "leaves": [page.digests[0].tobytes()], "states": [b"".join(s.tobytes() for s in page.states)],
                         "digest": _bytes(page.digests[-1])})

    rounds, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while not rounds or most > 1:
        by_page = nodes.withColumn("page", F.floor(F.col("place") / size))
        pages = stored(by_page.groupBy("tree", "page").applyInArrow(
            build, "tree string, place long, n long, height long, leaves binary, states binary, digest binary"), "tree_pages")
        rounds.append(pages)
        nodes, most = pages.select("tree", "place", "digest", "n"), -(-most // size)
    return _Forest(rounds, nodes.select("tree", "digest"), fan_out, levels)


def _opened(row: dict, fan_out: int) -> _Page:
    return _Page(fan_out, np.frombuffer(row["leaves"], np.uint32).reshape(8, -1), row["height"], row["states"])


def _ways(forest: _Forest, rounds: list[DataFrame], ways: DataFrame) -> DataFrame:
    """(tree, place, way): how the leaves of the lowest of ``rounds`` reach the top, from how the uppermost's roots do."""
    fan_out, size = forest.fan_out, forest.fan_out ** forest.levels

    def down(batches):
        for batch in batches:
            for row in batch.to_pylist():
                page = _opened(row, fan_out)
                many = page.digests[0].shape[1]
                yield pa.RecordBatch.from_pylist(
                    [{"tree": row["tree"], "place": row["place"] * size + i, "way": page.steps(i) + row["way"]}
                     for i in range(many)], schema=_way_schema())

    for pages in reversed(rounds):
        ways = stored(pages.join(ways, ["tree", "place"]).select("tree", "place", "height", "leaves", "states", "way")
                      .mapInArrow(down, f"tree string, place long, way {_WAY}"), "tree_ways")
    return ways


def _way_schema() -> pa.Schema:
    step = pa.struct([("state", pa.binary()), ("left", pa.list_(pa.binary())), ("right", pa.list_(pa.binary()))])
    return pa.schema([("tree", pa.string()), ("place", pa.int64()), ("way", pa.list_(step))])


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its size in bytes, a colon and its text; a minus sign for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def check_rows(rows: DataFrame, found: dict[str, str], recorded: tuple[str, ...] = RECORDED, id_col: str = "doc_id",
               group_col: str = "lang", fan_out: int = FAN_OUT, levels: int = LEVELS) -> DataFrame:
    """Build the tree over the ``recorded`` columns of ``rows``, and see whether each row as it is now leads to its root.

    ``found`` names, for a recorded column, the one with its value as it is now.
    Result, a row for each of ``rows``: the id, ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof_sha256`` (digest of all siblings on its way, level by level and
    from left to right), ``folded_root`` (what the values found lead to) and ``verified``.
    Leaves stand in order of id, null first, and then of digest; groups in order of
    their names' bytes, null first.  Repeated rows are leaves of their own.  An empty
    table gives an empty result.  Other columns are left out.
    """
    leaves = rows.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        row_digest([F.col(c) for c in recorded]).alias("leaf"),
        row_digest([F.col(found.get(c, c)) for c in recorded]).alias("now"))
    placed = global_rank(leaves, [("id", True), ("leaf", True), ("now", True)], partition_by=("tree",), rank_col="place")
    counts = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    nodes = placed.join(counts, "tree").select("tree", (F.col("place") - 1).alias("place"), F.unhex("leaf").alias("digest"), "n")
    groups = _grow(nodes, fan_out, levels)

    ordered = global_rank(groups.roots, [("tree", True)], rank_col="place").withColumn("place", F.col("place") - 1)
    many = ordered.count()
    top = _grow(ordered.select(F.lit("").alias("tree"), "place", "digest", F.lit(many).cast("long").alias("n")), fan_out, levels)
    root = top.roots.select(F.col("digest").alias("root"))
    start = top.roots.select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(_WAY).alias("way"))
    ways = _ways(top, top.rounds, start).select("place", "way").join(ordered, "place")
    ways = _ways(groups, groups.rounds[1:], ways.select("tree", F.lit(0).cast("long").alias("place"), "way"))
    pages = (groups.rounds[0].drop("digest").join(ways, ["tree", "place"])
             .join(groups.roots.withColumnRenamed("digest", "subroot"), "tree").crossJoin(F.broadcast(root)))  # one row

    def fold(changed: pa.Table, page: pa.Table) -> pa.Table:
        row = page.to_pylist()[0]
        up = _Fold(_numbers(changed["now"]))
        up.through(_opened(row, fan_out), changed["place"].to_numpy() % size)
        up.along(row["way"])
        same = pa.array([row["subroot"]] * changed.num_rows), pa.array([row["root"]] * changed.num_rows)
        return pa.table([changed["id"], changed["leaf"], *same, pa.array(_bytes(up.proof())), pa.array(_bytes(up.digests))],
                        ["id", "leaf", "subroot", "root", "proof", "folded"])

    size = fan_out ** levels
    kind = leaves.schema["id"].dataType.simpleString()
    checked = (placed.select("tree", F.floor((F.col("place") - 1) / size).alias("page"), (F.col("place") - 1).alias("place"),
                             "id", "leaf", F.unhex("now").alias("now")).groupBy("tree", "page")
               .cogroup(pages.withColumnRenamed("place", "page").groupBy("tree", "page"))
               .applyInArrow(fold, f"id {kind}, leaf string, subroot binary, root binary, proof binary, folded binary"))
    return checked.select(
        F.col("id").alias(id_col), "leaf", *[F.lower(F.hex(c)).alias(name) for c, name in
                                             [("subroot", "subroot"), ("root", "root"), ("proof", "proof_sha256"),
                                              ("folded", "folded_root")]],
        (F.col("folded") == F.col("root")).alias("verified"))

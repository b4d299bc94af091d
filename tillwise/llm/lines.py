"""Find lines that repeat an earlier line of the corpus, exactly or within a few edits.

Two lines within k edits of each other agree in at least one of k + 1 segments of
the shorter, up to a small shift.  So each line is indexed under its segments and
its length, and looks up the substrings that a longer line could share with them.
Lines that meet under a key and have nearly the same characters are compared with a
banded bit-parallel edit distance.  Where too many meet under one key, all that they
share is cut out and the rest is split again.

A line is repeated if a line before it, by document id and place, is near
enough, whether or not that one is repeated itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import stored
from tillwise.llm.text_arrays import SubstringHashes, chunks, mixed

MOST_EDITS = 2
#: Shorter lines repeat only if they are equal: in "Page 7", a few edits are all there is.
LEAST_CHARACTERS = 20
#: Lines that are compared under one key; more are split further.
MOST_TOGETHER = 2048
#: Kinds of characters that are counted to rule out pairs; from so many lines on it pays.
KINDS, LEAST_COUNTED = 24, 24

_ROW = "line long, indexed boolean"


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions or substitutions turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > most:
        return False
    if a == b:
        return True
    start = _shared(a, b)
    a, b = a[start:], b[start:]
    end = _shared(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    # Bit i of reached[e]: the first i characters of a and those of b so far are at most e edits apart.
    reached = [(2 << e) - 1 for e in range(most + 1)]
    for j, c in enumerate(b, 1):
        here = places.get(c, 0)
        band = ((2 << 2 * most) - 1) << j >> most  # no more than ``most`` places off
        before, reached[0] = reached[0], (reached[0] & here) << 1 & band
        for e in range(1, most + 1):
            now = ((reached[e] & here) << 1 | before | before << 1 | reached[e - 1] << 1) & band
            before, reached[e] = reached[e], now
        if not reached[most]:
            return False
    return bool(reached[most] >> len(a) & 1)


def _shared(a: str, b: str) -> int:
    """Length of the common start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters as numbers, and the offsets counted in characters."""
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), first[offsets]


def _lines(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number, start and end of every line with a word in it."""
    breaks = np.flatnonzero(codes == 10)
    text = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    texts = np.concatenate([np.arange(len(offsets) - 1), text])
    order = np.lexsort([starts, texts])
    starts, texts = starts[order], texts[order]
    last = np.append(texts[1:] != texts[:-1], True)[:len(texts)]
    ends = np.where(last, offsets[texts + 1], np.append(starts[1:], 0)[:len(starts)] - 1)
    number = np.arange(len(texts)) - np.searchsorted(texts, texts)
    solid = np.concatenate([[0], np.cumsum((codes != 32) & ((codes < 9) | (codes > 13)))])
    filled = solid[ends] > solid[starts]
    return texts[filled], number[filled], starts[filled], ends[filled]


def segment_keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of strings, as (string, key, indexed, begin, stop) of the substring behind each key.

    For any two strings within ``edits``, some key is among the indexed ones of
    the shorter and among those of the longer.
    """
    hashes = SubstringHashes(codes)
    length, rows = ends - starts, np.arange(len(starts))
    found = []
    for less in range(edits + 1):  # how much shorter the other string is
        other = length - less
        for i in range(edits + 1):
            begin, stop = other * i // (edits + 1), other * (i + 1) // (edits + 1)
            # Edits before the segment shift it by i at most, those after it by what is left of them.
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                fits = (begin + shift >= 0) & (stop + shift <= length) & (other >= 0)
                a, b = (starts + begin + shift)[fits], (starts + stop + shift)[fits]
                key = mixed(hashes.of(a, b) + (other[fits] * 64 + i).astype(np.uint64))
                found.append((rows[fits], key, np.full(len(a), less == 0 and shift == 0), a, b))
    return tuple(np.concatenate(column) for column in zip(*found))


def _meetings(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Those of ``rows`` (key, line, indexed, ...) that meet another line under their key, with ``crowded``."""
    names = ["key", "line", "indexed", *extra]

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, crowded = None, None  # rows of the last key, which may go on; the key if they are already too many
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            key = table["key"].to_numpy()
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if len(key) - last > 4 * MOST_TOGETHER:  # surely crowded, so nothing need wait
                yield from judged(table, crowded, key[-1])
                kept, crowded = None, key[-1]
            else:
                yield from judged(table.slice(0, last), crowded, None)
                rest = table.slice(last).combine_chunks().to_batches()
                kept = rest[0] if rest else None
                crowded = crowded if kept is not None and key[-1] == crowded else None
        if kept is not None:
            yield from judged(pa.Table.from_batches([kept]), crowded, None)

    def judged(table: pa.Table, before: int | None, full: int | None) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        key, line, indexed = (table[c].to_numpy(zero_copy_only=False) for c in names[:3])
        new_key = np.append(True, key[1:] != key[:-1])
        new_line = new_key | np.append(True, line[1:] != line[:-1])
        group = np.cumsum(new_key) - 1
        lines = np.bincount(group, new_line)
        useful = (lines > 1) & (np.bincount(group, indexed) > 0)
        many = lines > MOST_TOGETHER
        for forced in (before, full):
            if forced is not None:
                same = key[new_key] == forced
                useful, many = useful | same, many | same
        keep = useful[group] & (new_line | (len(extra) > 0))
        yield from (table.filter(pa.array(keep)).append_column("crowded", pa.array(many[group][keep]))
                    .combine_chunks().to_batches())

    schema = rows.select(*names).schema.add("crowded", "boolean")
    # An indexed row comes first of those with the same key and line, and stands for them.
    ordered = rows.select(*names).repartition("key").sortWithinPartitions("key", "line", F.desc("indexed"))
    return ordered.mapInArrow(meet, schema)


def _character_counts(texts: list[str]) -> np.ndarray:
    """How often each text has each of ``KINDS`` kinds of characters, modulo 256, as (kind, text)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    return np.bincount(codes % KINDS * len(texts) + row, minlength=KINDS * len(texts)).reshape(KINDS, -1).astype(np.uint8)


def near_an_earlier(texts: list[str], edits: int) -> np.ndarray:
    """Which ``texts`` are within ``edits`` of one before them."""
    near = np.zeros(len(texts), bool)
    if len(texts) < LEAST_COUNTED:
        for i, text in enumerate(texts):
            near[i] = any(within_edits(text, other, edits) for other in texts[:i])
        return near
    counts = _character_counts(texts)
    for first in range(0, len(texts), 256):
        looking = np.arange(first, min(len(texts), first + 256))
        for start in range(0, first + len(looking), 2048):
            stop = min(start + 2048, int(looking[-1]) + 1 if len(looking) else start)
            # An edit changes one count by one, or two.  Sums are modulo 256 too, so a pair may stay that needn't.
            apart = np.zeros((len(looking), max(0, stop - start)), np.uint8)
            for kind in counts:
                gap = kind[looking, None] - kind[None, start:stop]
                apart += np.minimum(gap, -gap)
            for row, other in _by_row(*np.nonzero(apart <= 2 * edits)):
                i = int(looking[row])
                near[i] = any(within_edits(texts[i], texts[start + j], edits) for j in other.tolist() if start + j < i)
            looking = looking[~near[looking]]
    return near


def _by_row(rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The columns of each row, for ascending ``rows``."""
    kinds, first = np.unique(rows, return_index=True)
    return zip(kinds.tolist(), np.split(columns, first[1:])) if len(kinds) else iter(())


def _near_lines(texts: DataFrame, edits: int) -> DataFrame:
    """``line`` of those in ``texts`` (key, line, first, text) that are near an earlier one under the same key."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[int] = []
        for _, rows in groupby(members, key=lambda row: row[0]):
            _, lines, some = zip(*rows)
            found += [lines[i] for i in np.flatnonzero(near_an_earlier(some, edits)).tolist()]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["line"])
                found = []
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["line"])

    return (texts.repartition("key").sortWithinPartitions("key", "first").select("key", "line", "text")
            .mapInArrow(compare, "line long"))


def _without_shared(rows: DataFrame, edits: int) -> DataFrame:
    """(base, line, rest) of crowded ``rows`` (key, line, base, rest), without what all under a key share.

    That is the part which the key stands for, and how all the rests then begin and
    end.  Neither changes the distance of two lines that have their edits elsewhere.
    Of groups that come out alike, one is kept.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "rest"):
                codes, at = _codes(data, offsets)
                old = part.column(0).to_numpy().view(np.uint64)
                base = part.column(2).to_numpy().view(np.uint64)
                row, key, _, begin, stop = segment_keys(codes, at[:-1], at[1:], edits)
                same = mixed(key + base[row]) == old[row]  # at more than one place, if the part repeats
                row, begin, stop = row[same], begin[same], stop[same]
                whole = data.tobytes().decode()
                rests = [whole[a:b] + whole[c:d] for a, b, c, d in
                         zip(at[row].tolist(), begin.tolist(), stop.tolist(), at[row + 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(old[row].view(np.int64)), part.column(1).take(pa.array(row)), pa.array(rests, pa.string())],
                    ["base", "line", "rest"])

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, low, high, back, front, shortest = (c.to_pylist() for c in batch.columns)
            before = [_shared(a, b) for a, b in zip(low, high)]
            after = [min(_shared(a, b), n - m) for a, b, n, m in zip(back, front, shortest, before)]
            yield pa.RecordBatch.from_arrays([pa.array(base, pa.int64()), pa.array(before, pa.int32()), pa.array(after, pa.int32())],
                                             ["base", "before", "after"])

    rests = stored(rows.select("key", "line", "base", "rest").mapInArrow(cut, "base long, line long, rest string").distinct(), "rests")
    back = F.reverse("rest")
    # Texts between the first and the last in order begin as both do.
    shared = rests.groupBy("base").agg(F.min("rest"), F.max("rest"), F.min(back), F.max(back), F.min(F.length("rest"))
                                       ).mapInArrow(ends, "base long, before int, after int")
    left = F.substring("rest", F.col("before") + 1, F.length("rest") - F.col("before") - F.col("after"))
    rests = stored(rests.join(shared, "base").select("base", "line", left.alias("rest")).distinct(), "rests")
    alike = rests.groupBy("base").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("line", "rest")).alias("all"))
    return rests.join(alike.groupBy("n", "all").agg(F.min("base").alias("base")).select("base"), "base", "left_semi")


def _split_further(rests: DataFrame, edits: int) -> DataFrame:
    """New keys for ``rests`` (base, line, rest), each within its base."""
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "rest"):
                codes, at = _codes(data, offsets)
                row, key, indexed, *_ = segment_keys(codes, at[:-1], at[1:], edits)
                base = part.column(0).to_numpy().view(np.uint64)[row]
                rows = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mixed(key + base).view(np.int64)), rows.column(1), pa.array(indexed), rows.column(0), rows.column(2)],
                    ["key", "line", "indexed", "base", "rest"])

    return rests.select("base", "line", "rest").mapInArrow(split, f"key long, {_ROW}, base long, rest string")


def repeated_lines(docs: DataFrame, edits: int = MOST_EDITS, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_key, n_lines and ``repeated``, the numbers of its repeated lines.

    Lines end at line feeds and are numbered from 0; lines without a word never
    repeat.  A null text has no lines.  Of rows equal in id and text, all count
    as the first one does.  ``text_key`` tells rows with one id apart.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")

    def list_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                codes, at = _codes(data, offsets)
                text, number, starts, ends = _lines(codes, at)
                line = SubstringHashes(codes).of(starts, ends)
                check = SubstringHashes(codes ^ (codes >> 3) * 77).of(starts, ends)
                row = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(row), rows.column(1).take(row), pa.array(number.astype(np.int32)),
                     pa.array(line.view(np.int64)), pa.array(check.view(np.int64))],
                    ["doc_id", "text_key", "number", "line", "check"])

    def list_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)  # this task's lines: each is sent once
        for batch in batches:
            for _, data, offsets in chunks(batch):
                codes, at = _codes(data, offsets)
                _, _, starts, ends = _lines(codes, at)
                long = ends - starts >= least
                starts, ends = starts[long], ends[long]
                line, first = np.unique(SubstringHashes(codes).of(starts, ends), return_index=True)
                new = ~np.isin(line, seen)
                seen = np.concatenate([seen, line[new]])
                row, key, indexed, *_ = segment_keys(codes, starts[first[new]], ends[first[new]], edits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mixed(key).view(np.int64)), pa.array(line[new][row].view(np.int64)), pa.array(indexed)],
                    ["key", "line", "indexed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = stored(keyed.mapInArrow(
        list_lines, f"doc_id {kind}, text_key long, number int, line long, check long"), "lines")
    place = F.struct("doc_id", "text_key", "number")
    firsts = places.groupBy("line", "check").agg(F.min(place).alias("first"))

    met = stored(_meetings(keyed.select("text").mapInArrow(list_segments, f"key long, {_ROW}")), "meetings")
    # The texts of the lines that met others, from where each was first seen.
    wanted = met.select("line").distinct().join(firsts, "line").select("line", "first")
    by_text = wanted.groupBy(F.col("first.text_key").alias("text_key")).agg(
        F.collect_set(F.struct("line", "first")).alias("wanted"))
    split = keyed.select("text_key", "text").join(by_text, "text_key").select("wanted", F.split("text", "\n", -1).alias("all"))
    texts = stored(split.select(F.explode(F.transform("wanted", lambda w: F.struct(
        w["line"].alias("line"), w["first"].alias("first"), F.element_at("all", w["first"]["number"] + 1).alias("text")
    ))).alias("w")).select("w.*").dropDuplicates(["line"]), "line_texts")

    near = stored(_near_lines(met.where("not crowded").join(texts, "line"), edits), "near_lines")
    crowded = met.where("crowded").join(texts, "line").select(
        "key", "line", F.lit(0).cast("long").alias("base"), F.col("text").alias("rest"))
    while not crowded.isEmpty():  # every round leaves shorter rests
        met = stored(_meetings(_split_further(_without_shared(crowded, edits), edits), ("base", "rest")), "meetings")
        # A rest can only be split if each segment keeps a character; those just above are needed on both sides.
        compared = met.where(~F.col("crowded") | (F.length("rest") <= 3 * edits))
        near = near.unionByName(stored(_near_lines(
            compared.select("key", "line").distinct().join(texts, "line"), edits), "near_lines"))
        crowded = met.where(F.col("crowded") & (F.length("rest") > 2 * edits)).select("key", "line", "base", "rest").distinct()

    judged = firsts.join(near.distinct().withColumn("near", F.lit(True)), "line", "left")
    repeated = F.coalesce("near", F.lit(False)) | (place != F.col("first"))
    per_text = (places.join(judged, ["line", "check"]).groupBy("doc_id", "text_key")
                .agg(F.count_distinct("number").cast("int").alias("n_lines"),
                     F.array_sort(F.collect_set(F.when(repeated, F.col("number")))).alias("repeated")))
    ids = keyed.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    return (ids.join(per_text, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
            .select(F.col("id").alias("doc_id"), F.col("key").alias("text_key"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_repeated_lines(docs: DataFrame, edits: int = MOST_EDITS, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; every row stays, if need be with an empty text."""
    found = repeated_lines(docs, edits, least).where(F.size("repeated") > 0).select("text_key", "repeated").distinct()
    lines = F.split("row.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.element_at(lines, i + 1)), "\n"))
    # As one column, the rows keep their own names apart from those used here.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), F.struct("*").alias("row"))
    return (rows.join(found, "text_key", "left").select("row", text.alias("kept_text"))
            .select(*[F.col("kept_text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns]))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines with words, how many repeat an earlier line of the corpus, and which."""
    return repeated_lines(docs).select("doc_id", "n_lines", F.size("repeated").alias("n_repeated"), "repeated")

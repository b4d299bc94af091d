"""Approximate nearest neighbours by inner product, with a neighbour graph.

The graph starts from blocks of vectors that random planes put next to each
other.  NN-descent then improves it: neighbours of the same vector are introduced
to each other, and everyone keeps the nearest.  A query walks the graph greedily:
it looks at the neighbours of the nearest vectors found so far, again and again.

Nearness is the angle, which one very long vector can't blur.  Where lengths
differ, each node also keeps those with the largest products: they are much the
same for all vectors of one direction, so neighbours pass them on.

Equal vectors are one node of the graph, so thousands of copies don't crowd out
all others; they are put back in the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import stored

#: Neighbours that each node keeps.
DEGREE = 30
#: Orderings by random planes, and vectors compared at once in each.
ORDERINGS = 8
BLOCK = 4096
#: The graph is finished when a round changes no more than this part of all lists' places.
SETTLED = 0.002
#: Members introduced to each other at once; a node that many are near to has several such parties.
PARTY = 128
INTRODUCED = 8
#: Nodes whose neighbours each step of a search looks at, and those a search keeps until it has looked at all of them.
LOOKED_AT = 60
WIDTH = 100
#: The longest vectors, where every search starts besides its own node: they have large products with many.
ENTRIES = 64

#: Lists by angle have measure 0, those by product measure 1.
_FOUND = "node long, measure int, near array<long>, score array<double>"
_LISTS = f"{_FOUND}, fresh array<boolean>"


def _vectors(column: pa.Array, kind: type) -> np.ndarray:
    """Rows of equal length as a matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1).astype(kind)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before; the first does."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[:len(columns[0])]


def _lists(node: np.ndarray, measure: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Flat rows, those of a node and measure together, as one row for each with a list for each of ``columns``."""
    cuts = np.flatnonzero(_changes(node, measure))
    offsets = pa.array(np.append(cuts, len(node)).astype(np.int32))
    return [pa.array(node[cuts]), pa.array(measure[cuts].astype(np.int32)),
            *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns)]


def _best(rows: Iterable[np.ndarray], most: int) -> list[np.ndarray]:
    """The ``most`` nearest of each node and measure among (node, measure, near, score, fresh), nearest first.

    Of equal pairs, one that isn't fresh stays.
    """
    node, measure, near, score, fresh = rows
    order = np.lexsort([fresh, near, measure, node])
    order = order[_changes(node[order], measure[order], near[order])]
    order = order[np.lexsort([near[order], -score[order], measure[order], node[order]])]
    group = np.cumsum(_changes(node[order], measure[order]))
    order = order[np.arange(len(order)) - np.searchsorted(group, group) < most]
    return [c[order] for c in (node, measure, near, score, fresh)]


def _merged(lists: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of each node's lists (node, measure, near, score, known); what only unknown lists hold is fresh."""
    names = ["node", "measure", "near", "score", "fresh"]

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last node may go on in the next batch
        for batch in batches:
            size = np.diff(batch.column(2).offsets.to_numpy())
            flat = [*(np.repeat(batch.column(i).to_numpy(), size) for i in (0, 1)),
                    *(batch.column(i).flatten().to_numpy() for i in (2, 3)),
                    np.repeat(~batch.column(4).to_numpy(zero_copy_only=False), size)]
            best = _best(flat if kept is None else map(np.concatenate, zip(kept, flat)), most)
            last = best[0] == best[0][-1:]
            yield pa.RecordBatch.from_arrays(_lists(*(c[~last] for c in best)), names)
            kept = [c[last] for c in best]
        if kept is not None:
            yield pa.RecordBatch.from_arrays(_lists(*kept), names)

    return (lists.select("node", "measure", "near", "score", "known").repartition("node").sortWithinPartitions("node")
            .mapInArrow(merge, _LISTS))


def _length() -> Column:
    """Length of ``vector``, in double precision."""
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def build_graph(nodes: DataFrame, degree: int = DEGREE, settled: float = SETTLED, seed: int = 3) -> DataFrame:
    """(node, near) for a stored table of distinct vectors (node, vector): its nearest nodes, nearest first.

    Where lengths differ, a node has a second row: those with the largest products.
    """
    size, count, shortest, longest = nodes.select(
        F.max(F.size("vector")), F.count("node"), F.min(_length()), F.max(_length())).first()
    if not count:
        return nodes.select("node", F.array().cast("array<long>").alias("near"))
    # Among equally long vectors, the largest product is the smallest angle.
    measures = 1 if longest <= 1.00001 * shortest else 2
    planes = np.random.default_rng(seed).standard_normal((size, ORDERINGS * 30)).astype(np.float32)

    def order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _vectors(batch.column(1), float)
            length = np.linalg.norm(raw, axis=1)
            full = (raw / length[:, None]).astype(np.float32)
            codes = [v.tobytes() for v in full]
            sides = (full @ planes > 0).reshape(len(raw), ORDERINGS, 30) @ (1 << np.arange(30)[::-1])
            for n in range(ORDERINGS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(raw), n, np.int32)), pa.array(sides[:, n]), batch.column(0), pa.array(codes), pa.array(length)],
                    ["ordering", "place", "node", "code", "length"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches, BLOCK):
            ids, vectors = batch.column(2).to_numpy(), _vectors(batch.column(3), np.float32)
            most = min(degree, len(ids) - 1)
            for measure in range(measures if most else 0):
                scores = vectors @ vectors.T
                if measure:
                    scores = scores * batch.column(4).to_numpy()
                np.fill_diagonal(scores, -np.inf)
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                node, score = np.repeat(ids, most), np.take_along_axis(scores, best, axis=1).ravel().astype(float)
                yield pa.RecordBatch.from_arrays(
                    _lists(node, np.full(len(node), measure), ids[best].ravel(), score), ["node", "measure", "near", "score"])

    ordered = stored(nodes.select("node", "vector").mapInArrow(order, "ordering int, place long, node long, code binary, length double"),
                     "orderings")
    codes = ordered.where("ordering = 0").select("node", "code", "length")
    sorted_rows = ordered.repartitionByRange("ordering", "place", "node").sortWithinPartitions("ordering", "place", "node")
    graph = stored(_merged(sorted_rows.mapInArrow(compare, _FOUND).withColumn("known", F.lit(False)), degree), "graph")

    def introduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            fresh, length = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy()
            vectors, floors = _vectors(batch.column(4), np.float32), [c.to_numpy() for c in batch.columns[5:]]
            place = np.arange(len(host)) - np.searchsorted(host, host)
            starts = np.flatnonzero(place % PARTY == 0)
            sizes = np.diff(np.append(starts, len(host)))
            met = []
            by_size = np.argsort(sizes, kind="stable")
            for some in np.array_split(by_size, len(by_size) // 64 + 1):
                if not len(some) or sizes[some].max() < 2:
                    continue
                seats = np.arange(sizes[some].max())
                taken = seats < sizes[some][:, None]
                guest = np.where(taken, starts[some][:, None] + seats, starts[some][:, None])
                cosines = vectors[guest] @ vectors[guest].transpose(0, 2, 1)
                # Two who were both here before have met.
                unmet = (fresh[guest][:, :, None] | fresh[guest][:, None, :]) & taken[:, :, None] & taken[:, None, :]
                unmet &= node[guest][:, :, None] != node[guest][:, None, :]
                most = min(INTRODUCED, len(seats) - 1)
                for measure, floor in enumerate(floors):
                    scores = cosines * length[guest][:, None, :] if measure else cosines
                    # Others matter only if they are nearer than the last in the list.
                    scores = np.where(unmet & (scores > floor[guest][:, :, None]), scores, -np.inf)
                    best = np.argpartition(-scores, most - 1, axis=2)[:, :, :most]
                    score = np.take_along_axis(scores, best, axis=2)
                    party, seat, _ = hit = np.nonzero(score > -np.inf)
                    met.append((node[guest[party, seat]], np.full(len(party), measure), node[guest[party, best[hit]]],
                                score[hit].astype(float), np.ones(len(party), bool)))
            if met:
                # A node that is in many lists is at many parties: only its best meetings go on.
                found = _best(map(np.concatenate, zip(*met)), degree)
                yield pa.RecordBatch.from_arrays(_lists(*found[:4]), ["node", "measure", "near", "score"])

    while graph.select(F.sum(F.size(F.filter("fresh", lambda x: x)))).first()[0] > settled * degree * count * measures:
        links = graph.select(F.col("node").alias("host"), "measure", F.explode(F.arrays_zip("near", "fresh")).alias("x")).select(
            "host", "measure", F.col("x.near").alias("node"), F.col("x.fresh").alias("fresh"))
        # Long vectors have large products with most others, too many to be their guests.
        back = links.where("measure = 0").select(F.col("node").alias("host"), F.col("host").alias("node"), "fresh")
        guests = links.drop("measure").unionByName(back).groupBy("host", "node").agg(F.max("fresh").alias("fresh"))
        active = guests.where("fresh").select("host").distinct()
        floor = F.when(F.size("score") == degree, F.element_at("score", -1)).otherwise(F.lit(float("-inf")))
        floors = [f"floor_{m}" for m in range(measures)]
        members = codes.join(graph.groupBy("node").agg(
            *[F.max(F.when(F.col("measure") == m, floor)).alias(name) for m, name in enumerate(floors)]), "node")
        parties = (guests.join(active, "host", "left_semi").join(members, "node")
                   .select("host", "node", "fresh", "length", "code", *floors)
                   .repartition("host").sortWithinPartitions("host"))
        met = parties.mapInArrow(introduce, _FOUND).withColumn("known", F.lit(False))
        graph = stored(_merged(graph.withColumn("known", F.lit(True)).select(*met.columns).unionByName(met), degree), "graph")
    return graph.select("node", "near")


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size``; the last may be shorter."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= size:
            table = pa.Table.from_batches(waiting).combine_chunks()
            whole = table.num_rows - table.num_rows % size
            for i in range(0, whole, size):
                yield table.slice(i, size).combine_chunks().to_batches()[0]
            waiting = table.slice(whole).combine_chunks().to_batches()
    if sum(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """(query, node, score) for ``queries`` (query, node), which start at a node of the graph: the nearest nodes found.

    A search ends when it has looked at the neighbours of all the nearest nodes it
    knows.  Scores are exact products in double precision; the query's own node is
    among the results.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = np.einsum("ij,ij->i", _vectors(batch.column(2), float), _vectors(batch.column(3), float))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(products)], ["query", "node", "score"])

    asked = stored(queries.join(nodes, "node").select("query", "node", F.col("vector").alias("asked")), "asked")
    entries = F.array(*[F.lit(r[0]) for r in nodes.orderBy(_length().desc(), "node").limit(ENTRIES).select("node").collect()])
    fresh = asked.select("query", F.explode(F.array_union(F.array("node"), entries.cast("array<bigint>"))).alias("node"))
    found = None
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    waiting = Window.partitionBy("query", "looked_at").orderBy(F.desc("score"), "node")
    while found is None or not found.where("next").isEmpty():
        if found is not None:
            fresh = (found.where("next").join(graph, "node").select("query", F.explode("near").alias("node")).distinct()
                     .join(found, ["query", "node"], "left_anti"))
        every = (fresh.join(asked.select("query", "asked"), "query").join(nodes, "node")
                 .select("query", "node", "asked", "vector").mapInArrow(score, "query long, node long, score double")
                 .withColumn("looked_at", F.lit(False)))
        if found is not None:
            every = every.unionByName(found.select("query", "node", "score", (F.col("looked_at") | F.col("next")).alias("looked_at")))
        kept = every.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= WIDTH).drop("place")
        turn = ~F.col("looked_at") & (F.row_number().over(waiting) <= LOOKED_AT)
        found = stored(kept.withColumn("next", turn), "found")
    return found.select("query", "node", "score")


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest others of each row whose vec_id is divisible by ``every``: query_id, rank, vec_id, score.

    Nearest is the largest inner product; ties go to the smaller id.  Vectors
    that are null, zero, of another length than most, or hold nulls or
    non-finite numbers take no part.  Ids must be unique.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null").where(fine).where(F.exists("embedding", lambda x: x != 0))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("embedding") == (lengths[0] if lengths else 0)).select("vec_id", "embedding")
    copies = usable.withColumn("nth", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    # A copy's nearest are other copies, smallest ids first: no result needs more than k besides the query.
    copies = stored(copies.where(F.col("nth") <= k + 1), "copies")
    nodes = stored(copies.where("nth = 1").select(F.col("vec_id").alias("node"), F.col("embedding").alias("vector")), "nodes")
    graph = build_graph(nodes)
    firsts = nodes.select("node", F.col("vector").alias("embedding"))
    members = stored(copies.join(firsts, "embedding").select("node", "vec_id"), "members")
    asked = usable.where(F.col("vec_id") % every == 0).join(firsts, "embedding").select(F.col("vec_id").alias("query"), "node")
    found = search(asked, nodes, graph).join(members, "node").where("vec_id != query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", "score"))

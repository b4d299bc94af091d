"""Exact search for the vectors with the largest inner products, by reading sorted lists.

Each dimension has a list of all vectors in order of their component.  For a query,
every list is read from its best end, a little further each time, and each vector met
for the first time is scored in full.  One that no list has shown yet scores at most
what the last values read add up to.  Once the k-th best score is above that sum, the
rest is left unread.

The vectors are dealt into pages.  Each page has its own lists and finds its own k
best for every query; the best of these are the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import stored

#: Vectors in a page.
PAGE_ROWS = 8192


class SortedLists:
    """The rows of a matrix of whole numbers in order of each column, the largest first."""

    def __init__(self, rows: np.ndarray) -> None:
        self._rows = rows
        self._most = np.abs(rows).max(axis=0).astype(float)
        self._order = np.argsort(-rows, axis=0, kind="stable").T.copy()
        self._values = np.take_along_axis(rows.T, self._order, axis=1)
        # Whole numbers below 2**24 are exact in single precision, which is much faster to multiply.
        self._single = rows.astype(np.float32)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that include all with one of the ``k`` largest inner products with ``query``, and these products."""
        n = len(self._rows)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        if not len(up) + len(down):
            return np.arange(n), np.zeros(n, np.int64)
        exact = np.abs(query) @ self._most < 2**24
        rows, weights = (self._single, query.astype(np.float32)) if exact else (self._rows, query)
        met, scores = np.zeros(n, bool), np.empty(0, weights.dtype)
        found, read, step = [], 0, 2 * k
        while read < n:
            until = min(n, read + step)
            # A list with a negative weight is read from its other end.
            seen = np.zeros(n, bool)
            seen[self._order[up, read:until]] = True
            seen[self._order[down, n - until:n - read]] = True
            new = np.flatnonzero(seen & ~met)
            met |= seen
            found.append(new)
            scores = np.concatenate([scores, rows[new] @ weights])
            most = self._values[up, until - 1] @ query[up] + self._values[down, n - until] @ query[down]
            if len(scores) == n or len(scores) >= k and np.partition(scores, -k)[-k] > most:
                break
            read, step = until, 2 * step
        return np.concatenate(found), scores.astype(np.int64)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The ``k`` of ``vectors`` (id, vector) with the largest inner products with each of ``queries`` (id, vector).

    Result: query_id, rank (from 1), id, score; of equal scores the smaller id comes
    first.  Vectors hold whole numbers (array<long>), all equally many, whose products
    add up to less than 2**63.  Rows with a query's own id are left out of its result.
    Repeated vectors each count; queries that are equal in id and vector are one.  With
    fewer than ``k`` others, all are returned.
    """
    pages = max(1, math.ceil(vectors.count() / page_rows))
    # Every page gets its vectors first and then all queries, which pass through it one by one.
    dealt = vectors.select((F.monotonically_increasing_id() % pages).alias("page"), F.lit(False).alias("asks"), "id", "vector")
    asked = queries.select("id", "vector").distinct().select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))).alias("page"), F.lit(True).alias("asks"), "id", "vector")
    together = dealt.unionByName(asked).repartitionByRange(pages, "page").sortWithinPartitions("page", "asks")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, held, lists, ids = None, [], None, None
        for batch in batches:
            pages_of, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(2 * pages_of + asks)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                rows = part.column(3).flatten().to_numpy().reshape(b - a, -1)
                if pages_of[a] != page:
                    page, held, lists = pages_of[a], [], None
                if not asks[a]:
                    held.append((part.column(2).to_numpy(), rows))
                elif held:
                    if lists is None:
                        ids, lists = np.concatenate([i for i, _ in held]), SortedLists(np.concatenate([r for _, r in held]))
                    yield found(part.column(2).to_numpy(), rows, ids, lists)

    def found(query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, lists: SortedLists) -> pa.RecordBatch:
        out = []
        for number, (query_id, query) in enumerate(zip(query_ids.tolist(), rows)):
            most = k + int((ids == query_id).sum())
            at, scores = lists.best(query, most)
            if len(at) > most:  # only the best, with their equals, need sorting
                best = scores >= np.partition(scores, -most)[-most]
                at, scores = at[best], scores[best]
            at, scores = at[ids[at] != query_id], scores[ids[at] != query_id]
            top = np.lexsort([ids[at], -scores])[:k]
            out.append((np.full(len(top), query_id), np.full(len(top), number), ids[at[top]], scores[top]))
        query_id, number, near, score = map(np.concatenate, zip(*out))
        asked = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(query_id), asked.take(pa.array(number)), pa.array(near), pa.array(score)],
                                          ["query_id", "query", "id", "score"])

    best = together.mapInArrow(search, "query_id long, query array<long>, id long, score long")
    # Each page gives k rows for a query.
    place = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) with each component times ``scale``, rounded down; without null ids and vectors that are null,
    empty, or hold a null, an infinity or no number."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (embeddings.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))).alias("vector")))


def product_report(embeddings: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` embeddings with the largest inner products with each whose id ``every`` divides."""
    vectors = stored(whole_vectors(embeddings), "whole_vectors")
    found = largest_products(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")

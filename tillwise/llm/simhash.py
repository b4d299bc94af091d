"""Near-duplicate texts by SimHash fingerprints, found with a vantage-point tree.

Each level of the tree has a vantage point and a radius: fingerprints within the
radius go to one side, all others to the other.  By the triangle inequality, two
fingerprints that link can only be parted if both lie near the edge; those just
inside are also sent across as guests.  So each leaf can find its links alone,
and no link is lost.  The nodes of a level share their vantage point, so the tree
takes two numbers for each level, however many fingerprints there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.graphs import connected_components
from tillwise.llm.tables import stored

#: Fingerprints that a leaf should have of its own.
LEAF_SIZE = 4096
#: A leaf with more fingerprints of its own, which no point parts, is linked through shared neighbours instead of by
#: comparing them.  Guests don't count: they are compared with the leaf's own only.
MOST_COMPARED = 64 * 1024
_BITS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash: each bit is that of the majority of the shingles' XXH64 hashes (seed 42).

    Words are runs without ASCII white space, with A-Z lowered; shingles are
    ``shingle`` words joined by spaces, or all words if there are fewer.  0 for
    no words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= shingle:
        return digest(join(words), 42)
    hashes = np.fromiter((digest(join(s), 42) for s in zip(*(words[i:] for i in range(shingle)))), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BITS_AT_ONCE):
        part = hashes[i:i + _BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each a and b; every set's root is its smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _leaf_links(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that join each linked set of one leaf, one for each member but the first."""
    rows = rows.sort_values("guest")
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    own = prints[:int((~rows["guest"]).sum())]
    root = np.arange(len(prints))
    # Blocks of this size stay in a core's cache.
    step = max(1, (1 << 16) // max(1, len(own)))
    differ, bits = np.empty((step, len(own)), np.uint64), np.empty((step, len(own)), np.uint8)
    for i in range(0, len(prints), step):
        some = prints[i:i + step, None]
        np.bitwise_xor(some, own, out=differ[:len(some)])
        np.bitwise_count(differ[:len(some)], out=bits[:len(some)])
        near = np.flatnonzero(bits[:len(some)] <= distance)
        if len(near):
            _merge(root, near // len(own) + i, near % len(own))
    linked = root != np.arange(len(prints))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})


def fingerprint_links(prints: DataFrame, distance: int, leaf_size: int = LEAF_SIZE, most_compared: int = MOST_COMPARED
                      ) -> DataFrame:
    """(a, b) links among distinct ``fingerprint`` values (a stored table) whose closure joins all pairs
    that differ in at most ``distance`` bits."""
    levels = max(0, math.ceil(math.log2(max(1, prints.count()) / leaf_size)))
    points = np.random.default_rng(5).integers(-1 << 63, (1 << 63) - 1, levels)
    far = [F.percentile_approx(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(p)))), 0.5) for p in points]
    radii = list(prints.agg(*far).first()) if levels else []

    def descend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            leaf, guest = np.zeros(len(own), np.int64), np.zeros(len(own), bool)
            for point, radius in zip(points, radii):
                away = np.bitwise_count((own ^ point).view(np.uint64)).astype(np.int64)
                # What is just inside visits the outside; a guest goes wherever it can have a link.
                inside = np.where(guest, away <= radius + distance, away <= radius)
                outside = np.where(guest, away > radius - distance, away > radius)
                visits = ~guest & inside & (away > radius - distance)
                own = np.concatenate([own[inside], own[outside], own[visits]])
                leaf = np.concatenate([2 * leaf[inside], 2 * leaf[outside] + 1, 2 * leaf[visits] + 1])
                guest = np.concatenate([guest[inside], guest[outside], np.ones(int(visits.sum()), bool)])
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(own), pa.array(guest)],
                                             ["leaf", "fingerprint", "guest"])

    placed = stored(prints.select("fingerprint").mapInArrow(descend, "leaf long, fingerprint long, guest boolean"), "leaves")
    crowded = placed.where("not guest").groupBy("leaf").count().where(F.col("count") > most_compared).select("leaf")
    links = (placed.join(crowded, "leaf", "left_anti").groupBy("leaf")
             .applyInPandas(lambda rows: _leaf_links(rows, distance), "a long, b long"))
    return links.unionByName(_links_by_halves(placed.join(crowded, "leaf", "left_semi"), distance))


def _links_by_halves(prints: DataFrame, distance: int) -> DataFrame:
    """Links for leaves too full to compare, such as thousands of near copies of one text.

    Two fingerprints that differ in up to 2h bits both reach some value by
    changing h bits at most, and two that reach the same value differ in no more
    than that.  So it is enough to link all that reach a value to the smallest.
    An odd ``distance`` has one side change a bit less.
    """
    def changed(values: DataFrame, times: int) -> DataFrame:
        for _ in range(times):
            flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -1 << 63).cast("long") for i in range(64)])
            values = values.withColumn("reached", F.explode(F.transform(
                flips, lambda bit: F.col("reached").bitwiseXOR(bit)))).distinct()
        return values

    start = prints.select("leaf", "fingerprint", F.col("fingerprint").alias("reached"))
    less, more = changed(start, distance // 2), changed(start, distance - distance // 2)
    least = less.groupBy("leaf", "reached").agg(F.min("fingerprint").alias("b"))
    return (more.join(least, ["leaf", "reached"]).where("fingerprint != b")
            .select(F.col("fingerprint").alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: its id, ``fingerprint`` (long) and ``component_id``, the smallest id that links lead to.

    Equal fingerprints link, so texts without words (or null) form one component
    with all that is near fingerprint 0.  Null ids are never the smallest; a
    component without any other id has a null one.
    """
    fingerprints = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("uint64").astype("int64"),
                                "long")
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprints(text_col).alias("fingerprint")), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(prints, distance))
    rooted = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(components, "root").select("fingerprint", "component_id")
    return marked.join(known, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Fingerprints as 16 hexadecimal digits, with each document's component."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, over again if its
target is larger than the source.  A document's virtual finish time is the words
its source has sent by then, divided by the source's target.  The mix is what
comes first in order of finish time, up to the total budget; so at every moment
all sources have sent about the same share of their targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwise.llm.tables import hash_bits, ranked, stored


SEED = 11


def _shuffled(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


@F.pandas_udf(LongType())
def n_words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Runs of characters other than ASCII white space; 0 for null."""
    for text in texts:
        yield text.map(lambda t: 0 if t is None else len(t.encode().split())).astype("int64")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_times: int) -> DataFrame:
    """(source, nth, source_size, target): shares by weight, none above ``most_times`` its source's size.

    Sources take ``weights`` in turn, by code point with null last.  What a
    source can't take is shared among the others by weight.  The table has one
    row for each source, which a mixture sets one by one.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    weighted = (per_source.withColumn("nth", F.row_number().over(by_name) - 1).withColumn("weight", weight)
                .withColumn("most", F.col("source_size") * most_times)
                .withColumn("full_at", F.col("most") / F.col("weight")))
    # The first to fill up have the least room for their weight.  With those before a source full, the rest share
    # what is left; the level is right at the first source that it doesn't fill.
    order = Window.orderBy("full_at", "nth")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    levels = weighted.withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0)))
                                 / F.sum("weight").over(onwards))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "nth", "level"))).over(whole)["level"]
    return levels.select("source", "nth", "source_size",
                         F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_times: int = 3, seed: int = SEED
                ) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents with their sizes and their sources' targets.

    The mix has one row for each time a document is taken: doc_id, source, copy
    (from 0) and ``position`` among all taken, from 0.  A null text has no words;
    documents without words cost nothing and are never taken.  Rows that share
    an id are documents of their own, but those equal in id, source and text count
    as one and are taken together.  An empty table gives
    empty results.  Reruns give the same mix.
    """
    sizes = stored(docs.select("doc_id", "source", n_words("text").alias("size"),
                               _shuffled(seed).alias("shuffle"))
                   .dropDuplicates(["doc_id", "source", "shuffle"]), "sizes")
    targets = source_targets(sizes, weights, most_times)
    bits = hash_bits(sizes.count())
    queued = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    queued = stored(queued, "queues")
    part = F.shiftright("shuffle", 64 - bits) if bits else F.lit(0)
    sent = ranked(queued.where("size > 0"), ["nth"], part, ["shuffle", "doc_id"], "_rank", {"size": "before"})
    again = sent.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_times - 1))))
    begins = F.col("copy") * F.col("source_size") + F.col("before")
    # A document that begins after its source's target can't be among the first.
    timed = stored(again.where(begins < F.col("target"))
                   .withColumn("finish", (begins + F.col("size")) / F.col("target"))
                   .select("doc_id", "source", "nth", "shuffle", "copy", "size", "finish"), "finish_times")
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Finish times are even from 0 to 1, so equal steps hold equal shares.
    step = F.floor(F.col("finish") * F.lit(1 << bits))
    mix = (ranked(timed.withColumn("all", F.lit(0)), ["all"], step, ["finish", "nth", "shuffle", "copy", "doc_id"],
                  "position", {"size": "sent"})
           .where(F.col("sent") + F.col("size") <= budget).select("doc_id", "source", "nth", "shuffle", "copy", "position"))
    return mix, queued


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``mix_sources`` takes, each as often as it is taken."""
    mix, _ = mix_sources(docs, **settings)
    # As one column, the rows keep their own names apart from the mix's.
    rows = docs.select(_shuffled(settings.get("seed", SEED)).alias("key"), F.struct("*").alias("row"))
    same = (rows["key"] == mix["shuffle"]) & F.col("row.doc_id").eqNullSafe(mix["doc_id"]) & F.col("row.source").eqNullSafe(mix["source"])
    return rows.join(mix, same).select("row.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    mix, queued = mix_sources(docs)
    times = mix.groupBy("doc_id", "nth", "shuffle").agg(F.count(F.lit(1)).alias("times"))
    same = [queued[c].eqNullSafe(times[c]) for c in times.columns[:3]]
    return queued.join(times, same, "left").select(
        queued["doc_id"], "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"))

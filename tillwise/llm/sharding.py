"""Deal documents into shards of even size that keep linked documents together.

Balanced label propagation: in each round, documents move to the shard that most
of their neighbours are in, as far as its quota allows.  Unlinked documents fill
what is left, so that the shards' row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tables import hash_bits, ranked, stored

ROUNDS = 4


def balanced_shards(nodes: DataFrame, n_shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, from 0) to ``nodes``, a stored table.

    ``nodes`` has ``key``, a hash that is different for different rows, and
    ``group``, a hash shared by linked rows (null: no links).  Rows equal in both
    are dealt in any order.  A group larger than a shard is spread over as few
    shards as the quotas allow.
    """
    n = nodes.count()
    bits = hash_bits(n)
    by_key = F.shiftright("key", 64 - bits) if bits else F.lit(0)
    by_group = F.shiftright("group", 64 - bits) if bits else F.lit(0)
    quota = [n // n_shards + (s < n % n_shards) for s in range(n_shards)]
    sizes = nodes.where("group is not null").groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    groups = ranked(sizes.where("members > 1").withColumn("all", F.lit(0)), ["all"], by_group, ["group"], "_nth",
                    {"members": "before"})
    groups = stored(groups.select("group", "before"), "groups")
    n_linked = nodes.join(groups, "group", "left_semi").count()
    # The first deal follows the groups' order in equal runs, so that most groups start whole.
    each, more = divmod(n_linked, n_shards)
    nth = F.col("before") + F.col("_nth")
    shard = F.when(nth < more * (each + 1), F.floor(nth / (each + 1))).otherwise(
        more + F.floor((nth - more * (each + 1)) / max(1, each)))
    linked = stored(ranked(nodes.join(groups, "group"), ["group"], by_key, ["key"], "_nth")
                    .select(*nodes.columns, shard.cast("int").alias("shard")), "linked")

    for _ in range(rounds):
        load = {r[0]: r[1] for r in linked.groupBy("shard").count().collect()}  # one row for each shard
        room = F.array(*[F.lit(q - load.get(s, 0)) for s, q in enumerate(quota)])
        votes = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("there"))
        # Full shards take no one; of equally good ones, the smallest number wins.
        liked = votes.groupBy("group").agg(F.max(F.when(
            F.element_at(room, F.col("shard") + 1) > 0, F.struct("there", (-F.col("shard")).alias("less")))).alias("best"))
        moves = (votes.join(liked, "group").withColumn("target", -F.col("best.less"))
                 .where("target != shard and struct(there, -shard) < best"))
        asked = ranked(stored(moves.select("group", "shard", "target", "there"), "moves"), ["target"], by_group,
                       ["group", "shard"], "_nth", {"there": "ahead"})
        allowed = F.least(F.col("there"), F.element_at(room, F.col("target") + 1) - F.col("ahead"))
        accepted = stored(asked.select("group", "shard", "target", allowed.alias("allowed")).where("allowed > 0"), "accepted")
        if accepted.isEmpty():
            break
        placed = ranked(linked.join(accepted, ["group", "shard"], "left"), ["group", "shard"], by_key, ["key"], "_place")
        shard = F.when(F.col("_place") < F.col("allowed"), F.col("target")).otherwise(F.col("shard")).cast("int")
        linked = stored(placed.select(*nodes.columns, shard.alias("shard")), "linked")

    load = {r[0]: r[1] for r in linked.groupBy("shard").count().collect()}
    taken = [load.get(s, 0) for s in range(n_shards)]
    starts = [sum(quota[:s]) - sum(taken[:s]) for s in range(n_shards)]  # of each shard's free places, among all
    first = F.array(*map(F.lit, starts))
    free = ranked(nodes.join(groups, "group", "left_anti").withColumn("all", F.lit(0)), ["all"], by_key, ["key"], "place")
    free = (free.withColumn("shard", F.size(F.filter(first, lambda s: s <= F.col("place"))) - 1)
            .withColumn("slot", F.col("place") - F.element_at(first, F.col("shard") + 1)
                        + F.element_at(F.array(*map(F.lit, taken)), F.col("shard") + 1)))
    own = ranked(linked, ["shard"], by_key, ["key"], "slot")
    return free.select(own.columns).unionByName(own)


def shard_report(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Deal ``docs`` into shards with equal row counts, equal texts together where they fit.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("doc_id", text).alias("key"),
                        F.xxhash64(text, F.octet_length(text)).alias("group"))
    return balanced_shards(stored(nodes, "nodes"), n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Risk ranking, thresholds and ranking quality of churn score tables.

A score table has one row per (snapshot_date, customer_id) with a
``churn_probability``.  Ranks over a cutoff's customers use the range-split
global rank, so a cutoff with hundreds of millions of customers is not sorted
in one task; only per-cutoff scalars (counts, two order statistics) are
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ranking import global_rank

DECILE = 0.10
#: Relative rank accuracy of the approximate threshold (1 / accuracy of n).
APPROX_ACCURACY = 10000

RISK_COLUMNS = ["snapshot_date", "customer_id", "churn_probability", "risk_rank", "at_risk",
                "threshold", "region", "recency_days", "frequency", "monetary", "revenue_365d"]


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Score rows with exact repeats counted once."""
    return scores.dropDuplicates()


def rank_by_risk(scores: DataFrame, rank_col: str = "risk_rank") -> DataFrame:
    """risk_rank = 1..n per cutoff by falling probability, ties by customer_id."""
    return global_rank(scores, [("churn_probability", False), ("customer_id", True)],
                       partition_by=("snapshot_date",), rank_col=rank_col)


def quantile_thresholds(ranked: DataFrame, decile: float = DECILE, rank_col: str = "risk_rank") -> DataFrame:
    """Per cutoff: n and the linearly interpolated (1 - decile) quantile of the scores.

    With ascending scores x[0..n-1] and h = (n - 1) * (1 - decile), the
    threshold is x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]); the
    ascending index i is descending rank n - i, so only two ranked rows per
    cutoff are read.
    """
    q = 1.0 - decile
    counts = ranked.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"))
    h = (F.col("n") - 1).cast("double") * F.lit(q)
    counts = counts.withColumns({"_h": h, "_lo": F.floor(h), "_hi": F.ceil(h)})
    picks = (ranked.select("snapshot_date", rank_col, "churn_probability")
             .join(F.broadcast(counts), "snapshot_date")
             .where((F.col(rank_col) == F.col("n") - F.col("_lo"))
                    | (F.col(rank_col) == F.col("n") - F.col("_hi"))))
    stats = picks.groupBy("snapshot_date", "n", "_h", "_lo").agg(
        F.max(F.when(F.col(rank_col) == F.col("n") - F.col("_lo"), F.col("churn_probability"))).alias("x_lo"),
        F.max(F.when(F.col(rank_col) == F.col("n") - F.col("_hi"), F.col("churn_probability"))).alias("x_hi"))
    return stats.select("snapshot_date", "n",
                        (F.col("x_lo") + (F.col("_h") - F.col("_lo")) * (F.col("x_hi") - F.col("x_lo")))
                        .alias("threshold"))


def rank_and_flag(scores: DataFrame, decile: float = DECILE) -> DataFrame:
    """All score columns plus risk_rank, threshold and at_risk (repeats counted once).

    Ties at the threshold are all flagged, so more than a tenth can be flagged.
    """
    ranked = rank_by_risk(distinct_scores(scores))
    thr = quantile_thresholds(ranked, decile).select("snapshot_date", "threshold")
    out = ranked.join(F.broadcast(thr), "snapshot_date", "left")
    out = out.withColumn("at_risk", F.col("churn_probability") >= F.col("threshold"))
    return out.withColumn("risk_rank", F.col("risk_rank").cast("bigint"))


def risk_scores(scores: DataFrame, decile: float = DECILE) -> DataFrame:
    """Rank customers by churn risk and flag the riskiest tenth at each cutoff."""
    return rank_and_flag(scores, decile).select(*RISK_COLUMNS)


def revenue_at_risk(risk: DataFrame) -> DataFrame:
    """Per cutoff: flagged count and the observed revenue held by flagged customers.

    The median recency uses Spark's exact percentile, whose buffer holds one
    count per distinct value: recency is a whole number of days, so the
    buffer is bounded by the calendar.
    """
    flagged = F.col("at_risk")
    agg = risk.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers_scored"),
        F.count_if(flagged).alias("at_risk_customers"),
        F.max("threshold").alias("probability_threshold"),
        F.coalesce(F.sum(F.when(flagged, F.col("revenue_365d"))), F.lit(0)).alias("r365"),
        F.coalesce(F.sum(F.when(flagged, F.col("monetary"))), F.lit(0)).alias("rlife"),
        F.coalesce(F.sum("revenue_365d"), F.lit(0)).alias("rall"),
        F.median(F.when(flagged, F.col("recency_days"))).alias("_med"))
    return agg.select(
        "snapshot_date", "customers_scored", "at_risk_customers", "probability_threshold",
        F.col("r365").cast("decimal(38,2)").alias("revenue_at_risk_365d"),
        F.col("rlife").cast("decimal(38,2)").alias("revenue_at_risk_lifetime"),
        F.col("rall").cast("decimal(38,2)").alias("revenue_365d_all"),
        F.try_divide(100.0 * F.col("r365").cast("double"), F.col("rall").cast("double"))
        .alias("share_of_365d_pct"),
        F.col("_med").cast("int").alias("median_recency_at_risk"))


def risk_list_changes(risk: DataFrame) -> DataFrame:
    """Per cutoff but the first, and customer at risk there or at the cutoff before: what changed.

    'new' and 'still' are at risk now; 'cleared' were at risk and are scored without
    being so; 'lapsed' were at risk and are no longer scored.  Each score counts once
    as what is now and once as what was before, so the two meet in one aggregate.
    """
    # One row for each cutoff, so the window is tiny.
    dates = risk.select("snapshot_date").distinct().withColumn(
        "previous_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))).where("previous_date is not null")
    scores = ["at_risk", "churn_probability", "revenue_365d"]
    now = risk.join(F.broadcast(dates), "snapshot_date").select(
        "snapshot_date", "previous_date", "customer_id", *scores)
    before = risk.withColumnRenamed("snapshot_date", "previous_date").join(F.broadcast(dates), "previous_date").select(
        "snapshot_date", "previous_date", "customer_id", *[F.col(c).alias(f"was_{c}") for c in scores])
    both = now.unionByName(before, allowMissingColumns=True).groupBy("snapshot_date", "previous_date", "customer_id").agg(
        *[F.max(c).alias(c) for c in scores + [f"was_{c}" for c in scores]])
    change = (F.when(F.col("at_risk"), F.when(F.col("was_at_risk"), "still").otherwise("new"))
              .when(F.col("at_risk").isNull(), "lapsed").otherwise("cleared"))
    return both.where("at_risk or was_at_risk").select(
        "snapshot_date", "customer_id", "previous_date", change.alias("change"), "churn_probability",
        F.col("was_churn_probability").alias("previous_probability"),
        F.when(F.col("at_risk").isNull(), F.col("was_revenue_365d")).otherwise(F.col("revenue_365d")).alias("revenue_365d"))


def ranking_metrics(scored: DataFrame, group: str = "snapshot_date", label: str = "churned",
                    score: str = "churn_probability", key: str = "customer_id",
                    decile: float = DECILE) -> DataFrame:
    """AUC, average precision and top-decile precision, recall and lift per group.

    AUC and AP come from counts per distinct score: with cumulative positives
    TP and negatives FP in falling score order,
    AUC = sum(neg_s * (TP_above_s + pos_s / 2)) / (P * N) and
    AP = sum(pos_s / P * TP_s / (TP_s + FP_s)).  Top-k uses the global rank by
    (score desc, key asc) with k = max(1, round-half-even(n * decile)).
    """
    y = F.col(label).cast("long")
    per_score = (scored.groupBy(group, score)
                 .agg(F.sum(y).alias("pos"), F.count(F.lit(1)).alias("cnt"))
                 .withColumn("neg", F.col("cnt") - F.col("pos")))
    cum = global_rank(per_score, [(score, False)], partition_by=(group,), rank_col="_r",
                      sums={"pos": "tp", "neg": "fp"})
    curve = cum.groupBy(group).agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap_num"))
    base = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("positives"),
        F.avg(y.cast("double")).alias("base_rate"), F.avg(F.col(score).cast("double")).alias("mean_score"))
    base = base.withColumn("k", F.greatest(F.lit(1), F.bround(F.col("n") * F.lit(decile)).cast("bigint")))
    ranked = global_rank(scored.select(group, score, key, y.alias("_y")),
                         [(score, False), (key, True)], partition_by=(group,), rank_col="_rk")
    hits = (ranked.join(F.broadcast(base.select(group, "k")), group)
            .where(F.col("_rk") <= F.col("k")).groupBy(group).agg(F.sum("_y").alias("_hits")))
    out = base.join(curve, group, "left").join(hits, group, "left")
    p = F.col("positives").cast("double")
    neg = (F.col("n") - F.col("positives")).cast("double")
    both = (F.col("positives") > 0) & (F.col("positives") < F.col("n"))
    prec = F.coalesce(F.col("_hits"), F.lit(0)).cast("double") / F.col("k").cast("double")
    return out.select(
        group, "n", F.col("positives").cast("bigint").alias("positives"), "base_rate",
        F.when(both, F.col("_auc_num") / (p * neg)).alias("roc_auc"),
        F.when(both, F.col("_ap_num") / p).alias("average_precision"),
        "k", prec.alias("precision_at_k"),
        F.when(F.col("positives") > 0, F.coalesce(F.col("_hits"), F.lit(0)) / p).alias("recall_at_k"),
        F.when(F.col("positives") > 0, prec / F.col("base_rate")).alias("lift"),
        "mean_score", (F.col("mean_score") - F.col("base_rate")).alias("calibration_gap"))


def approx_risk_threshold(scores: DataFrame, decile: float = DECILE,
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per cutoff: an approximate (1 - decile) score quantile and the exact count
    at or above it.

    ``percentile_approx`` keeps a mergeable quantile summary per cutoff whose
    rank error is at most n / accuracy, and returns a score present in the data.
    """
    s = distinct_scores(scores)
    thr = s.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("churn_probability", 1.0 - decile, accuracy).alias("threshold_approx"))
    flagged = (s.join(F.broadcast(thr), "snapshot_date")
               .where(F.col("churn_probability") >= F.col("threshold_approx"))
               .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("at_risk_customers")))
    return (thr.join(flagged, "snapshot_date", "left")
            .select("snapshot_date", "n", "threshold_approx",
                    F.coalesce("at_risk_customers", F.lit(0)).cast("bigint").alias("at_risk_customers")))


# ---------------------------------------------------------------- DuckDB statements

DISTINCT_SCORES_SQL = "SELECT DISTINCT * FROM score_runs"

RISK_SCORES_SQL = f"""
WITH s AS ({DISTINCT_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                   ORDER BY churn_probability DESC, customer_id) AS risk_rank,
             count(*) OVER (PARTITION BY snapshot_date) AS n FROM s),
t AS (SELECT snapshot_date, quantile_cont(churn_probability, 0.9) AS threshold FROM s GROUP BY 1)
SELECT snapshot_date, customer_id, churn_probability, risk_rank,
       churn_probability >= threshold AS at_risk, threshold, region, recency_days, frequency,
       monetary, revenue_365d
FROM r JOIN t USING (snapshot_date)
"""

REVENUE_AT_RISK_SQL = f"""
SELECT snapshot_date, count(*) AS customers_scored, count(*) FILTER (at_risk) AS at_risk_customers,
       max(threshold) AS probability_threshold,
       CAST(coalesce(sum(revenue_365d) FILTER (at_risk), 0) AS DECIMAL(38,2)) AS revenue_at_risk_365d,
       CAST(coalesce(sum(monetary) FILTER (at_risk), 0) AS DECIMAL(38,2)) AS revenue_at_risk_lifetime,
       CAST(sum(revenue_365d) AS DECIMAL(38,2)) AS revenue_365d_all,
       100.0 * CAST(coalesce(sum(revenue_365d) FILTER (at_risk), 0) AS DOUBLE)
             / nullif(CAST(sum(revenue_365d) AS DOUBLE), 0) AS share_of_365d_pct,
       CAST(trunc(median(recency_days) FILTER (at_risk)) AS INTEGER) AS median_recency_at_risk
FROM ({RISK_SCORES_SQL}) r GROUP BY snapshot_date
"""

RISK_LIST_CHANGES_SQL = f"""
WITH r AS ({RISK_SCORES_SQL}),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM r)),
n AS (SELECT d.*, r.* EXCLUDE (snapshot_date) FROM d JOIN r USING (snapshot_date) WHERE previous_date IS NOT NULL),
b AS (SELECT d.*, r.* EXCLUDE (snapshot_date) FROM d JOIN r ON r.snapshot_date = previous_date)
SELECT coalesce(n.snapshot_date, b.snapshot_date) AS snapshot_date, coalesce(n.customer_id, b.customer_id) AS customer_id,
       coalesce(n.previous_date, b.previous_date) AS previous_date,
       CASE WHEN n.at_risk AND b.at_risk THEN 'still' WHEN n.at_risk THEN 'new'
            WHEN n.customer_id IS NULL THEN 'lapsed' ELSE 'cleared' END AS change,
       n.churn_probability, b.churn_probability AS previous_probability,
       CASE WHEN n.customer_id IS NULL THEN b.revenue_365d ELSE n.revenue_365d END AS revenue_365d
FROM n FULL JOIN b ON n.snapshot_date = b.snapshot_date AND n.customer_id = b.customer_id
WHERE coalesce(n.at_risk, false) OR coalesce(b.at_risk, false)
"""

RANKING_METRICS_SQL = f"""
WITH s AS (SELECT * FROM ({DISTINCT_SCORES_SQL}) d WHERE churned IS NOT NULL),
g AS (SELECT snapshot_date, count(*) AS n, sum(churned) AS positives, avg(churned) AS base_rate,
             avg(churn_probability) AS mean_score,
             greatest(1, CAST(round_even(count(*) * 0.1, 0) AS BIGINT)) AS k
      FROM s GROUP BY 1),
ps AS (SELECT snapshot_date, churn_probability AS p, sum(churned) AS pos, count(*) - sum(churned) AS neg
       FROM s GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM ps
      WINDOW w AS (PARTITION BY snapshot_date ORDER BY p DESC ROWS UNBOUNDED PRECEDING)),
m AS (SELECT snapshot_date, sum(neg * (tp - pos + pos / 2.0)) AS auc_num,
             sum(pos * (tp / (tp + fp))) AS ap_num FROM c GROUP BY 1),
top AS (SELECT snapshot_date, churned,
               row_number() OVER (PARTITION BY snapshot_date ORDER BY churn_probability DESC, customer_id) AS rk
        FROM s),
h AS (SELECT top.snapshot_date, sum(churned) AS hits FROM top JOIN g USING (snapshot_date)
      WHERE rk <= k GROUP BY 1)
SELECT g.snapshot_date, n, positives, base_rate,
       CASE WHEN positives > 0 AND positives < n THEN auc_num / (positives * (n - positives)) END AS roc_auc,
       CASE WHEN positives > 0 AND positives < n THEN ap_num / positives END AS average_precision,
       k, coalesce(hits, 0) / k AS precision_at_k,
       CASE WHEN positives > 0 THEN coalesce(hits, 0) / positives END AS recall_at_k,
       CASE WHEN positives > 0 THEN (coalesce(hits, 0) / k) / base_rate END AS lift,
       mean_score, mean_score - base_rate AS calibration_gap
FROM g LEFT JOIN m USING (snapshot_date) LEFT JOIN h USING (snapshot_date)
"""

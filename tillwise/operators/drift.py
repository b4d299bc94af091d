"""Whether rows still look like those that a model was trained on, one input at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import global_rank
from tillwise.operators.snapshots import MODEL_INPUTS, SCORING_FRAME_SQL, TRAINING_PANEL_SQL


def feature_drift(rows: DataFrame, features: list[str] = MODEL_INPUTS, baseline: str = "train",
                  compared: str = "scoring") -> DataFrame:
    """Per feature: its mean in the ``baseline`` and the ``compared`` role, and the distance of their distributions.

    The distance is the largest difference between the shares of rows up to any
    value.  Rows are counted by value first; running counts over the sorted values
    then give both shares everywhere.  A role without rows has null means and distances.
    Null values of a feature are left out.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                 for c in features]))
    counts = (rows.where(F.col("role").isin(baseline, compared)).select("role", values.alias("v"))
              .select("role", "v.*").where("value is not null").groupBy("feature", "value")
              .agg(F.count_if(F.col("role") == baseline).alias("before"), F.count_if(F.col("role") == compared).alias("now")))
    running = global_rank(counts, [("value", True)], partition_by=("feature",),
                          sums={"before": "before_up_to", "now": "now_up_to"})
    totals = running.groupBy("feature").agg(
        F.sum("before").alias("n_before"), F.sum("now").alias("n_now"),
        F.sum(F.col("value") * F.col("before")).alias("sum_before"), F.sum(F.col("value") * F.col("now")).alias("sum_now"))
    # One row for each feature.
    apart = F.abs(F.try_divide(F.col("before_up_to"), F.col("n_before")) - F.try_divide(F.col("now_up_to"), F.col("n_now")))
    found = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(F.try_divide(F.col("sum_before"), F.col("n_before"))).alias("train_mean"),
        F.max(F.try_divide(F.col("sum_now"), F.col("n_now"))).alias("scoring_mean"), F.max(apart).alias("distance"))
    every = rows.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    return every.join(found, "feature", "left").select("feature", "train_mean", "scoring_mean", "distance")


FEATURE_DRIFT_SQL = f"""
WITH p AS (SELECT role, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_INPUTS)}
           FROM ({TRAINING_PANEL_SQL}) t WHERE role = 'train'
           UNION ALL
           SELECT 'scoring', {", ".join(f"CAST({c} AS DOUBLE)" for c in MODEL_INPUTS)} FROM ({SCORING_FRAME_SQL}) s),
u AS (UNPIVOT p ON {", ".join(MODEL_INPUTS)} INTO NAME feature VALUE x),
c AS (SELECT feature, x,
             count(*) FILTER (role = 'train') OVER w / nullif(count(*) FILTER (role = 'train') OVER f, 0) AS a,
             count(*) FILTER (role = 'scoring') OVER w / nullif(count(*) FILTER (role = 'scoring') OVER f, 0) AS b
      FROM u WINDOW w AS (PARTITION BY feature ORDER BY x RANGE UNBOUNDED PRECEDING), f AS (PARTITION BY feature)),
m AS (SELECT feature, avg(x) FILTER (role = 'train') AS train_mean, avg(x) FILTER (role = 'scoring') AS scoring_mean
      FROM u GROUP BY 1)
SELECT feature, train_mean, scoring_mean, max(abs(a - b)) AS distance FROM c JOIN m USING (feature) GROUP BY ALL
"""

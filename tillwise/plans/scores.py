"""Jobs over a stored churn score table (``score_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import retention, scoring, segments
from tillwise.plans.inputs import cleaned_lines
from tillwise.session import shared_dir, work_path
from tillwise.sources.sinks import write_csv
from tillwise.sources.tables import read_table


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_runs")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rank, threshold and at-risk flag per cutoff and customer."""
    return scoring.risk_scores(score_table(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed revenue of flagged customers per cutoff."""
    return scoring.revenue_at_risk(risk_scores(spark, data_dir))


def risk_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is new on the at-risk list since the scoring before, still there, cleared or lapsed."""
    return scoring.risk_list_changes(risk_scores(spark, data_dir))


def risk_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers with and without a churn warning bought again, and for how much."""
    return retention.risk_outcomes(risk_scores(spark, data_dir), cleaned_lines(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, average precision and top-decile quality of stored scores per labelled cutoff."""
    s = scoring.distinct_scores(score_table(spark, data_dir)).where(F.col("churned").isNotNull())
    return scoring.ranking_metrics(s)


def approx_risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-decile threshold and exact flagged count per cutoff."""
    return scoring.approx_risk_threshold(score_table(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quartile scores and segment per cutoff and customer."""
    return segments.rfm_segments(risk_scores(spark, data_dir))


def latest_cutoff(scores: DataFrame):
    """The most recent scoring cutoff (a scalar)."""
    return scores.agg(F.max("snapshot_date")).first()[0]


def pool(spark: SparkSession, data_dir: str, snapshot_date=None, regions=(), segment_names=()) -> DataFrame:
    """Scored customers of one cutoff (default the latest) with segments, filtered.

    Only that cutoff's scores are ranked.  They feed more ranks and a join, so
    they are checkpointed once to the shared folder rather than recomputed.
    """
    shared_dir(spark)
    scores = score_table(spark, data_dir)
    day = snapshot_date or latest_cutoff(scores)
    risk = scoring.rank_and_flag(scores.where(F.col("snapshot_date") == F.lit(day).cast("date"))).checkpoint()
    return segments.customer_pool(risk, segments.rfm_segments(risk), day, regions, segment_names)


def segment_summary(spark: SparkSession, data_dir: str, snapshot_date=None, regions=(),
                    segment_names=()) -> DataFrame:
    """Customers, revenue and at-risk counts per segment of a filtered pool."""
    return segments.segment_summary(pool(spark, data_dir, snapshot_date, regions, segment_names))


def segment_summary_filtered(spark: SparkSession, data_dir: str, regions=("United Kingdom", "Germany"),
                             segment_names=("Champions", "Hibernating")) -> DataFrame:
    """The latest cutoff's segments for chosen regions and segments, with a total of that choice."""
    return segment_summary(spark, data_dir, regions=regions, segment_names=segment_names)


def call_list(spark: SparkSession, data_dir: str, snapshot_date=None, regions=(), segment_names=(),
              limit: int | None = None, output_dir: str | None = None) -> DataFrame:
    """At-risk customers of a pool, most valuable first, also written as headed CSV files
    (folder ``call_list`` inside ``output_dir``)."""
    calls = segments.call_list(pool(spark, data_dir, snapshot_date, regions, segment_names), limit)
    path = f"{output_dir.rstrip('/')}/call_list" if output_dir else work_path(spark, "call_list", unique=True)
    write_csv(calls.orderBy("call_rank"), path)
    return calls


def customer_vs_median(spark: SparkSession, data_dir: str, snapshot_date=None, regions=(),
                       segment_names=()) -> DataFrame:
    """Each at-risk customer's recency and frequency against the pool medians."""
    return segments.customer_vs_median(pool(spark, data_dir, snapshot_date, regions, segment_names))

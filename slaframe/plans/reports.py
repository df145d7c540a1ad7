"""Report bundles: a set of named tables written to one folder.

Every table is derived from the same checkpointed current rows, written as
Parquet under ``<out>/<table_name>``, and its row count is read back from the
written files, so the returned counts prove what a reader will find.
Per-month ticket tables are one write partitioned by table name
(``<out>/tickets_by_month/table_name=tickets_yyyy_MM``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, Settings
from slaframe.operators import compare, kpis, quality, rankings

PER_MONTH = "tickets_by_month"


def _write(tables: dict[str, DataFrame], out: str) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")


def _counts(spark: SparkSession, names: list[str], out: str, per_month: bool) -> DataFrame:
    parts = [spark.read.parquet(f"{out}/{n}").select(F.lit(n).alias("table_name")) for n in names]
    if per_month:
        parts.append(spark.read.parquet(f"{out}/{PER_MONTH}").select("table_name"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    listed = spark.createDataFrame([(n,) for n in names], "table_name string")
    if per_month:
        listed = listed.unionByName(counts.select("table_name").filter(F.col("table_name").startswith("tickets_")))
        listed = listed.distinct()
    return listed.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count")
    )


def _frequency_by_dimension(freq: DataFrame) -> dict[str, DataFrame]:
    return {
        "frequency_customer": freq.filter(F.col("dimension") == "customer"),
        "frequency_category": freq.filter(F.col("dimension") == "main_category"),
        "frequency_request": freq.filter(F.col("dimension") == "request"),
    }


def single_month_report(current: DataFrame, out: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bundle of the earliest month (which has no comparison month).

    Tables: kpis_current, tickets_current, frequency_customer,
    frequency_category, frequency_request, agent_scorecard.
    """
    spark = current.sparkSession
    first = current.agg(F.min("period").alias("p")).first()["p"]
    month = current.filter(F.col("period") == F.lit(first))
    tables = {
        "kpis_current": kpis.kpi_long(month),
        "tickets_current": month,
        **_frequency_by_dimension(kpis.dimension_frequency(month)),
        "agent_scorecard": rankings.agent_scorecard(month),
    }
    _write(tables, out)
    return _counts(spark, list(tables), out, per_month=False)


def comparison_history_report(current: DataFrame, out: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bundle of the latest compared month P, its previous month B and the whole history."""
    spark = current.sparkSession
    pairs = compare.month_pairs(current)
    latest = pairs.agg(F.max_by("previous_period", "period").alias("b"), F.max("period").alias("p")).first()
    p, b = F.lit(latest["p"]), F.lit(latest["b"])
    cur_rows = current.filter(F.col("period") == p)
    prev_rows = current.filter(F.col("period") == b)
    status = compare.status_comparison(current, settings).filter(F.col("period") == p)
    freq = compare.frequency_comparison(current, settings).filter(F.col("period") == p)
    tables = {
        "kpis_current": kpis.kpi_long(cur_rows),
        "kpis_previous": kpis.kpi_long(prev_rows),
        "tickets_current": cur_rows,
        "tickets_previous": prev_rows,
        "kpi_comparison": compare.kpi_comparison(current, settings).filter(F.col("period") == p),
        "status_comparison_sla": status.filter(F.col("family") == "sla"),
        "status_comparison_h72": status.filter(F.col("family") == "h72"),
        "status_comparison_fcr": status.filter(F.col("family") == "fcr"),
        **_frequency_by_dimension(freq),
        "audit_matrix": quality.audit_matrix(current),
        "monthly_history": kpis.monthly_history(current),
    }
    _write(tables, out)
    (
        current.withColumn("table_name", F.concat(F.lit("tickets_"), F.date_format("period", "yyyy_MM")))
        .write.mode("overwrite")
        .partitionBy("table_name")
        .parquet(f"{out}/{PER_MONTH}")
    )
    return _counts(spark, list(tables), out, per_month=True)

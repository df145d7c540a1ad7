"""Monthly reports stored beside the treated ticket table and kept up to date with it.

Layout of a reports folder:

    <reports>/monthly_history/written=ID/...   rows of the months that one refresh computed, and likewise
    <reports>/agent_scorecard/...              for the other reports
    <reports>/kpi_comparison/...
    <reports>/months/                          per refresh, report and month: where its rows are, and the
                                               exports they come from

A refresh compares the exports behind each stored month with those in the ticket store.  It computes only the
months that differ, from stored tickets alone, and lists them last.  So a refresh that was stopped leaves no
trace that a reader sees, and one without new exports does nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaframe.operators import compare, kpis, rankings
from slaframe.plans.ingest import read_register, read_treated, upsert_files
from slaframe.session import read_stored
from slaframe.sources.tables import ExportTables

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_history": kpis.monthly_history,
    "agent_scorecard": rankings.agent_scorecard,
    "kpi_comparison": compare.kpi_comparison,
}
COMPARING = ("kpi_comparison",)  # these also read the month before

LISTED = "refresh int, report string, period date, written string, exports string"


def month_exports(register: DataFrame) -> DataFrame:
    """A digest of the accepted exports of each month: ``period``, ``exports``.  It changes with any of them."""
    export = F.concat_ws(" ", "file_id", "desk", "uploaded_at")
    return register.where("accepted and period is not null").groupBy("period").agg(F.sha2(F.array_join(F.array_sort(F.collect_set(export)), ","), 256).alias("exports"))


def listed_months(spark: SparkSession, reports: str) -> DataFrame:
    """For each report and month, the refresh that computed it last."""
    listed = read_stored(spark, f"{reports}/months")
    if listed is None:
        return spark.createDataFrame([], LISTED)
    latest = Window.partitionBy("report", "period").orderBy(F.desc("refresh"))
    return listed.withColumn("turn", F.row_number().over(latest)).where("turn = 1").drop("turn")


def last_refresh(spark: SparkSession, reports: str) -> int:
    """Number of the latest refresh that changed a report; 0 if none did."""
    return listed_months(spark, reports).agg(F.max("refresh")).first()[0] or 0


def refresh_reports(spark: SparkSession, store: str, reports: str) -> list[dt.date]:
    """Bring the stored reports up to date with the ticket store; returns the months whose exports changed.

    A comparison also depends on the month before, so it is computed anew for the month after a changed one.
    """
    now = month_exports(read_register(spark, store))
    before = listed_months(spark, reports).where("report = 'monthly_history'").select("period", F.col("exports").alias("known"))
    both = now.join(before, "period", "full").where(~F.col("exports").eqNullSafe(F.col("known")))
    changed = {row["period"]: row["exports"] for row in both.collect()}  # months, not tickets
    done = last_refresh(spark, reports)
    if done and not changed:
        return []
    number, written = done + 1, f"w{uuid.uuid4().hex}"
    current = read_treated(spark, store).where("not superseded")
    next_month = lambda period: (period.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    entries = [(number, None, None, written, None)]  # a refresh counts even if the store is empty
    for name, report in REPORTS.items():
        months = set(changed) | ({next_month(period) for period in changed} if name in COMPARING else set())
        read = months | ({(period.replace(day=1) - dt.timedelta(days=1)).replace(day=1) for period in months} if name in COMPARING else set())
        rows = report(current.where(F.col("period").isin(sorted(read)))).where(F.col("period").isin(sorted(months)))
        rows.write.parquet(f"{reports}/{name}/written={written}")
        entries += [(number, name, period, written, changed.get(period)) for period in sorted(months)]
    spark.createDataFrame(entries, LISTED).coalesce(1).write.mode("append").parquet(f"{reports}/months")
    return sorted(changed)


def read_report(spark: SparkSession, reports: str, name: str) -> DataFrame:
    """A stored report, and in ``refresh`` the number of the refresh that computed each month."""
    months = listed_months(spark, reports).where(F.col("report") == name).select("period", "written", "refresh")
    return spark.read.parquet(f"{reports}/{name}").join(months, ["period", "written"]).drop("written")


def stored_report_refresh(tables: ExportTables, store: str, reports: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Store tickets and reports of the files uploaded before ``cutoff``, merge later files and refresh the reports.

    Returns the stored monthly history and whether the later files changed each month.  Runs on the same
    folders go on from what is there: repeating the second step changes nothing.
    """
    spark = tables.export_files.sparkSession
    later = F.col("uploaded_at") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    if read_stored(spark, f"{reports}/months") is None:
        upsert_files(tables, tables.export_files.where(~later), store)
        refresh_reports(spark, store, reports)
    upsert_files(tables, tables.export_files.where(later), store)
    refresh_reports(spark, store, reports)
    return read_report(spark, reports, "monthly_history").withColumn("refreshed", F.col("refresh") > 1).drop("refresh")

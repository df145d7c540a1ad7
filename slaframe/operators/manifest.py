"""Per-file reports: acceptance manifest, claimed months and repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, Settings
from slaframe.operators.binding import file_catalog
from slaframe.operators.periods import desk_of, period_tagging
from slaframe.sources.tables import ExportTables


def record_shape(export_rows: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per file: records, and records with fewer / more cells than header entries.

    File and line identify a record, so nothing is folded.  The
    aggregation is partial on the map side, so a file holding a third of all
    records costs no more than any other.
    """
    widths = catalog.select("file_id", "n_header", F.col("header").isNotNull().alias("has_header"))
    n = F.size("cells")
    return (
        export_rows.select("file_id", "line_no", "cells")
        .join(widths, "file_id")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("has_header") & (n < F.col("n_header"))).alias("short_records"),
            F.count_if(F.col("has_header") & (n > F.col("n_header"))).alias("long_records"),
        )
    )


def ingest_manifest(
    tables: ExportTables, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None
) -> DataFrame:
    """One row per export file: accepted, reason, missing roles, agent source, record shape."""
    catalog = catalog if catalog is not None else file_catalog(tables, settings)
    shape = record_shape(tables.export_rows, catalog, settings)
    zero = F.lit(0).cast("long")
    return catalog.join(shape, "file_id", "left").select(
        "file_id",
        "file_name",
        "desk",
        "accepted",
        "reason",
        "missing_roles",
        "agent_source",
        "agent_is_approximate",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("short_records", zero).alias("short_records"),
        F.coalesce("long_records", zero).alias("long_records"),
    )


def duplicate_periods(tables: ExportTables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Desk months claimed by two or more uploaded files (accepted or not)."""
    periods = period_tagging(tables.export_files, tables.period_overrides, settings)
    files = tables.export_files.select("file_id", desk_of(F.col("file_name")).alias("desk")).join(
        periods, "file_id"
    )
    return (
        files.groupBy("desk", "period")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("file_id")).alias("file_ids"))
        .filter(F.col("files") > 1)
    )


def latest_export_per_period(
    tables: ExportTables, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None
) -> DataFrame:
    """For each desk and month, the accepted export that counts: the last uploaded."""
    catalog = catalog if catalog is not None else file_catalog(tables, settings)
    accepted = catalog.filter(F.col("accepted"))
    return accepted.groupBy("desk", "period").agg(
        F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("chosen_file_id"),
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_list(F.when(F.col("superseded"), F.col("file_id")))).alias("superseded_file_ids"),
    )


def repeated_record_audit(
    tables: ExportTables, treated: DataFrame, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None
) -> DataFrame:
    """Per accepted file: records, distinct cell arrays, repeats, reused ticket numbers.

    Both counts are two-level aggregations (first by file and content, then by
    file), so no file's records are ever gathered into one group.
    """
    catalog = catalog if catalog is not None else file_catalog(tables, settings)
    accepted = catalog.filter(F.col("accepted")).select("file_id")
    rows = tables.export_rows.select("file_id", F.sha2(F.to_json("cells"), 256).alias("content"))
    by_content = (
        rows.join(accepted, "file_id")
        .groupBy("file_id", "content")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_id")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
    )
    reused = (
        treated.filter(F.col("ticket_id").isNotNull())
        .groupBy("file_id", "ticket_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_id")
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ticket_ids"))
    )
    zero = F.lit(0).cast("long")
    return (
        accepted.join(by_content, "file_id", "left")
        .join(reused, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("records", zero).alias("records"),
            F.coalesce("distinct_records", zero).alias("distinct_records"),
            (F.coalesce("records", zero) - F.coalesce("distinct_records", zero)).alias("repeated_records"),
            F.coalesce("repeated_ticket_ids", zero).alias("repeated_ticket_ids"),
        )
    )


def late_upload_audit(
    tables: ExportTables, treated: DataFrame, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None
) -> DataFrame:
    """Accepted files uploaded after the month that follows the month they carry.

    A monthly export normally arrives in the next month; ``months_late`` counts
    the months beyond that (1 = two months after).  ``tickets`` are the file's
    treated rows and ``counts`` tells whether the file is the one that counts
    for its desk and month.  Late files change months already reported.
    """
    catalog = catalog if catalog is not None else file_catalog(tables, settings)
    files = catalog.filter(F.col("accepted")).select(
        "file_id", "desk", "period", "uploaded_at", (~F.col("superseded")).alias("counts"),
        (F.months_between(F.trunc(F.to_date("uploaded_at"), "month"), F.col("period")).cast("int") - 1).alias(
            "months_late"
        ),
    )
    tickets = treated.groupBy("file_id").agg(F.count(F.lit(1)).alias("tickets"))
    return (
        files.filter(F.col("months_late") > 0)
        .join(tickets, "file_id", "left")
        .select(
            "file_id", "desk", "period", "uploaded_at", "months_late",
            F.coalesce("tickets", F.lit(0).cast("long")).alias("tickets"), "counts",
        )
    )

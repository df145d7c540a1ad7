"""The monthly report bundle under every saved filter, written in one go.

Layout of a bundle folder:

    <out>/table_name=NAME/preset_id=ID/    one table as Parquet, also if it is empty

The saved filter is a grouping key of every table, so the tickets are read a few times in all, however many
filters there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.config import STATUS_CODES
from slaframe.operators import compare, filters, kpis, quality
from slaframe.operators.filters import Preset
from slaframe.session import read_stored

PLACE = ("table_name", "preset_id")
FREQUENCIES = {"customer": "frequency_customer", "main_category": "frequency_category", "request": "frequency_request"}


def history_pass(p: Preset) -> Column:
    """Tickets of the history tables: those on the lists if the filter covers other months too, else all."""
    return filters.lists_pass(p) if p.filter_baseline else F.lit(True)


def status_tables(kept: DataFrame, pairs: DataFrame, presets: list[Preset]) -> DataFrame:
    """Status counts of both months for every preset, with zeros where nothing is kept."""
    cells = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(status).alias("status")) for family in kpis.FAMILIES for status in STATUS_CODES])
    grid = filters.preset_grid(pairs.select("period"), presets).select("preset_id", "period", F.inline(cells))
    keys = ["preset_id", "family", "status"]
    counts = compare.paired(kpis.status_counts(kept, ["preset_id", "period"]), keys, ["tickets"], pairs)
    both = grid.join(counts, ["period", *keys], "left")
    count = lambda side: F.coalesce(f"{side}_tickets", F.lit(0).cast("long"))
    return both.select(*keys, "period", count("prev").alias("previous"), count("cur").alias("current"))


def bundle_tables(current: DataFrame, presets: list[Preset]) -> dict[str, DataFrame]:
    """All tables of all bundles, by the start of their names: rows with the ``table_name`` and ``preset_id`` they belong to.

    The latest month with a month before it is compared; both are chosen before filtering.
    """
    latest = compare.month_pairs(current).agg(F.max("period").alias("p"), F.max("previous_period").alias("b")).first()
    is_latest = F.col("period") == F.lit(latest["p"]).cast("date")
    two = current.where(is_latest | (F.col("period") == F.lit(latest["b"]).cast("date")))
    pairs = compare.month_pairs(two)
    side = F.when(is_latest, "current").otherwise("previous")
    kept = filters.tag_presets(two.withColumn("role", side), presets, filters.scope_pass).drop("role")
    history = filters.tag_presets(current, presets, history_pass)
    months = filters.kpis_of_presets(history, current.select("period").distinct(), presets)

    by_month = ["preset_id", "period"]
    top = months.join(quality.audit_leaders(history, by_month), by_month, "left").na.fill("-", ["top_category", "top_customer"])
    named = lambda rows, *name: rows.withColumn("table_name", F.concat(*name))
    dimension = F.create_map(*[F.lit(text) for pair in FREQUENCIES.items() for text in pair])[F.col("dimension")]
    month = F.date_format("period", "yyyy_MM")
    return {
        "kpis": named(kpis.kpi_long(kept, by_month), F.lit("kpis_"), side),
        "tickets": named(kept, F.lit("tickets_"), side).unionByName(named(history, F.lit("tickets_"), month)),
        "kpi_comparison": named(filters.preset_comparison(two, presets), F.lit("kpi_comparison")),
        "status_comparison": named(status_tables(kept, pairs, presets), F.lit("status_comparison_"), F.col("family")),
        "frequency": named(compare.frequency_comparison(kept, keys=["preset_id"], pairs=pairs), dimension),
        "audit_matrix": named(quality.audit_lines(top, ["preset_id"]), F.lit("audit_matrix")),
        "monthly_history": named(kpis.history_columns(months, by_month), F.lit("monthly_history")),
    }


def table_names(current: DataFrame) -> list[str]:
    """The tables of each bundle: one for each month, and the fixed ones."""
    months = current.select(F.date_format("period", "yyyy_MM").alias("month")).distinct().collect()
    return [
        *(f"{table}_{side}" for table in ("kpis", "tickets") for side in ("current", "previous")),
        "kpi_comparison", *(f"status_comparison_{family}" for family in kpis.FAMILIES), *FREQUENCIES.values(),
        "audit_matrix", "monthly_history", *sorted(f"tickets_{row['month']}" for row in months),
    ]


def preset_report_bundle(current: DataFrame, presets: list[Preset], out: str) -> DataFrame:
    """Write the report bundle of every saved filter to the new folder ``out``; return the rows of each table.

    Columns: preset_id, table_name, row_count, counted in the written files.
    """
    spark = current.sparkSession
    names = table_names(current)
    tables = bundle_tables(current, presets)
    for number, table in enumerate(tables.values()):
        writer = table.hint("rebalance", *PLACE).write.mode("append" if number else "error")
        writer.partitionBy(*PLACE).parquet(out)
    written = read_stored(spark, out)
    rows = [] if written is None else written.groupBy(*PLACE).count().collect()
    counts = {(row["preset_id"], row["table_name"]): row["count"] for row in rows}
    listed = [(p.preset_id, name, counts.get((p.preset_id, name), 0)) for p in presets for name in names]
    for preset_id, name, count in listed:
        if not count:
            like = next(table for kind, table in tables.items() if name.startswith(kind))
            spark.createDataFrame([], like.drop(*PLACE).schema).write.parquet(f"{out}/table_name={name}/preset_id={preset_id}")
    return spark.createDataFrame(listed, "preset_id long, table_name string, row_count long")

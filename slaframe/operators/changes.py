"""What a corrected export changed against the one it replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ("agent", "closed_at", "customer", "due_at", "main_category", "opened_at", "request")


def successive_exports(catalog: DataFrame) -> DataFrame:
    """Each accepted export with the one it replaced: ``desk``, ``period``, ``old_file_id``, ``new_file_id``."""
    in_turn = Window.partitionBy("desk", "period").orderBy("uploaded_at", "file_id")
    files = catalog.where("accepted").withColumn("old_file_id", F.lag("file_id").over(in_turn))
    return files.where("old_file_id is not null").select("desk", "period", "old_file_id", F.col("file_id").alias("new_file_id"))


def corrected_export_changes(treated: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per ticket that a later export of the same desk and month added, removed or changed.

    Tickets match by number; those without one are left out, and of a number that repeats in a file the first
    record counts.  ``changed_fields`` names what differs of a changed ticket; statuses are given for both files.

    A file is the new one of one pair and the old one of another at most.  So each ticket is sent to its pairs
    once, and one grouping compares both sides.
    """
    pairs = successive_exports(catalog)
    side = lambda file_id, name: F.struct(F.col(file_id).alias("file_id"), F.lit(name).alias("side"), *pairs.columns)
    sides = pairs.select(F.inline(F.array(side("old_file_id", "old"), side("new_file_id", "new"))))
    ticket = F.struct("line_no", *COMPARED, "sla_status")
    first = treated.where("ticket_id is not null").groupBy("file_id", "ticket_id").agg(F.min_by(ticket, "line_no").alias("ticket"))
    of = lambda name: F.max(F.when(F.col("side") == name, F.col("ticket"))).alias(name)
    both = first.join(sides, "file_id").groupBy(*pairs.columns, "ticket_id").agg(of("old"), of("new"))

    differs = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in COMPARED]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    fields = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = both.withColumn("change", change).withColumn("changed_fields", fields).where("change <> 'changed' or size(changed_fields) > 0")
    return found.select(
        "desk", "period", "old_file_id", "new_file_id", "ticket_id", "change", "changed_fields",
        F.col("old.sla_status").alias("old_sla_status"), F.col("new.sla_status").alias("new_sla_status"),
    )

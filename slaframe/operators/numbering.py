"""Number the rows of large groups without giving a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaframe.session import materialize


def numbered(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the place of each row, from 1, in its group under ``order``.

    Rows are dealt to ranges of (group, order), numbered within each range, and moved up by the sizes of the
    group's earlier ranges.  ``group`` has no nulls, and ``order`` tells the rows of a group apart.
    """
    # Written, so that a repeated task can't deal the rows anew.
    ranges = materialize(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_range", *group, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order))
    return ranges.withColumn(name, place).join(before, ["_range", *group]).select(
        *rows.columns, (F.col(name) + F.col("_before")).cast("int").alias(name)
    )

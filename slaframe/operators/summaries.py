"""Small summaries of each month, from which figures of any range of months follow.

A month's summary holds its number of tickets and two mergeable sketches: one of its distinct customers and
one of its most frequent requests.  Their sizes don't depend on the number of tickets, so years of history are
answered from a few kilobytes a month, and a corrected month changes its own summary only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_BITS = 14  # 2^14 registers of 6 to 8 bits: about 0.8 % relative error
TRACKED_REQUESTS = 1500  # counts are within about 0.2 % of the tickets of a range


def month_summaries(current: DataFrame) -> DataFrame:
    """One row per month: ``period``, ``tickets`` and the sketches ``customers`` and ``requests``."""
    return current.groupBy("period").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.hll_sketch_agg("customer", CUSTOMER_BITS).alias("customers"),
        F.expr(f"approx_top_k_accumulate(request, {TRACKED_REQUESTS})").alias("requests"),
    )


def range_summaries(summaries: DataFrame) -> DataFrame:
    """Tickets, distinct customers and the top request of every range between two stored months.

    Reads nothing but the summaries.  Each range extends the one that ends a month earlier, so its sketches
    are merged once.
    """
    firsts = summaries.withColumn("firsts", F.collect_list("period").over(Window.orderBy("period")))
    ranges = firsts.withColumn("first_period", F.explode("firsts"))
    so_far = Window.partitionBy("first_period").orderBy("period")
    top = F.expr(f"approx_top_k_combine(requests, {TRACKED_REQUESTS})").over(so_far)
    merged = ranges.select(
        "first_period",
        F.col("period").alias("last_period"),
        F.sum("tickets").over(so_far).alias("tickets"),
        F.hll_union_agg("customers").over(so_far).alias("customers"),
        top.alias("requests"),
    )
    return merged.withColumn("top", F.expr("get(approx_top_k_estimate(requests, 1), 0)")).select(
        "first_period",
        "last_period",
        "tickets",
        F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"),
        F.col("top.item").alias("top_request"),
        F.col("top.count").cast("double").alias("est_top_tickets"),
    )

"""Ticket KPIs and frequency reports over current treated rows.

Every function takes the current treated rows (superseded files left out)
and groups them by the requested keys.  All measures are one ``agg`` of
counts and conditional counts, so Spark computes them with a partial
aggregation before the shuffle: a customer holding a third of all tickets
adds one row per map task to the shuffle, not a third of the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, STATUS_CODES, Settings
from slaframe.functions.numbers import rate
from slaframe.operators.numbering import numbered
from slaframe.operators.summaries import TRACKED_REQUESTS

# The sixteen KPI measures, in reporting order.
KPI_MEASURES = (
    "total",
    "customers",
    "sla_within",
    "sla_over",
    "sla_unknown",
    "open",
    "sla_judged",
    "sla_rate",
    "h72_within",
    "h72_over",
    "h72_unknown",
    "fcr_within",
    "fcr_over",
    "fcr_unknown",
    "fcr_judged",
    "fcr_rate",
)

# Status family name -> treated column.
FAMILIES = {"sla": "sla_status", "h72": "status_72h", "fcr": "fcr_status"}

# Dimensions of frequency reports.
DIMENSIONS = ("customer", "main_category", "request")


def _count_status(column: str, status: str) -> Column:
    return F.count_if(F.col(column) == status)


def kpi_aggregations(with_customers: bool = True) -> list[Column]:
    """Aggregate expressions of the KPI counts (rates are added by :func:`finish_kpis`)."""
    aggs = [F.count(F.lit(1)).alias("total")]
    if with_customers:
        aggs.append(F.count_distinct("customer").alias("customers"))
    aggs += [
        _count_status("sla_status", "within").alias("sla_within"),
        _count_status("sla_status", "over").alias("sla_over"),
        _count_status("sla_status", "unknown").alias("sla_unknown"),
        _count_status("sla_status", "open").alias("open"),
        _count_status("status_72h", "within").alias("h72_within"),
        _count_status("status_72h", "over").alias("h72_over"),
        _count_status("status_72h", "unknown").alias("h72_unknown"),
        _count_status("fcr_status", "within").alias("fcr_within"),
        _count_status("fcr_status", "over").alias("fcr_over"),
        _count_status("fcr_status", "unknown").alias("fcr_unknown"),
    ]
    return aggs


def finish_kpis(df: DataFrame, keys: list[str], with_customers: bool = True) -> DataFrame:
    """Add judged counts and rates; order the columns as in :data:`KPI_MEASURES`."""
    out = df.withColumns(
        {
            "sla_judged": F.col("sla_within") + F.col("sla_over"),
            "sla_rate": rate(F.col("sla_within"), F.col("sla_over")),
            "fcr_judged": F.col("fcr_within") + F.col("fcr_over"),
            "fcr_rate": rate(F.col("fcr_within"), F.col("fcr_over")),
        }
    )
    measures = [m for m in KPI_MEASURES if with_customers or m != "customers"]
    return out.select(*keys, *measures)


def kpis_by(current: DataFrame, keys: list[str], with_customers: bool = True) -> DataFrame:
    """The KPI measures of ``current`` grouped by ``keys``."""
    grouped = current.groupBy(*keys).agg(*kpi_aggregations(with_customers))
    return finish_kpis(grouped, keys, with_customers)


def kpi_summary(current: DataFrame) -> DataFrame:
    """Sixteen KPIs per desk and month."""
    return kpis_by(current, ["desk", "period"])


def monthly_history(current: DataFrame) -> DataFrame:
    """Month-by-month volume, SLA, backlog, 72-hour and one-hour results, all desks."""
    return history_columns(kpis_by(current, ["period"], with_customers=False), ["period"])


def history_columns(k: DataFrame, keys: list[str]) -> DataFrame:
    """The columns of :func:`monthly_history` from KPI counts per ``keys``."""
    return k.select(
        *keys,
        "total",
        "sla_within",
        "sla_over",
        "sla_unknown",
        "sla_rate",
        "open",
        "h72_within",
        "h72_over",
        rate(F.col("h72_within"), F.col("h72_over")).alias("h72_rate"),
        "fcr_within",
        "fcr_rate",
    )


def customer_monthly_kpis(current: DataFrame) -> DataFrame:
    return kpis_by(current, ["period", "customer"], with_customers=False)


def category_monthly_kpis(current: DataFrame) -> DataFrame:
    return kpis_by(current, ["period", "main_category"])


def dimension_counts(current: DataFrame, keys: list[str], dimensions=DIMENSIONS) -> DataFrame:
    """(keys..., dimension, value, tickets) for several dimensions in one scan.

    The rows are unpivoted to (dimension, value) before grouping, so a single
    aggregation (with map-side combine) serves all dimensions.
    """
    stacked = current.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
        ).alias("d"),
    ).select(*keys, "d.dimension", "d.value")
    return stacked.groupBy(*keys, "dimension", "value").agg(F.count(F.lit(1)).alias("tickets"))


def ranked(counts: DataFrame, group: list[str], measure: str, value: str, limit: int | None = None) -> DataFrame:
    """Rank rows within ``group`` by ``measure`` descending, then ``value`` ascending.

    With a ``limit`` the filter on the row number lets Spark insert a
    per-partition group limit before the shuffle, so only the leading rows of
    each task travel.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(measure), F.asc(value))
    out = counts.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        out = out.filter(F.col("rank") <= limit)
    return out


def dimension_frequency(current: DataFrame) -> DataFrame:
    """Tickets per month, dimension and value, ranked largest first (1..n)."""
    counts = dimension_counts(current, ["period"])
    return numbered(counts, ["period", "dimension"], [F.desc("tickets"), F.asc("value")], "rank")


def leaders(counts: DataFrame, group: list[str], value: str = "value", measure: str = "tickets") -> DataFrame:
    """The value with the most tickets per group; ties to the smallest value."""
    return counts.groupBy(*group).agg(
        F.min_by(F.col(value), F.struct(-F.col(measure), F.col(value))).alias("leader"),
        F.max(measure).alias(measure),
    )


def volume_leaders(current: DataFrame) -> DataFrame:
    """Each month's most frequent customer, main category and request, with share."""
    counts = dimension_counts(current, ["period"])
    totals = current.groupBy("period").agg(F.count(F.lit(1)).alias("total"))
    top = leaders(counts, ["period", "dimension"])
    return top.join(totals, "period").select(
        "period",
        "dimension",
        "leader",
        "tickets",
        (F.lit(100.0) * F.col("tickets") / F.col("total")).alias("share"),
    )


def root_causes(current: DataFrame, keys: list[str] = ["period"]) -> DataFrame:
    """Most frequent request among SLA breaches and among tickets over 72 hours.

    One row per group of ``keys`` that has rows; '-' and 0 without such tickets.
    """
    groups = current.select(*keys).distinct()
    flagged = current.select(
        *keys,
        "request",
        (F.col("sla_status") == "over").alias("breach"),
        (F.col("status_72h") == "over").alias("delay"),
    )
    per_request = flagged.groupBy(*keys, "request").agg(
        F.count_if("breach").alias("breaches"), F.count_if("delay").alias("delays")
    )

    def top(flag: str, name: str, count: str) -> DataFrame:
        return (
            per_request.filter(F.col(flag) > 0)
            .groupBy(*keys)
            .agg(
                F.min_by("request", F.struct(-F.col(flag), F.col("request"))).alias(name),
                F.max(flag).alias(count),
            )
        )

    return (
        groups.join(top("breaches", "breach_cause", "breach_count"), keys, "left")
        .join(top("delays", "delay_cause", "delay_count"), keys, "left")
        .select(
            *keys,
            F.coalesce("breach_cause", F.lit("-")).alias("breach_cause"),
            F.coalesce("breach_count", F.lit(0).cast("long")).alias("breach_count"),
            F.coalesce("delay_cause", F.lit("-")).alias("delay_cause"),
            F.coalesce("delay_count", F.lit(0).cast("long")).alias("delay_count"),
        )
    )


def status_counts(current: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., family, status, ordinal, tickets) with all twelve rows, zeros included."""
    aggs = [
        _count_status(column, status).alias(f"{family}__{status}")
        for family, column in FAMILIES.items()
        for status in STATUS_CODES
    ]
    wide = current.groupBy(*keys).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(family).alias("family"),
                F.lit(status).alias("status"),
                F.lit(i).alias("ordinal"),
                F.col(f"{family}__{status}").alias("tickets"),
            )
            for family in FAMILIES
            for i, status in enumerate(STATUS_CODES, start=1)
        ]
    )
    return wide.select(*keys, F.explode(cells).alias("s")).select(
        *keys, "s.family", "s.status", "s.ordinal", "s.tickets"
    )


def status_distribution(current: DataFrame) -> DataFrame:
    return status_counts(current, ["period"])


def status_share(current: DataFrame) -> DataFrame:
    """Count and percent of the month's tickets for each status that occurs."""
    counts = status_counts(current, ["period"]).filter(F.col("tickets") > 0)
    total = F.sum("tickets").over(Window.partitionBy("period", "family"))
    return counts.select(
        "period", "family", "status", "tickets", (F.lit(100.0) * F.col("tickets") / total).alias("pct")
    )


def kpi_long(current: DataFrame, keys: list[str] = ["period"]) -> DataFrame:
    """The 26 KPI entries of each month, or other group, as (indicator, value_num, value_text) rows."""
    k = kpis_by(current, keys)
    top = leaders(dimension_counts(current, keys), [*keys, "dimension"])
    wide_top = top.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("dimension") == d, F.col(c))).alias(f"{name}{suffix}")
            for d, name in (("customer", "top_customer"), ("main_category", "top_category"), ("request", "top_request"))
            for c, suffix in (("leader", ""), ("tickets", "_tickets"))
        ]
    )
    causes = root_causes(current, keys)
    wide = k.join(wide_top, keys).join(causes, keys)
    numbers = list(KPI_MEASURES) + [
        "top_customer_tickets",
        "top_category_tickets",
        "top_request_tickets",
        "breach_count",
        "delay_count",
    ]
    texts = ["top_customer", "top_category", "top_request", "breach_cause", "delay_cause"]
    entries = [
        F.struct(F.lit(n).alias("indicator"), F.col(n).cast("double").alias("value_num"),
                 F.lit(None).cast("string").alias("value_text"))
        for n in numbers
    ] + [
        F.struct(F.lit(t).alias("indicator"), F.lit(None).cast("double").alias("value_num"),
                 F.col(t).alias("value_text"))
        for t in texts
    ]
    return wide.select(*keys, F.explode(F.array(*entries)).alias("e")).select(
        *keys, "e.indicator", "e.value_num", "e.value_text"
    )


def approx_distinct_customers_by_month(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative error ~``rsd``)."""
    return current.groupBy("period").agg(
        F.approx_count_distinct("customer", rsd).cast("double").alias("approx_customers")
    )


def approx_top_requests(current: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Heavy-hitter requests per month: those holding at least ``min_share`` of tickets.

    One sketch per month finds them, so neither a task nor the shuffle holds all requests of a month.
    Counts are within about 0.2 % of the month's tickets.
    """
    most = math.ceil(1 / min_share)  # no more requests can hold that share
    top = F.expr(f"approx_top_k(request, {most}, {max(most, TRACKED_REQUESTS)})")
    months = current.groupBy("period").agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return (
        months.select("period", "total", F.inline("top"))
        .where(F.col("count") >= F.lit(min_share) * F.col("total"))
        .select("period", F.col("item").alias("request"), F.col("count").cast("double").alias("est_tickets"))
    )

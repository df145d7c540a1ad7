"""Month-over-month comparisons.

A month P is compared with the calendar month before it, B, when both have
current rows.  Instead of a full outer join of the two months, each
aggregated row is emitted twice, once as "current" of its own month and once
as "previous" of the following month, and one grouping puts both sides of
every key side by side.  Only already-aggregated rows move, never tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, Settings
from slaframe.functions.numbers import pct_change, rate
from slaframe.operators.kpis import DIMENSIONS, dimension_counts, kpis_by, ranked, status_counts

# KPI counts that are compared (rates are recomputed from them on each side).
COUNT_MEASURES = (
    "total",
    "customers",
    "sla_within",
    "sla_over",
    "sla_unknown",
    "open",
    "h72_within",
    "h72_over",
    "h72_unknown",
    "fcr_within",
    "fcr_over",
    "fcr_unknown",
)

# The fourteen compared metrics, in reporting order.
COMPARED_METRICS = (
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
    "fcr_judged",
    "fcr_rate",
)
RATE_METRICS = ("sla_rate", "fcr_rate")


def month_pairs(current: DataFrame) -> DataFrame:
    """(period, previous_period) for every month whose previous month also has rows."""
    months = current.select("period").distinct()
    before = months.select(F.add_months("period", 1).alias("period"), F.col("period").alias("previous_period"))
    return months.join(before, "period")


def paired(
    per_period: DataFrame,
    keys: list[str],
    measures: list[str],
    pairs: DataFrame,
    require: str = "either",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Put each key's measures of month P beside those of the month before.

    ``per_period`` holds one row per (period, keys...).  Result: one row per
    compared month and key, with ``prev_<m>`` and ``cur_<m>`` (0 when the key
    has no row in that month) and ``in_prev`` / ``in_cur`` flags.  ``require``
    keeps keys present in 'either' month, in 'both', or in the 'current' one.
    """
    roles = F.explode(
        F.array(
            F.struct(F.col("period").alias("p"), F.lit(True).alias("is_cur")),
            F.struct(F.add_months("period", 1).alias("p"), F.lit(False).alias("is_cur")),
        )
    )
    tagged = per_period.select(roles.alias("t"), *keys, *measures)
    is_cur = F.col("t.is_cur")
    grouped = tagged.groupBy(F.col("t.p").alias("period"), *keys).agg(
        *[F.sum(F.when(is_cur, F.col(m))).alias(f"cur_{m}") for m in measures],
        *[F.sum(F.when(~is_cur, F.col(m))).alias(f"prev_{m}") for m in measures],
        F.bool_or(is_cur).alias("in_cur"),
        F.bool_or(~is_cur).alias("in_prev"),
    )
    grouped = grouped.join(pairs.select("period"), "period", "left_semi")
    if require == "both":
        grouped = grouped.filter(F.col("in_cur") & F.col("in_prev"))
    elif require == "current":
        grouped = grouped.filter(F.col("in_cur"))
    zero = F.lit(0).cast("long")
    return grouped.withColumns(
        {f"{side}_{m}": F.coalesce(F.col(f"{side}_{m}"), zero) for m in measures for side in ("cur", "prev")}
    )


def with_rates(df: DataFrame) -> DataFrame:
    """Judged counts and rates for both sides of a paired KPI table."""
    cols = {}
    for side in ("prev", "cur"):
        for fam in ("sla", "h72", "fcr"):
            w, o = F.col(f"{side}_{fam}_within"), F.col(f"{side}_{fam}_over")
            cols[f"{side}_{fam}_judged"] = w + o
            cols[f"{side}_{fam}_rate"] = rate(w, o)
    return df.withColumns(cols)


def paired_kpis(
    current: DataFrame, keys: list[str], require: str, pairs: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """KPI counts and rates of each key in month P and in the month before."""
    pairs = pairs if pairs is not None else month_pairs(current)
    per_period = kpis_by(current, ["period", *keys])
    return with_rates(paired(per_period, keys, list(COUNT_MEASURES), pairs, require, settings))


def metrics_long(paired_df: DataFrame, keys: list[str], metrics=COMPARED_METRICS) -> DataFrame:
    """One row per compared metric: previous, current, difference, pct_change (doubles)."""
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"prev_{m}").cast("double").alias("previous"),
                F.col(f"cur_{m}").cast("double").alias("current"),
            )
            for m in metrics
        ]
    )
    long = paired_df.select("period", *keys, F.explode(entries).alias("e")).select(
        "period", *keys, "e.metric", "e.previous", "e.current"
    )
    pct = F.when(F.col("metric").isin(*RATE_METRICS), F.lit(None).cast("double")).otherwise(
        pct_change(F.col("current"), F.col("previous"))
    )
    return long.withColumns({"difference": F.col("current") - F.col("previous"), "pct_change": pct})


def kpi_comparison(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fourteen KPIs of every month beside the month before, all desks."""
    return metrics_long(paired_kpis(current, [], "both", settings=settings), []).select(
        "period", "metric", "previous", "current", "difference", "pct_change"
    )


def desk_kpi_comparison(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fourteen KPIs of every desk beside the same desk's previous month."""
    return metrics_long(paired_kpis(current, ["desk"], "both", settings=settings), ["desk"]).select(
        "desk", "period", "metric", "previous", "current", "difference", "pct_change"
    )


def customer_kpi_comparison(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fourteen KPIs of every customer beside the customer's previous month."""
    return metrics_long(paired_kpis(current, ["customer"], "either", settings=settings), ["customer"]).select(
        "customer", "period", "metric", "previous", "current", "difference", "pct_change"
    )


def frequency_comparison(
    current: DataFrame, settings: Settings = DEFAULT_SETTINGS, keys: list[str] = [], pairs: DataFrame | None = None
) -> DataFrame:
    """Ticket counts by customer, main category and request beside the previous month, for each group of ``keys``."""
    counts = dimension_counts(current, ["period", *keys], DIMENSIONS)
    pairs = pairs if pairs is not None else month_pairs(current)
    p = paired(counts, [*keys, "dimension", "value"], ["tickets"], pairs, "either", settings)
    return p.select(
        *keys,
        "period",
        "dimension",
        "value",
        F.col("prev_tickets").alias("previous"),
        F.col("cur_tickets").alias("current"),
        (F.col("cur_tickets") - F.col("prev_tickets")).alias("difference"),
        pct_change(F.col("cur_tickets"), F.col("prev_tickets")).alias("pct_change"),
    )


def status_comparison(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each month's twelve status counts beside the previous month's."""
    counts = status_counts(current, ["period"])
    p = paired(counts, ["family", "status", "ordinal"], ["tickets"], month_pairs(current), "both", settings)
    return p.select(
        "period", "family", "status", F.col("prev_tickets").alias("previous"), F.col("cur_tickets").alias("current")
    )


def status_by_period(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tickets by month role and status (SLA and 72h) for each compared pair; no zero rows."""
    counts = status_counts(current, ["period"]).filter(F.col("family").isin("sla", "h72"))
    p = paired(counts, ["family", "status"], ["tickets"], month_pairs(current), "both", settings)
    roles = F.explode(
        F.array(
            F.struct(F.lit("current").alias("role"), F.col("cur_tickets").alias("tickets")),
            F.struct(F.lit("previous").alias("role"), F.col("prev_tickets").alias("tickets")),
        )
    )
    return (
        p.select("period", "family", "status", roles.alias("r"))
        .select("period", "r.role", "family", "status", "r.tickets")
        .filter(F.col("tickets") > 0)
    )


def top_comparison_long(freq: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The leading current values of each comparison, as previous/current rows."""
    top = ranked(freq, ["period", "dimension"], "current", "value", settings.top_n)
    roles = F.explode(
        F.array(
            F.struct(F.lit("previous").alias("role"), F.col("previous").alias("tickets")),
            F.struct(F.lit("current").alias("role"), F.col("current").alias("tickets")),
        )
    )
    return top.select("period", "dimension", "rank", "value", roles.alias("r")).select(
        "period", "dimension", "rank", "value", "r.role", "r.tickets"
    )


def _extreme(freq: DataFrame, dimension: str, largest: bool) -> DataFrame:
    diff = F.col("difference")
    order = F.struct(-diff if largest else diff, F.col("value"))
    return (
        freq.filter(F.col("dimension") == dimension)
        .groupBy("period")
        .agg(F.min_by("value", order).alias("value"), (F.max(diff) if largest else F.min(diff)).alias("diff"))
    )


def top_movers(freq: DataFrame, pairs: DataFrame) -> DataFrame:
    """The category that grew most, the one that shrank most, the customer that grew most."""
    grew_cat = _extreme(freq, "main_category", True)
    shrank_cat = _extreme(freq, "main_category", False)
    grew_cust = _extreme(freq, "customer", True)

    def keep(df: DataFrame, name: str, positive: bool) -> list[Column]:
        ok = df["diff"] > 0 if positive else df["diff"] < 0
        return [
            F.when(ok, df["value"]).alias(name),
            F.when(ok, df["diff"]).alias(f"{name}_diff"),
        ]

    base = pairs.select("period")
    return (
        base.join(grew_cat, "period", "left")
        .select("period", *keep(grew_cat, "grew_category", True))
        .join(shrank_cat, "period", "left")
        .select("period", "grew_category", "grew_category_diff", *keep(shrank_cat, "shrank_category", False))
        .join(grew_cust, "period", "left")
        .select(
            "period",
            "grew_category",
            "grew_category_diff",
            "shrank_category",
            "shrank_category_diff",
            *keep(grew_cust, "grew_customer", True),
        )
    )


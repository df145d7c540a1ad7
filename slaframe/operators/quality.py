"""Data-quality audits over the current treated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, STATUS_CODES, Settings
from slaframe.functions.numbers import format1
from slaframe.functions.text import match_key
from slaframe.operators.kpis import dimension_counts, kpis_by, leaders

# Completeness checks, in reporting order.
COMPLETENESS_CHECKS = ("total", "no_customer", "no_opening", "no_closing", "no_due", "no_agent")


def completeness_counts(current: DataFrame, keys: list[str], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Wide per-group counts of tickets lacking each field (additive, so they can be summed)."""
    s = settings.sentinel
    return current.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("customer") == s).alias("no_customer"),
        F.count_if(F.col("opened_at").isNull()).alias("no_opening"),
        F.count_if(F.col("closed_at").isNull()).alias("no_closing"),
        F.count_if(F.col("due_at").isNull()).alias("no_due"),
        F.count_if(F.col("agent") == s).alias("no_agent"),
    )


def completeness_long(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Six check rows per group, with a severity colour."""
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), F.lit(i).alias("ordinal"), F.col(name).alias("tickets"))
            for i, name in enumerate(COMPLETENESS_CHECKS, start=1)
        ]
    )
    long = wide.select(*keys, F.explode(checks).alias("c")).select(*keys, "c.check_name", "c.ordinal", "c.tickets")
    severity = (
        F.when(F.col("check_name") == "total", F.lit(None).cast("string"))
        .when(F.col("tickets") == 0, "green")
        .when(F.col("check_name") == "no_opening", "red")
        .otherwise("orange")
    )
    return long.withColumn("severity", severity)


def completeness_audit(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per month: tickets without customer, opening, closing, due time or agent."""
    return completeness_long(completeness_counts(current, ["period"], settings), ["period"])


def totals_reconciliation(current: DataFrame) -> DataFrame:
    """Per month: does the ticket count equal the sum of each status family's buckets?"""
    agg = current.groupBy("period").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sla_status").isin(*STATUS_CODES)).alias("sla_sum"),
        F.count_if(F.col("status_72h").isin(*STATUS_CODES)).alias("h72_sum"),
        F.count_if(F.col("fcr_status").isin(*STATUS_CODES)).alias("fcr_sum"),
        F.count_if(F.col("fcr_status").isin("within", "over")).alias("fcr_judged"),
    )
    checked = F.col("fcr_judged") > 0
    ok = (
        (F.col("total") == F.col("sla_sum"))
        & (F.col("total") == F.col("h72_sum"))
        & (~checked | (F.col("fcr_sum") == F.col("total")))
    )
    return agg.select("period", "total", "sla_sum", "h72_sum", "fcr_sum", checked.alias("fcr_checked"), ok.alias("ok"))


# Audit-matrix indicators: (name, kind) with kind 'count', 'rate' or 'text'.
AUDIT_INDICATORS = (
    ("total", "count"),
    ("sla_within", "count"),
    ("sla_over", "count"),
    ("sla_rate", "rate"),
    ("h72_within", "count"),
    ("h72_over", "count"),
    ("open", "count"),
    ("sla_unknown", "count"),
    ("fcr_within", "count"),
    ("fcr_rate", "rate"),
    ("top_category", "text"),
    ("top_customer", "text"),
)


def audit_matrix(current: DataFrame) -> DataFrame:
    """Twelve indicators per month as text, ready to read across months.

    The one-hour rows are left out everywhere when no month has a ticket
    resolved within one hour.
    """
    k = kpis_by(current, ["period"], with_customers=False)
    return audit_lines(k.join(audit_leaders(current, ["period"]), "period"), [])


def audit_leaders(current: DataFrame, keys: list[str]) -> DataFrame:
    """The most frequent main category and customer of each group: ``top_category``, ``top_customer``."""
    top = leaders(dimension_counts(current, keys, ("customer", "main_category")), [*keys, "dimension"])
    return top.groupBy(*keys).agg(
        F.max(F.when(F.col("dimension") == "main_category", F.col("leader"))).alias("top_category"),
        F.max(F.when(F.col("dimension") == "customer", F.col("leader"))).alias("top_customer"),
    )


def audit_lines(wide: DataFrame, keys: list[str]) -> DataFrame:
    """The indicators of months with KPIs and leaders, as text; every group of ``keys`` is a matrix of its own."""
    wide = wide.withColumn("any_fcr", F.bool_or(F.col("fcr_within") > 0).over(Window.partitionBy(*keys)))

    def text(name: str, kind: str):
        if kind == "count":
            return F.col(name).cast("string")
        if kind == "rate":
            return F.concat(format1(F.col(name)), F.lit("%"))
        return F.col(name)

    entries = F.array(
        *[
            F.struct(F.lit(name).alias("indicator"), F.lit(i).alias("ordinal"), text(name, kind).alias("value"))
            for i, (name, kind) in enumerate(AUDIT_INDICATORS, start=1)
        ]
    )
    long = wide.select(*keys, "period", "any_fcr", F.explode(entries).alias("e")).select(
        *keys, "e.indicator", "e.ordinal", "period", "e.value", "any_fcr"
    )
    return long.filter(F.col("any_fcr") | ~F.col("indicator").isin("fcr_within", "fcr_rate")).drop("any_fcr")



def customer_name_variants(current: DataFrame) -> DataFrame:
    """Customers whose tickets are split over several spellings of one name, with the spelling to keep.

    Spellings belong together if they differ only in case, accents, punctuation or white space.  The one with
    the most tickets is suggested; ties go to the first in binary order.  Names without letters and digits are
    left out.
    """
    spellings = current.groupBy("customer").agg(F.count(F.lit(1)).alias("tickets"))
    same = Window.partitionBy("match_key")
    return (
        spellings.withColumn("match_key", match_key(F.col("customer")))
        .where("match_key <> ''")
        .withColumns(
            {
                "spellings": F.count(F.lit(1)).over(same),
                "group_tickets": F.sum("tickets").over(same),
                "suggested_name": F.min_by("customer", F.struct(-F.col("tickets"), "customer")).over(same),
            }
        )
        .where("spellings > 1")
        .select("match_key", "customer", "tickets", "group_tickets", "suggested_name")
    )

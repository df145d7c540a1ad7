"""Match tickets with any number of saved filters through an index.

Filters stay a table: they are never read on the driver, and the plan is the same for ten or for a million.
Each filter is listed under the values of one of its lists, the one that the fewest tickets have.  A ticket
meets only the filters listed under one of its own values, and the other lists and the dates decide.  A
ticket has one value per column, so it meets a filter once at most.  Filters that restrict nothing but the
opening date are listed under the months that their range covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.operators.filters import PRESET_LISTS
from slaframe.session import materialize

MONTH = "opened_month"


def _keys() -> Column:
    """The index entries that a ticket looks up."""
    values = {column: F.col(column) for _, column in PRESET_LISTS} | {MONTH: F.date_format("opened_at", "yyyy-MM")}
    return F.explode(F.array(*[F.struct(F.lit(field).alias("field"), value.alias("value")) for field, value in values.items()]))


def _used(values: Column) -> Column:
    return F.coalesce(F.size(values), F.lit(0)) > 0


def index_filters(tickets: DataFrame, filters: DataFrame) -> DataFrame:
    """The entries of every filter: ``preset_id``, ``field``, ``value``."""
    lists = F.array(*[F.struct(F.lit(column).alias("field"), F.array_distinct(name).alias("values")) for name, column in PRESET_LISTS])
    listed = filters.select("preset_id", F.explode(F.filter(lists, lambda one: _used(one["values"]))).alias("list"))
    entries = listed.select("preset_id", "list.field", F.explode("list.values").alias("value"))
    counts = tickets.select(_keys().alias("key")).groupBy("key.field", "key.value").agg(F.count(F.lit(1)).alias("tickets"))
    met = entries.join(counts, ["field", "value"], "left").groupBy("preset_id", "field").agg(F.coalesce(F.sum("tickets"), F.lit(0)).alias("met"))
    rarest = met.groupBy("preset_id").agg(F.min_by("field", F.struct("met", "field")).alias("field"))

    first, last = tickets.agg(F.to_date(F.min("opened_at")), F.to_date(F.max("opened_at"))).first()
    start = F.trunc(F.greatest("opened_from", F.lit(first).cast("date")), "month")
    end = F.least("opened_to", F.lit(last).cast("date"))
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    unlisted = ~F.exists(lists, lambda one: _used(one["values"]))
    names = F.transform(months, lambda month: F.date_format(month, "yyyy-MM"))
    by_date = filters.where(unlisted).select("preset_id", F.lit(MONTH).alias("field"), F.explode(names).alias("value"))
    return entries.join(rarest, ["preset_id", "field"]).select("preset_id", "field", "value").union(by_date)


def match_filters(tickets: DataFrame, filters: DataFrame) -> DataFrame:
    """``tickets`` once for every filter they pass, with its ``preset_id``.

    ``filters`` has the columns of the saved filters, ``preset_id`` being unique.  A ticket passes if every
    list that isn't null or empty holds its value exactly and it was opened within the range; a null bound
    doesn't limit, but a ticket without an opening date never passes.  A list of nulls lets nothing pass.
    """
    opened = tickets.where(F.col("opened_at").isNotNull())
    index = index_filters(opened, filters)
    keyed = opened.select(F.struct("*").alias("ticket"), _keys().alias("key"))
    met = keyed.join(index, (F.col("key.field") == F.col("field")) & (F.col("key.value") == F.col("value"))).select("preset_id", "ticket")
    rules = filters.select("preset_id", F.struct(*[name for name, _ in PRESET_LISTS], "opened_from", "opened_to").alias("rule"))
    day = F.to_date("ticket.opened_at")
    passes = F.coalesce(day >= F.col("rule.opened_from"), F.lit(True)) & F.coalesce(day <= F.col("rule.opened_to"), F.lit(True))
    for name, column in PRESET_LISTS:
        passes &= ~_used(F.col("rule")[name]) | F.array_contains(F.col("rule")[name], F.col("ticket")[column])
    return met.join(rules, "preset_id").where(passes).select("preset_id", "ticket.*")


def filter_volumes(current: DataFrame, filters: DataFrame) -> DataFrame:
    """Tickets, breaches and open tickets that every filter shows; zeros where nothing passes.

    Tickets that no filter can tell apart are counted first, so a customer with a third of all tickets meets
    its filters as a few rows.
    """
    columns = [column for _, column in PRESET_LISTS]
    alike = current.where(F.col("opened_at").isNotNull()).groupBy(*columns, F.to_date("opened_at").alias("opened_at"))
    passing = match_filters(materialize(alike.agg(F.count(F.lit(1)).alias("tickets"))), filters)
    having = lambda status: F.sum(F.when(F.col("sla_status") == status, F.col("tickets")).otherwise(0))
    volumes = passing.groupBy("preset_id").agg(F.sum("tickets").alias("total"), having("over").alias("sla_over"), having("open").alias("open"))
    return filters.select("preset_id").join(volumes, "preset_id", "left").na.fill(0, ["total", "sla_over", "open"])

"""Tickets opened, closed, open and overdue at the end of every day.

A ticket is a few events, not a row for each day it stays open: it joins the backlog on one day and leaves it
on another.  Events are summed by desk and day, and running sums over the days give the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaframe.session import materialize

MEASURES = ("opened", "closed", "open", "overdue")


def daily_events(current: DataFrame) -> DataFrame:
    """Changes by ``desk`` and ``day``, with the first and last month of the tickets behind them.

    ``opened`` and ``closed`` count tickets of that day; ``open`` and ``overdue`` are what the day adds to the
    backlog.  A ticket closed before it was opened never joins the backlog.  Tickets without an opening have
    no events but a row without a day, since their months count.
    """
    day = {name: F.to_date(f"{name}_at") for name in ("opened", "closed", "due")}
    stays = F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at"))
    late_from = F.greatest(day["opened"], day["due"])
    late = stays & F.col("due_at").isNotNull() & (F.col("closed_at").isNull() | (day["closed"] > late_from))

    def event(when, on, **changes: int):
        return F.when(when, F.struct(on.alias("day"), *[F.lit(changes.get(name, 0)).cast("long").alias(name) for name in MEASURES]))

    known, closed = F.col("opened_at").isNotNull(), F.col("closed_at").isNotNull()
    events = F.array(
        event(known, day["opened"], opened=1),
        event(known & closed, day["closed"], closed=1),
        event(known & stays, day["opened"], open=1),
        event(known & stays & closed, day["closed"], open=-1),
        event(known & late, late_from, overdue=1),
        event(known & late & closed, day["closed"], overdue=-1),
        event(~known, F.lit(None).cast("date")),
    )
    rows = current.select("desk", "period", F.inline(F.array_compact(events)))
    return rows.groupBy("desk", "day").agg(*[F.sum(name).alias(name) for name in MEASURES], F.min("period").alias("first"), F.max("period").alias("last"))


def daily_backlog(current: DataFrame) -> DataFrame:
    """One row per desk and day, from its first month to its last: ``opened``, ``closed``, ``open``, ``overdue``.

    Days without tickets are included.  What happened before the first day counts in its backlog.
    """
    events = materialize(daily_events(current))
    spans = events.groupBy("desk").agg(F.min("first").alias("first"), F.last_day(F.max("last")).alias("last"))
    days = spans.select("desk", F.explode(F.sequence("first", "last")).alias("day"))
    inside = F.col("day") >= F.col("first")
    moved = events.drop("first", "last").join(spans, "desk").where("day <= last").select(
        "desk", F.greatest("day", "first").alias("day"), *[F.when(inside, F.col(name)).otherwise(0).alias(name) for name in MEASURES[:2]], *MEASURES[2:]
    )
    changes = moved.groupBy("desk", "day").agg(*[F.sum(name).alias(name) for name in MEASURES])
    so_far = Window.partitionBy("desk").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = lambda name: F.coalesce(F.col(name), F.lit(0).cast("long"))
    totals = [F.sum(known(name)).over(so_far).alias(name) for name in MEASURES[2:]]
    return days.join(changes, ["desk", "day"], "left").select("desk", "day", *[known(name).alias(name) for name in MEASURES[:2]], *totals)

"""Agent scorecards and top-k rankings per month.

Top-k lists filter on ``row_number() <= k`` over a window partitioned by the
month (and dimension).  Spark turns that into a per-task group limit ahead of
the shuffle, so only the k leading rows of each task are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, Settings
from slaframe.functions.numbers import rate, round1
from slaframe.operators.kpis import FAMILIES, dimension_counts, ranked

def agent_counts(current: DataFrame, keys: list[str] = ["period", "agent"]) -> DataFrame:
    """Additive per-agent counts: the part of the scorecard that can be summed.

    Handling time is kept as an exact sum of seconds and a count, so the mean
    does not depend on how rows were partitioned.
    """
    seconds = F.timestamp_diff("SECOND", F.col("opened_at"), F.col("closed_at"))
    return current.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(F.col("sla_status") != "open").alias("closed"),
        F.count_if(F.col("sla_status") == "within").alias("sla_within"),
        F.count_if(F.col("sla_status") == "over").alias("sla_over"),
        F.count_if(F.col("sla_status") == "unknown").alias("sla_unknown"),
        F.count_if(F.col("status_72h") == "within").alias("h72_within"),
        F.count_if(F.col("status_72h") == "over").alias("h72_over"),
        F.count_if(F.col("status_72h") == "unknown").alias("h72_unknown"),
        F.coalesce(F.sum(seconds), F.lit(0)).cast("long").alias("hours_seconds"),
        F.count(seconds).alias("hours_n"),
    )


def finish_scorecard(counts: DataFrame, keys: list[str] = ["period", "agent"]) -> DataFrame:
    """Scorecard columns from additive counts; mean and rates rounded to one decimal."""
    mean = F.when(F.col("hours_n") == 0, F.lit(0.0)).otherwise(
        F.col("hours_seconds") / (F.lit(3600.0) * F.col("hours_n"))
    )
    return counts.select(
        *keys,
        "assigned",
        "closed",
        (F.col("assigned") - F.col("closed")).alias("open"),
        "sla_within",
        "sla_over",
        "sla_unknown",
        "h72_within",
        "h72_over",
        "h72_unknown",
        round1(mean).alias("mean_hours"),
        round1(rate(F.col("sla_within"), F.col("sla_over"))).alias("sla_rate"),
        round1(rate(F.col("h72_within"), F.col("h72_over"))).alias("h72_rate"),
    )


def agent_scorecard(current: DataFrame) -> DataFrame:
    """Per month and agent: workload, closings, backlog, SLA and 72h results, mean hours."""
    return finish_scorecard(agent_counts(current))


def desk_agent_scorecard(current: DataFrame) -> DataFrame:
    """The agent scorecard split by desk, for agents who serve several desks."""
    keys = ["desk", "period", "agent"]
    return finish_scorecard(agent_counts(current, keys), keys)


def agent_quality_ranking(scorecard: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Top agents by rounded SLA rate among those with enough closed tickets."""
    candidates = scorecard.filter(F.col("closed") >= settings.min_closed_for_quality)
    return ranked(candidates, ["period"], "sla_rate", "agent", settings.top_n).select(
        "period", "rank", "agent", "closed", "sla_rate"
    )


def agent_workload_ranking(scorecard: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return ranked(scorecard, ["period"], "assigned", "agent", settings.top_n).select(
        "period", "rank", "agent", "assigned"
    )


def agent_handling_time(scorecard: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean hours of the busiest agents who closed anything (ordered by workload)."""
    closers = scorecard.filter(F.col("closed") > 0)
    return ranked(closers, ["period"], "assigned", "agent", settings.top_n).select(
        "period", "rank", "agent", "assigned", "mean_hours"
    )


def top_agents_status_mix(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tickets of each month's busiest agents by SLA and by 72-hour status."""
    stacked = current.select(
        "period",
        "agent",
        F.explode(
            F.array(
                F.struct(F.lit("sla").alias("family"), F.col(FAMILIES["sla"]).alias("status")),
                F.struct(F.lit("h72").alias("family"), F.col(FAMILIES["h72"]).alias("status")),
            )
        ).alias("s"),
    ).select("period", "agent", "s.family", "s.status")
    counts = stacked.groupBy("period", "agent", "family", "status").agg(F.count(F.lit(1)).alias("tickets"))
    per_agent = counts.filter(F.col("family") == "sla").groupBy("period", "agent").agg(
        F.sum("tickets").alias("assigned")
    )
    busiest = ranked(per_agent, ["period"], "assigned", "agent", settings.top_n).select("period", "agent")
    return counts.join(busiest, ["period", "agent"], "left_semi").select(
        "period", "family", "agent", "status", "tickets"
    )


def top_by_volume(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each month's leading customers, main categories and requests by tickets."""
    counts = dimension_counts(current, ["period"])
    return ranked(counts, ["period", "dimension"], "tickets", "value", settings.top_n).select(
        "period", "dimension", "rank", "value", "tickets"
    )


def top_requests_where(current: DataFrame, column: str, status: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each month's leading requests among tickets whose ``column`` equals ``status``."""
    counts = (
        current.filter(F.col(column) == status).groupBy("period", "request").agg(F.count(F.lit(1)).alias("tickets"))
    )
    return ranked(counts, ["period"], "tickets", "request", settings.top_n).select(
        "period", "rank", "request", "tickets"
    )


def top_breach_causes(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return top_requests_where(current, "sla_status", "over", settings)


def top_delay_causes(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return top_requests_where(current, "status_72h", "over", settings)

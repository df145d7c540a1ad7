"""Rule-based findings over KPI tables: bands, verdicts, improvements, alerts.

Each rule is a column expression over a paired KPI table (one row per
compared month, optionally per customer), so one job judges every month and
every customer at once.  Firing rules are emitted by exploding an array of
optional structs and dropping the nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, Settings
from slaframe.operators.compare import frequency_comparison, metrics_long, month_pairs, paired_kpis, top_movers
from slaframe.functions.numbers import pct_change
from slaframe.operators.kpis import kpis_by, root_causes


def band(rate: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """'green' at or above the green rate, 'red' below the red rate, else 'orange'."""
    return (
        F.when(rate >= F.lit(settings.green_rate), "green")
        .when(rate < F.lit(settings.red_rate), "red")
        .otherwise("orange")
    )


def sla_rating(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    k = kpis_by(current, ["period"], with_customers=False)
    return k.select("period", "sla_rate", band(F.col("sla_rate"), settings).alias("band"))


def category_sla_rating(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    k = kpis_by(current, ["period", "main_category"], with_customers=False)
    return k.select("period", "main_category", "sla_judged", "sla_rate", band(F.col("sla_rate"), settings).alias("band"))


def customer_sla_rating(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """SLA band of every customer in every month (rate 0.0, red, when nothing is judged)."""
    k = kpis_by(current, ["period", "customer"], with_customers=False)
    return k.select("period", "customer", "sla_judged", "sla_rate", band(F.col("sla_rate"), settings).alias("band"))


# Metrics judged month over month, with the direction that counts as good.
VERDICT_POLARITY = (
    ("total", "down_good_up_warning"),
    ("customers", "down_good_up_warning"),
    ("sla_within", "up_good"),
    ("sla_over", "down_good"),
    ("sla_rate", "up_good"),
    ("h72_within", "up_good"),
    ("h72_over", "down_good"),
    ("open", "down_good"),
    ("fcr_within", "up_good"),
    ("fcr_rate", "up_good"),
)


def kpi_delta_verdicts(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """good / bad / warning / neutral for ten KPI changes of every compared month."""
    p = paired_kpis(current, [], "both", settings=settings)
    long = metrics_long(p.withColumn("fcr_any", (F.col("prev_fcr_judged") > 0) | (F.col("cur_fcr_judged") > 0)),
                        ["fcr_any"], [m for m, _ in VERDICT_POLARITY])
    polarity = F.create_map(*[x for m, pol in VERDICT_POLARITY for x in (F.lit(m), F.lit(pol))])[F.col("metric")]
    d = F.col("difference")
    verdict = (
        F.when(d == 0, "neutral")
        .when(polarity == "up_good", F.when(d > 0, "good").otherwise("bad"))
        .when(polarity == "down_good", F.when(d < 0, "good").otherwise("bad"))
        .otherwise(F.when(d < 0, "good").otherwise("warning"))
    )
    keep = ~F.col("metric").isin("fcr_within", "fcr_rate") | F.col("fcr_any")
    return long.filter(keep).select("period", "metric", "difference", verdict.alias("verdict"))


def _firing(rows: list[tuple[int, str, Column, Column]]) -> Column:
    """Array of (ordinal, rule, direction, difference) structs for rules whose direction is set."""
    return F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(ordinal).alias("ordinal"),
                    F.lit(rule).alias("rule"),
                    direction.alias("direction"),
                    diff.cast("double").alias("difference"),
                )
                for ordinal, rule, direction, diff in rows
            ]
        ),
        lambda x: x["direction"].isNotNull(),
    )


def change_rules(settings: Settings = DEFAULT_SETTINGS) -> list[tuple[int, str, Column, Column]]:
    """The six change rules over a paired KPI row."""

    def diff(m: str) -> Column:
        return F.col(f"cur_{m}") - F.col(f"prev_{m}")

    def lower_better(d: Column) -> Column:
        return F.when(d < 0, "improved").when(d > 0, "worsened")

    def higher_better(d: Column, margin: float = 0.0) -> Column:
        return F.when(d > F.lit(margin), "improved").when(d < F.lit(-margin), "worsened")

    fcr_ok = (F.col("prev_fcr_judged") > 0) & (F.col("cur_fcr_judged") > 0)
    pts = settings.rate_change_points
    return [
        (1, "volume", lower_better(diff("total")), diff("total")),
        (2, "sla_rate", higher_better(diff("sla_rate"), pts), diff("sla_rate")),
        (3, "sla_over", lower_better(diff("sla_over")), diff("sla_over")),
        (4, "h72_within", higher_better(diff("h72_within")), diff("h72_within")),
        (5, "open", lower_better(diff("open")), diff("open")),
        (6, "fcr_rate", F.when(fcr_ok, higher_better(diff("fcr_rate"), pts)), diff("fcr_rate")),
    ]


def change_findings(
    current: DataFrame, keys: list[str] = [], require: str = "both", settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """What improved and what worsened against the previous month, per key group."""
    p = paired_kpis(current, keys, require, settings=settings)
    return p.select("period", *keys, F.explode(_firing(change_rules(settings))).alias("f")).select(
        "period", *keys, "f.ordinal", "f.rule", "f.direction", "f.difference"
    )


def attention_alerts(
    current: DataFrame, keys: list[str] = [], require: str = "both", settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Up to four alerts on each compared month (and key group)."""
    p = paired_kpis(current, keys, require, settings=settings)
    causes = root_causes(current, ["period", *keys])
    j = p.join(causes, ["period", *keys], "left")
    fcr_ok = (F.col("prev_fcr_judged") > 0) & (F.col("cur_fcr_judged") > 0)
    null_text = F.lit(None).cast("string")
    alerts = F.filter(
        F.array(
            F.when(F.col("cur_sla_over") > 0, F.struct(
                F.lit(1).alias("ordinal"), F.lit("breaches").alias("alert"),
                F.col("cur_sla_over").cast("double").alias("value"), F.col("breach_cause").alias("cause"))),
            F.when(F.col("cur_open") > 0, F.struct(
                F.lit(2).alias("ordinal"), F.lit("open").alias("alert"),
                F.col("cur_open").cast("double").alias("value"), null_text.alias("cause"))),
            F.when(F.col("cur_h72_over") > 0, F.struct(
                F.lit(3).alias("ordinal"), F.lit("over_72h").alias("alert"),
                F.col("cur_h72_over").cast("double").alias("value"), F.col("delay_cause").alias("cause"))),
            F.when(fcr_ok & (F.col("cur_fcr_rate") < F.lit(settings.fcr_target_rate)), F.struct(
                F.lit(4).alias("ordinal"), F.lit("fcr_below_target").alias("alert"),
                F.col("cur_fcr_rate").alias("value"), null_text.alias("cause"))),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select("period", *keys, F.explode(alerts).alias("a")).select(
        "period", *keys, "a.ordinal", "a.alert", "a.value", "a.cause"
    )


def main_concern(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The first of breaches, open backlog or over-72h tickets that rose, with its cause."""
    p = paired_kpis(current, [], "both", settings=settings).join(root_causes(current), "period", "left")

    def rose(m: str) -> Column:
        return F.col(f"cur_{m}") > F.col(f"prev_{m}")

    concern = F.when(rose("sla_over"), "breaches").when(rose("open"), "open").when(rose("h72_over"), "over_72h").otherwise(
        "none"
    )
    metric = {"breaches": "sla_over", "open": "open", "over_72h": "h72_over"}
    cause = F.when(concern == "breaches", F.col("breach_cause")).when(concern != "none", F.col("delay_cause"))

    def pick(side: str) -> Column:
        out = None
        for name, m in metric.items():
            out = F.when(concern == name, F.col(f"{side}_{m}")) if out is None else out.when(concern == name, F.col(f"{side}_{m}"))
        return out

    return p.select(
        "period", concern.alias("concern"), cause.alias("cause"),
        pick("prev").alias("previous"), pick("cur").alias("current"),
    )


def _fmt_int(c: Column) -> Column:
    return F.translate(F.format_number(c.cast("long"), 0), ",", ".")


def _fmt_pct(c: Column) -> Column:
    return F.concat(F.translate(F.format_number(c, 1), ",.", ".,"), F.lit("%"))


def _fmt_signed(c: Column) -> Column:
    sign = F.when(c > 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(sign, F.translate(F.format_number(c, 1), ",.", ".,"))


def executive_summary(current: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One paragraph per compared month, in Portuguese, from fixed sentence templates.

    It states the direction of volume and SLA rate, the SLA counts, 72-hour
    results, backlog, the one-hour rate, the largest movers and the main
    concern.  Columns: period, previous_period, summary.
    """
    pairs = month_pairs(current)
    p = paired_kpis(current, [], "both", pairs, settings)
    movers = top_movers(frequency_comparison(current, settings), pairs)
    concern = main_concern(current, settings)
    j = p.join(pairs, "period").join(movers, "period", "left").join(concern, "period", "left")

    def direction(d: Column, up: str, down: str, same: str) -> Column:
        return F.when(d > 0, F.lit(up)).when(d < 0, F.lit(down)).otherwise(F.lit(same))

    vol_d = F.col("cur_total") - F.col("prev_total")
    rate_d = F.col("cur_sla_rate") - F.col("prev_sla_rate")
    prev_label = F.date_format("previous_period", "MM/yyyy")
    sentences = [
        F.concat(
            F.lit("O volume de chamados "),
            direction(vol_d, "aumentou", "diminuiu", "manteve-se estável"),
            F.lit(" em relação a "), prev_label, F.lit(": "), _fmt_int(F.col("cur_total")),
            F.lit(" chamados, contra "), _fmt_int(F.col("prev_total")),
            F.coalesce(
                F.concat(F.lit(" ("), _fmt_signed(pct_change(F.col("cur_total"), F.col("prev_total"), False)), F.lit("%)")),
                F.lit(""),
            ),
            F.lit("."),
        ),
        F.concat(
            F.lit("A taxa de SLA "),
            direction(rate_d, "subiu para ", "caiu para ", "ficou estável em "),
            _fmt_pct(F.col("cur_sla_rate")), F.lit(" ("), _fmt_signed(rate_d), F.lit(" p.p.), com "),
            _fmt_int(F.col("cur_sla_within")), F.lit(" chamados dentro e "), _fmt_int(F.col("cur_sla_over")),
            F.lit(" fora do prazo."),
        ),
        F.concat(
            _fmt_int(F.col("cur_h72_within")), F.lit(" chamados foram tratados em até 72h e "),
            _fmt_int(F.col("cur_h72_over")), F.lit(" acima disso; "), _fmt_int(F.col("cur_open")),
            F.lit(" seguem em aberto."),
        ),
        F.when(
            (F.col("cur_fcr_judged") > 0),
            F.concat(F.lit("A resolução em até 1h ficou em "), _fmt_pct(F.col("cur_fcr_rate")), F.lit(".")),
        ),
        F.when(
            F.col("grew_category").isNotNull(),
            F.concat(F.lit("A categoria que mais cresceu foi "), F.col("grew_category"), F.lit(" (+"),
                     _fmt_int(F.col("grew_category_diff")), F.lit(").")),
        ),
        F.when(
            F.col("shrank_category").isNotNull(),
            F.concat(F.lit("A que mais caiu foi "), F.col("shrank_category"), F.lit(" ("),
                     _fmt_int(F.col("shrank_category_diff")), F.lit(").")),
        ),
        F.when(
            F.col("grew_customer").isNotNull(),
            F.concat(F.lit("O cliente com maior aumento foi "), F.col("grew_customer"), F.lit(" (+"),
                     _fmt_int(F.col("grew_customer_diff")), F.lit(").")),
        ),
        F.when(F.col("concern") == "breaches",
               F.concat(F.lit("Ponto de atenção: as quebras de SLA aumentaram; principal causa: "), F.col("cause"), F.lit(".")))
        .when(F.col("concern") == "open",
              F.concat(F.lit("Ponto de atenção: o backlog em aberto aumentou; principal causa de atraso: "), F.col("cause"), F.lit(".")))
        .when(F.col("concern") == "over_72h",
              F.concat(F.lit("Ponto de atenção: os chamados acima de 72h aumentaram; principal causa: "), F.col("cause"), F.lit("."))),
    ]
    return j.select("period", "previous_period", F.concat_ws(" ", *sentences).alias("summary"))

"""Golden tests on hand-written exports: treated rows, KPIs, scorecard, comparisons, findings."""

import pytest
from pyspark.sql import functions as F

from slaframe.operators import compare, findings, kpis, quality, rankings, treat
from tests.golden import APRIL_FILE, MAY_FILE, golden_tables

S = "Não informado"

# ticket -> (customer, main_category, request, agent, sla, hours, 72h, fcr)
EXPECTED = {
    "1": ("Alfa", "Rede", "Rede - VPN", "Ana", "within", 1.0, "within", "within"),
    "2": ("Alfa", "Rede", "Rede - VPN", "Ana", "over", 61 / 60, "within", "over"),
    "3": ("Beta Sul", "Acesso", "Acesso - Senha", "Ana", "within", 72.0, "within", "over"),
    "4": ("Beta Sul", "Rede", "Rede - VPN", "Ana", "over", 72 + 1 / 60, "over", "over"),
    "5": ("LOJA DO BAIRRO", "Acesso", f"Acesso - {S}", "Ana", "unknown", 0.5, "within", "within"),
    "6": ("ÓRBITA LTDA", S, f"{S} - {S}", S, "open", None, "open", "open"),
    "7": (S, "Rede", "Rede - Wi-Fi", "Bia", "within", None, "unknown", "unknown"),
    "8": ("Alfa", S, " - ", "Bia", "within", -2.0, "within", "within"),
    "9": ("Alfa", "Rede", "Rede - VPN", "Bia", "open", None, "open", "open"),
    "21": ("Alfa", "Rede", "Rede - VPN", "Ana", "within", 0.5, "within", "within"),
    "22": ("Gama", "Impressora", "Impressora - Toner", "Bia", "over", 96.0, "over", "over"),
    "23": ("Gama", "Impressora", "Impressora - Toner", "Bia", "within", None, "unknown", "unknown"),
    "24": ("Alfa", "Acesso", "Acesso - Senha", S, "open", None, "open", "open"),
}


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def current(tables):
    return treat.current_tickets(treat.treated_tickets(tables)).cache()


def test_treated_rows(current):
    rows = {r["ticket_id"]: r for r in current.collect()}
    assert set(rows) == set(EXPECTED)
    for ticket, (cust, cat, req, agent, sla, hours, h72, fcr) in EXPECTED.items():
        r = rows[ticket]
        assert (r["customer"], r["main_category"], r["request"], r["agent"]) == (cust, cat, req, agent), ticket
        assert (r["sla_status"], r["status_72h"], r["fcr_status"]) == (sla, h72, fcr), ticket
        if hours is None:
            assert r["handling_hours"] is None, ticket
        else:
            assert r["handling_hours"] == pytest.approx(hours), ticket
    assert {r["period"].isoformat() for r in rows.values()} == {"2026-05-01", "2026-04-01"}
    assert not any(r["superseded"] or r["agent_is_approximate"] for r in rows.values())


def test_rule_priority(tables):
    rows = {r["line_no"]: r["rule_priority"] for r in treat.customer_consolidation(tables).filter(
        F.col("file_id") == MAY_FILE).collect()}
    assert rows[6] == 2 and rows[7] == 1 and rows[2] is None


def test_kpis(current):
    k = {r["period"].month: r for r in kpis.kpi_summary(current).collect()}
    may, april = k[5], k[4]
    assert (may["total"], may["customers"], may["sla_within"], may["sla_over"], may["sla_unknown"], may["open"]) == (
        9, 5, 4, 2, 1, 2)
    assert may["sla_rate"] == pytest.approx(400 / 6)
    assert (may["h72_within"], may["h72_over"], may["h72_unknown"]) == (5, 1, 1)
    assert (may["fcr_within"], may["fcr_over"], may["fcr_rate"]) == (3, 3, 50.0)
    assert (april["total"], april["customers"], april["sla_within"], april["sla_over"], april["open"]) == (4, 2, 2, 1, 1)
    assert (april["h72_within"], april["h72_over"], april["h72_unknown"]) == (1, 1, 1)


def test_scorecard(current):
    sc = {(r["period"].month, r["agent"]): r for r in rankings.agent_scorecard(current).collect()}
    ana, bia, nobody = sc[(5, "Ana")], sc[(5, "Bia")], sc[(5, S)]
    assert (ana["assigned"], ana["closed"], ana["open"], ana["mean_hours"], ana["sla_rate"], ana["h72_rate"]) == (
        5, 5, 0, 29.3, 50.0, 80.0)
    assert (bia["assigned"], bia["closed"], bia["open"], bia["mean_hours"], bia["sla_rate"], bia["h72_rate"]) == (
        3, 2, 1, -2.0, 100.0, 100.0)
    assert (nobody["assigned"], nobody["closed"], nobody["mean_hours"], nobody["sla_rate"]) == (1, 0, 0.0, 0.0)
    quality_rank = rankings.agent_quality_ranking(rankings.agent_scorecard(current)).filter("period = '2026-05-01'")
    assert [(r["rank"], r["agent"]) for r in quality_rank.collect()] == [(1, "Ana")]


def test_busiest_agents(current):
    times = rankings.agent_handling_time(rankings.agent_scorecard(current)).collect()
    assert {(r["period"].month, r["rank"], r["agent"], r["mean_hours"]) for r in times} == {
        (4, 1, "Bia", 96.0), (4, 2, "Ana", 0.5), (5, 1, "Ana", 29.3), (5, 2, "Bia", -2.0)}
    mix = rankings.top_agents_status_mix(current).filter("period = '2026-05-01' and family = 'sla'")
    assert {(r["agent"], r["status"], r["tickets"]) for r in mix.collect()} == {
        ("Ana", "within", 2), ("Ana", "over", 2), ("Ana", "unknown", 1), ("Bia", "within", 2), ("Bia", "open", 1), (S, "open", 1)}


def test_comparisons_by_desk_and_status(current):
    desks = compare.desk_kpi_comparison(current).filter("metric = 'total'").collect()
    assert [(r["desk"], r["previous"], r["current"], r["pct_change"]) for r in desks] == [("desk01", 4, 9, 125)]
    statuses = compare.status_by_period(current).filter("family = 'sla'").collect()
    assert {(r["role"], r["status"], r["tickets"]) for r in statuses} == {
        ("previous", "within", 2), ("previous", "over", 1), ("previous", "open", 1),
        ("current", "within", 4), ("current", "over", 2), ("current", "unknown", 1), ("current", "open", 2)}


def test_verdicts(current):
    verdicts = {r["metric"]: r["verdict"] for r in findings.kpi_delta_verdicts(current).collect()}
    assert verdicts == {
        "total": "warning", "customers": "warning", "sla_within": "good", "sla_over": "bad", "sla_rate": "neutral",
        "h72_within": "good", "h72_over": "neutral", "open": "bad", "fcr_within": "good", "fcr_rate": "neutral"}


def test_frequency_comparison(current):
    freq = compare.frequency_comparison(current).filter(F.col("dimension") == "main_category")
    got = {r["value"]: (r["previous"], r["current"], r["difference"], r["pct_change"]) for r in freq.collect()}
    assert got == {
        "Rede": (1, 5, 4, 400.0),
        "Acesso": (1, 2, 1, 100.0),
        S: (0, 2, 2, None),
        "Impressora": (2, 0, -2, -100.0),
    }
    total_change = freq.agg(F.sum("difference")).first()[0]
    assert total_change == 9 - 4


def test_movers_ties_go_to_smallest_value(current):
    movers = compare.top_movers(compare.frequency_comparison(current), compare.month_pairs(current)).first()
    assert (movers["grew_category"], movers["grew_category_diff"]) == ("Rede", 4)
    assert (movers["shrank_category"], movers["shrank_category_diff"]) == ("Impressora", -2)
    assert (movers["grew_customer"], movers["grew_customer_diff"]) == ("Alfa", 2)


def test_alerts_and_concern(current):
    alerts = [(r["alert"], r["value"], r["cause"]) for r in findings.attention_alerts(current).orderBy("ordinal").collect()]
    assert alerts == [
        ("breaches", 2.0, "Rede - VPN"),
        ("open", 2.0, None),
        ("over_72h", 1.0, "Rede - VPN"),
        ("fcr_below_target", 50.0, None),
    ]
    concern = findings.main_concern(current).first()
    assert (concern["concern"], concern["cause"], concern["previous"], concern["current"]) == (
        "breaches", "Rede - VPN", 1, 2)


def test_change_findings(current):
    got = {r["rule"]: r["direction"] for r in findings.change_findings(current).collect()}
    assert got["volume"] == "worsened" and got["sla_over"] == "worsened" and got["open"] == "worsened"
    assert got["h72_within"] == "improved"
    assert "fcr_rate" not in got


def test_status_distribution_has_zeros(current):
    dist = kpis.status_distribution(current).filter("period = '2026-04-01' and family = 'sla'")
    assert {r["status"]: r["tickets"] for r in dist.collect()} == {"within": 2, "over": 1, "unknown": 0, "open": 1}


def test_reconciliation_catches_corrupted_status(current):
    assert all(r["ok"] for r in quality.totals_reconciliation(current).collect())
    broken = current.withColumn(
        "sla_status", F.when(F.col("ticket_id") == "1", F.lit("lost")).otherwise(F.col("sla_status")))
    rows = {r["period"].month: r["ok"] for r in quality.totals_reconciliation(broken).collect()}
    assert rows == {5: False, 4: True}


def test_later_file_supersedes(spark):
    import datetime as dt

    from tests.golden import HEADER

    corrected = (103, "desk01/tickets 2026-04 (corrigido).csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 5, 9))
    rows = [(103, 2, ["31", "Zeta", "Rui", "06/04/2026 08:00", "06/04/2026 09:00", "", "Rede", "VPN", "Ana"])]
    tables = golden_tables(spark, extra_files=[corrected], extra_rows=rows)
    treated = treat.treated_tickets(tables)
    flags = {r["file_id"]: r["superseded"] for r in treated.select("file_id", "superseded").distinct().collect()}
    assert flags == {MAY_FILE: False, APRIL_FILE: True, 103: False}
    april = kpis.kpi_summary(treat.current_tickets(treated)).filter("period = '2026-04-01'").first()
    assert april["total"] == 1 and april["sla_unknown"] == 1


def test_late_upload_audit(spark):
    import datetime as dt

    from slaframe.operators import manifest
    from tests.golden import HEADER

    late = (107, "desk01/tickets 2026-03.csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 6, 10))
    rows = [(107, 2, ["41", "Zeta", "Rui", "06/03/2026 08:00", "", "", "Rede", "VPN", "Ana"])]
    tables = golden_tables(spark, extra_files=[late], extra_rows=rows)
    audit = manifest.late_upload_audit(tables, treat.treated_tickets(tables)).collect()
    assert [(r["file_id"], r["months_late"], r["tickets"], r["counts"]) for r in audit] == [(107, 2, 1, True)]

"""Reports and file audits with every expected figure counted by hand from the exports in ``tests/golden.py``."""

import datetime as dt

import pytest

from slaframe.operators import binding, compare, findings, kpis, manifest, quality, rankings, treat
from slaframe.sources import records
from tests.golden import HEADER, MAY_FILE, golden_tables

S = "Não informado"
TWO_THIRDS = pytest.approx(200 / 3)


@pytest.fixture(scope="module")
def current(spark):
    return treat.current_treated_tickets(golden_tables(spark)).cache()


def months(df, *columns, where="true"):
    """Rows of ``df`` by month, as sorted tuples of ``columns``."""
    got = {}
    for row in df.where(where).collect():
        got.setdefault(row["period"].month, []).append(tuple(row[name] for name in columns))
    return {month: sorted(rows, key=str) if columns[0] != "rank" else sorted(rows) for month, rows in got.items()}


def test_leaders_and_causes(current):
    assert months(kpis.volume_leaders(current), "dimension", "leader", "tickets", "share") == {
        4: [("customer", "Alfa", 2, 50.0), ("main_category", "Impressora", 2, 50.0), ("request", "Impressora - Toner", 2, 50.0)],
        5: [("customer", "Alfa", 4, pytest.approx(400 / 9)), ("main_category", "Rede", 5, pytest.approx(500 / 9)),
            ("request", "Rede - VPN", 4, pytest.approx(400 / 9))],
    }
    assert months(kpis.root_causes(current), "breach_cause", "breach_count", "delay_cause", "delay_count") == {
        4: [("Impressora - Toner", 1, "Impressora - Toner", 1)], 5: [("Rede - VPN", 2, "Rede - VPN", 1)]}
    assert months(kpis.root_causes(current.where("sla_status = 'open'")), "breach_cause", "breach_count") == {4: [("-", 0)], 5: [("-", 0)]}


def test_frequencies_and_shares(current):
    requests = ["Rede - VPN", " - ", f"Acesso - {S}", "Acesso - Senha", f"{S} - {S}", "Rede - Wi-Fi"]
    ranked = months(kpis.dimension_frequency(current), "rank", "value", "tickets", where="dimension = 'request'")
    assert ranked[5] == [(i, name, 4 if i == 1 else 1) for i, name in enumerate(requests, 1)]
    assert ranked[4] == [(1, "Impressora - Toner", 2), (2, "Acesso - Senha", 1), (3, "Rede - VPN", 1)]
    shares = months(kpis.status_share(current), "family", "status", "tickets", "pct", where="period = '2026-04-01'")
    one = [("fcr", status, 1, 25.0) for status in ("open", "over", "unknown", "within")]
    assert shares == {4: [*one, *[("h72", *rest) for _, *rest in one], ("sla", "open", 1, 25.0), ("sla", "over", 1, 25.0), ("sla", "within", 2, 50.0)]}


def test_rankings(current):
    customers = ["Alfa", "Beta Sul", "LOJA DO BAIRRO", S, "ÓRBITA LTDA"]
    top = months(rankings.top_by_volume(current), "rank", "value", "tickets", where="dimension = 'customer'")
    assert top == {4: [(1, "Alfa", 2), (2, "Gama", 2)], 5: [(i, name, n) for i, (name, n) in enumerate(zip(customers, (4, 2, 1, 1, 1)), 1)]}
    assert months(rankings.top_breach_causes(current), "rank", "request", "tickets") == {4: [(1, "Impressora - Toner", 1)], 5: [(1, "Rede - VPN", 2)]}
    assert months(rankings.top_delay_causes(current), "rank", "request", "tickets") == {4: [(1, "Impressora - Toner", 1)], 5: [(1, "Rede - VPN", 1)]}
    busiest = rankings.agent_workload_ranking(rankings.agent_scorecard(current))
    assert months(busiest, "rank", "agent", "assigned") == {4: [(1, "Bia", 2), (2, "Ana", 1), (3, S, 1)], 5: [(1, "Ana", 5), (2, "Bia", 3), (3, S, 1)]}


def test_comparisons(current):
    got = {r["metric"]: (r["previous"], r["current"], r["difference"], r["pct_change"]) for r in compare.kpi_comparison(current).collect()}
    assert got == {
        "total": (4, 9, 5, 125), "customers": (2, 5, 3, 150), "sla_within": (2, 4, 2, 100), "sla_over": (1, 2, 1, 100),
        "sla_unknown": (0, 1, 1, None), "open": (1, 2, 1, 100), "sla_judged": (3, 6, 3, 100), "sla_rate": (TWO_THIRDS, TWO_THIRDS, 0, None),
        "h72_within": (1, 5, 4, 400), "h72_over": (1, 1, 0, 0), "h72_unknown": (1, 1, 0, 0), "fcr_within": (1, 3, 2, 200),
        "fcr_judged": (2, 6, 4, 200), "fcr_rate": (50, 50, 0, None),
    }
    statuses = {(r["family"], r["status"]): (r["previous"], r["current"]) for r in compare.status_comparison(current).collect()}
    expected = {"sla": [(2, 4), (1, 2), (0, 1), (1, 2)], "h72": [(1, 5), (1, 1), (1, 1), (1, 2)], "fcr": [(1, 3), (1, 3), (1, 1), (1, 2)]}
    assert statuses == {(family, status): pair for family, pairs in expected.items() for status, pair in zip(("within", "over", "unknown", "open"), pairs)}
    top = compare.top_comparison_long(compare.frequency_comparison(current))
    rows = months(top, "rank", "value", "role", "tickets", where="dimension = 'main_category'")[5]
    order = [("Rede", 5, 1), ("Acesso", 2, 1), (S, 2, 0), ("Impressora", 0, 2)]
    assert rows == [row for i, (name, now, before) in enumerate(order, 1) for row in ((i, name, "current", now), (i, name, "previous", before))]


def test_indicators(current):
    long = {r["indicator"]: r["value_num"] if r["value_text"] is None else r["value_text"] for r in kpis.kpi_long(current).where("period = '2026-05-01'").collect()}
    assert long == {
        "total": 9, "customers": 5, "sla_within": 4, "sla_over": 2, "sla_unknown": 1, "open": 2, "sla_judged": 6, "sla_rate": TWO_THIRDS,
        "h72_within": 5, "h72_over": 1, "h72_unknown": 1, "fcr_within": 3, "fcr_over": 3, "fcr_unknown": 1, "fcr_judged": 6, "fcr_rate": 50,
        "top_customer": "Alfa", "top_customer_tickets": 4, "top_category": "Rede", "top_category_tickets": 5, "top_request": "Rede - VPN",
        "top_request_tickets": 4, "breach_cause": "Rede - VPN", "breach_count": 2, "delay_cause": "Rede - VPN", "delay_count": 1,
    }
    matrix = {(r["period"].month, r["ordinal"]): r["value"] for r in quality.audit_matrix(current).collect()}
    assert [matrix[4, i] for i in range(1, 13)] == ["4", "2", "1", "66.7%", "1", "1", "1", "0", "1", "50.0%", "Impressora", "Alfa"]
    assert [matrix[5, i] for i in range(1, 13)] == ["9", "4", "2", "66.7%", "5", "1", "2", "1", "3", "50.0%", "Rede", "Alfa"]
    assert {r["indicator"] for r in quality.audit_matrix(current.where("fcr_status = 'over'")).collect()}.isdisjoint({"fcr_within", "fcr_rate"})


def test_completeness_and_rating(current):
    checks = months(quality.completeness_audit(current), "ordinal", "check_name", "tickets", "severity")
    names = ["total", "no_customer", "no_opening", "no_closing", "no_due", "no_agent"]
    colours = [None, "orange", "red", "orange", "orange", "orange"]
    assert checks[5] == list(zip(range(1, 7), names, (9, 1, 1, 2, 1, 1), colours))
    assert checks[4] == list(zip(range(1, 7), names, (4, 0, 1, 1, 1, 1), [None, "green", *colours[2:]]))
    assert months(findings.sla_rating(current), "sla_rate", "band") == {4: [(TWO_THIRDS, "red")], 5: [(TWO_THIRDS, "red")]}
    # Without tickets 4 and 22, May has four of five in time, and April all.
    better = findings.sla_rating(current.where("ticket_id not in ('4', '22')"))
    assert months(better, "sla_rate", "band") == {4: [(100.0, "green")], 5: [(80.0, "orange")]}


def test_summary_paragraph(current):
    assert [r["summary"] for r in findings.executive_summary(current).collect()] == [
        "O volume de chamados aumentou em relação a 04/2026: 9 chamados, contra 4 (+125,0%). "
        "A taxa de SLA ficou estável em 66,7% (0,0 p.p.), com 4 chamados dentro e 2 fora do prazo. "
        "5 chamados foram tratados em até 72h e 1 acima disso; 2 seguem em aberto. "
        "A resolução em até 1h ficou em 50,0%. A categoria que mais cresceu foi Rede (+4). A que mais caiu foi Impressora (-2). "
        "O cliente com maior aumento foi Alfa (+2). Ponto de atenção: as quebras de SLA aumentaram; principal causa: Rede - VPN."
    ]


@pytest.fixture(scope="module")
def uploads(spark):
    """Made-up uploads: a CSV file that lacks a required role, a workbook and a file that can't be read."""
    files = [
        (110, "desk01/tickets 2026-05 (2).csv", "csv", "utf-8", ";", ["\ufeffEMPRESA", "Atendente", "aberturá"], dt.datetime(2026, 6, 3)),
        (111, "desk02/2026_05.xlsx", "xlsx", None, None, [*HEADER[1:6]], dt.datetime(2026, 6, 3)),
        (112, "desk03/2026_05.xls", "xls", None, None, None, dt.datetime(2026, 6, 3)),
    ]
    rows = [(110, 2, [" Alfa ", "NA"]), (110, 3, ["", "Ana", "x\ny", "more"]), (111, 2, ["Alfa", None, "45432.5416666", "NA", "2"])]
    return golden_tables(spark, files, rows)


def test_records_as_fields(uploads):
    fields = lambda df: [(r["line_no"], r["col_pos"], r["header"], r["value"]) for r in df.where("file_id >= 110").orderBy("line_no", "col_pos").collect()]
    first, second, third = "\ufeffEMPRESA", "Atendente", "aberturá"
    assert fields(records.csv_ingest(uploads)) == [
        (2, 1, first, " Alfa "), (2, 2, second, None), (2, 3, third, None), (3, 1, first, None), (3, 2, second, "Ana"), (3, 3, third, "x\ny")]
    values = ["Alfa", None, "45432.5416666", None, "2"]
    assert fields(records.workbook_ingest(uploads)) == [(2, i, name, value) for i, (name, value) in enumerate(zip(HEADER[1:6], values), 1)]


def test_header_binding(uploads):
    bound = {(r["file_id"], r["role"]): (r["header"], r["col_pos"], r["pass"]) for r in binding.schema_mapping(uploads).collect()}
    roles = ["ticket_id", "company", "requester", "opened_at", "closed_at", "due_at", "ticket_type", "item", "closed_by"]
    assert {role: bound[MAY_FILE, role] for role in roles} == {role: (name, i, 1) for i, (role, name) in enumerate(zip(roles, HEADER), 1)}
    assert {role: found for (file, role), found in bound.items() if file == 110 and found[0]} == {
        "company": ("\ufeffEMPRESA", 1, 1), "opened_at": ("aberturá", 3, 1), "assignee": ("Atendente", 2, 1),
        "requester": ("Atendente", 2, 2), "ticket_id": ("Atendente", 2, 2)}  # 'De' and 'N' are parts of that name
    assert len(bound) == 4 * 13


def test_accepted_files(uploads):
    columns = ["accepted", "reason", "missing_roles", "agent_source", "agent_is_approximate", "records", "short_records", "long_records"]
    files = {r["file_id"]: tuple(r[name] for name in columns) for r in manifest.ingest_manifest(uploads).collect()}
    assert files[MAY_FILE] == (True, None, [], "closed_by", False, 9, 0, 0)
    assert files[110] == (False, "missing_roles", ["closed_at"], "assignee", True, 2, 1, 1)
    assert files[111] == (True, None, [], "none", False, 1, 0, 0)
    assert files[112] == (False, "unsupported_format", [], "none", False, 0, 0, 0)
    claimed = manifest.duplicate_periods(uploads).collect()
    assert [(r["desk"], r["period"], r["files"], r["file_ids"]) for r in claimed] == [("desk01", dt.date(2026, 5, 1), 2, [MAY_FILE, 110])]

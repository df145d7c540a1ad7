"""Corrected exports, the daily backlog and stored reports; all exports are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from slaframe.operators import backlog, binding, changes, compare, kpis, rankings, treat
from slaframe.plans import ingest, stored_reports
from tests.golden import APRIL_FILE, HEADER, MAY_FILE, golden_tables

CORRECTED, EMPTY, LATER = 103, 104, 105


@pytest.fixture(scope="module")
def tables(spark):
    files = [
        (CORRECTED, "desk01/tickets 2026-04 (corrigido).csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 5, 20)),
        (EMPTY, "desk01/tickets 2026-04 final.csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 5, 21)),
        (LATER, "desk01/tickets 2026-06.csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 7, 2)),
    ]
    rows = [
        ["21", "Alfa", "Rui", "06/04/2026 08:00", "06/04/2026 08:30", "07/04/2026 08:00", "Rede", "VPN", "Ana"],  # as before
        ["22", "Gama", "Rui", "07/04/2026 08:00", "07/04/2026 09:00", "08/04/2026 08:00", "Impressora", "Toner", "Caio"],
        ["22", "Repetido", "Rui", "07/04/2026 08:00", "", "", "", "", ""],  # the first record of a number counts
        ["24", "Alfa", "Rui", "20/04/2026 08:00", "", "", "Acesso", "Senha", ""],
        ["25", "Alfa", "Rui", "21/04/2026 08:00", "", "", "Acesso", "Senha", ""],
        ["", "Alfa", "Rui", "21/04/2026 08:00", "", "", "Acesso", "Senha", ""],
    ]
    june = [["61", "Beta", "Rui", "02/06/2026 08:00", "03/06/2026 08:00", "02/06/2026 12:00", "Rede", "VPN", "Ana"]]
    extra = [(file_id, i + 2, row) for file_id, lines in ((CORRECTED, rows), (LATER, june)) for i, row in enumerate(lines)]
    return golden_tables(spark, files, extra)


def test_changes_of_corrected_exports(tables):
    catalog = binding.file_catalog(tables)
    found = changes.corrected_export_changes(treat.treated_tickets(tables), catalog).collect()
    month = dt.date(2026, 4, 1)
    assert {(row.desk, row.period) for row in found} == {("desk01", month)}
    first = sorted(tuple(row)[4:] for row in found if (row.old_file_id, row.new_file_id) == (APRIL_FILE, CORRECTED))
    assert first == [
        ("22", "changed", ["agent", "closed_at"], "over", "within"),
        ("23", "removed", [], "within", None),
        ("25", "added", [], None, "open"),
    ]
    second = {(row.ticket_id, row.change) for row in found if (row.old_file_id, row.new_file_id) == (CORRECTED, EMPTY)}
    assert second == {(number, "removed") for number in ("21", "22", "24", "25")} and len(found) == 7


def test_daily_backlog_equals_a_plain_count(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 1, 20)
    moment = lambda most: None if rng.random() < 0.2 else start + dt.timedelta(hours=rng.randrange(24 * most))
    rows = [(f"desk{i % 2}", dt.date(2026, 2 + i % 2 * (i % 3), 1), moment(60), moment(90), moment(90)) for i in range(300)]
    rows += [("desk2", dt.date(2026, 2, 1), None, None, None), ("desk2", dt.date(2026, 2, 1), dt.datetime(2020, 1, 1), None, dt.datetime(2026, 2, 3)), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "desk string, period date, opened_at timestamp_ntz, closed_at timestamp_ntz, due_at timestamp_ntz")
    found = {(row.desk, row.day): tuple(row)[2:] for row in backlog.daily_backlog(table).collect()}
    want = {}
    for desk in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == desk]
        day, last = min(row[1] for row in own), max(row[1] for row in own)
        own = [row[2:] for row in own if row[2]]
        while day.month <= last.month:
            end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            left = [due for opened, closed, due in own if opened < end and (not closed or closed >= end) and not (closed and closed < opened)]
            want[desk, day] = (sum(o.date() == day for o, _, _ in own), sum(bool(c) and c.date() == day for _, c, _ in own), len(left), sum(bool(due) and due < end for due in left))
            day += dt.timedelta(days=1)
    assert found == want


def test_stored_reports_follow_the_store(spark, tables, tmp_path):
    store, reports = str(tmp_path / "store"), str(tmp_path / "reports")
    # April's only export with tickets counts until an empty one replaces it.
    cutoff = dt.datetime(2026, 5, 21)
    ingest.upsert_files(tables, tables.export_files.where(F.col("uploaded_at") < F.lit("2026-05-21 00:00:00").cast("timestamp_ntz")), store)
    assert stored_reports.refresh_reports(spark, store, reports) == [dt.date(2026, 4, 1)]
    assert [row.total for row in stored_reports.read_report(spark, reports, "monthly_history").collect()] == [6]

    history = sorted(map(tuple, stored_reports.stored_report_refresh(tables, store, reports, cutoff).collect()))
    current = treat.current_tickets(treat.treated_tickets(tables))
    assert history == sorted((*row, True) for row in kpis.monthly_history(current).collect())
    assert [row[:2] for row in history] == [(dt.date(2026, 5, 1), 9), (dt.date(2026, 6, 1), 1)]
    for name, report in (("agent_scorecard", rankings.agent_scorecard), ("kpi_comparison", compare.kpi_comparison)):
        want = report(current)
        assert sorted(map(str, stored_reports.read_report(spark, reports, name).select(want.columns).collect())) == sorted(map(str, want.collect()))
    again = stored_reports.stored_report_refresh(tables, store, reports, cutoff)
    assert sorted(map(tuple, again.collect())) == history and stored_reports.last_refresh(spark, reports) == 2


def test_only_changed_months_are_computed(spark, tables, tmp_path):
    store, reports = str(tmp_path / "store"), str(tmp_path / "reports")
    ingest.upsert_files(tables, tables.export_files.where(F.col("file_id").isin(APRIL_FILE, MAY_FILE)), store)
    stored_reports.refresh_reports(spark, store, reports)
    ingest.upsert_files(tables, tables.export_files.where(F.col("file_id") == LATER), store)
    assert stored_reports.refresh_reports(spark, store, reports) == [dt.date(2026, 6, 1)]
    refreshed = lambda name: {(row.period.month, row.refresh) for row in stored_reports.read_report(spark, reports, name).collect()}
    assert refreshed("monthly_history") == refreshed("agent_scorecard") == {(4, 1), (5, 1), (6, 2)}
    assert refreshed("kpi_comparison") == {(5, 1), (6, 2)}
    assert stored_reports.refresh_reports(spark, store, reports) == []

"""Stored-table jobs: full ingest, month upsert, restartable batches, report bundles."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slaframe.operators import treat
from slaframe.plans import ingest, reports
from slaframe.session import materialize, settle
from slaframe.sources.tables import ExportTables
from tests.golden import APRIL_FILE, HEADER, MAY_FILE, golden_tables


def _rows(df):
    return sorted(tuple(r) for r in df.orderBy("file_id", "line_no").collect())


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up exports for the test: a corrected April export uploaded later, a rejected file
    # and a header-only file.
    extra_files = [
        (103, "desk01/tickets 2026-04 (corrigido).csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 5, 20)),
        (104, "desk01/tickets 2026-03.csv", "csv", "utf-8", ";", ["Empresa", "Abertura", "Tipo"], dt.datetime(2026, 4, 2)),
        (105, "desk02/2026_05.xls", "xls", None, None, None, dt.datetime(2026, 6, 3)),
        (106, "desk02/chamados 2026-03.csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 4, 5)),
    ]
    extra_rows = [
        (103, 2, ["31", "Zeta", "Rui", "06/04/2026 08:00", "06/04/2026 09:00", "", "Rede", "VPN", "Ana"]),
        (103, 3, ["32", "Zeta", "Rui", "07/04/2026 08:00", "", "", "Rede", "VPN", "Ana"]),
        (104, 2, ["Alfa", "01/03/2026 08:00", "Rede"]),
    ]
    return golden_tables(spark, extra_files, extra_rows)


def test_ingest_is_idempotent_and_reports_every_file(spark, tables, tmp_path):
    store = str(tmp_path / "store")
    first = {r["file_id"]: r for r in ingest.ingest_treat_exports(tables, store).collect()}
    assert set(first) == {MAY_FILE, APRIL_FILE, 103, 104, 105, 106}
    assert first[104]["reason"] == "missing_roles" and first[105]["reason"] == "unsupported_format"
    assert first[MAY_FILE]["rows_written"] == 9 and first[104]["rows_written"] == 0
    stored = ingest.read_treated(spark, store)
    expected = treat.treated_tickets(tables)
    assert _rows(stored) == _rows(expected)
    ingest.ingest_treat_exports(tables, store)
    assert _rows(ingest.read_treated(spark, store)) == _rows(expected)
    quarantine = {r["file_id"] for r in spark.read.parquet(f"{store}/quarantine").collect()}
    assert quarantine == {104, 105}
    bound = {(r["role"], r["header"]) for r in spark.read.parquet(f"{store}/bindings").filter("file_id = 101").collect()}
    assert {("company", "Empresa"), ("due_at", "Vencimento")} <= bound


def test_upsert_equals_full_load(spark, tables, tmp_path):
    store = str(tmp_path / "upsert")
    got = ingest.treated_month_upsert(tables, store, cutoff=dt.datetime(2026, 5, 15))
    expected = _rows(treat.treated_tickets(tables))
    assert _rows(got) == expected
    late = tables.export_files.filter(F.col("uploaded_at") >= F.lit("2026-05-15 00:00:00").cast("timestamp_ntz"))
    ingest.upsert_files(tables, late, store)
    assert _rows(ingest.read_treated(spark, store)) == expected


def test_restart_finishes_without_duplicates(spark, tables, tmp_path):
    full = str(tmp_path / "full")
    ingest.ingest_treat_exports(tables, full)
    store = str(tmp_path / "batches")
    ingest.ingest_restart_resume(tables, store, batch_size=2, stop_after=1)
    assert len(os.listdir(f"{store}/progress")) >= 1
    result = {r["file_id"]: r for r in ingest.ingest_restart_resume(tables, store, batch_size=2).collect()}
    assert _rows(ingest.read_treated(spark, store)) == _rows(ingest.read_treated(spark, full))
    assert {r["batch"] for r in result.values()} == {1, 2, 3}
    assert result[MAY_FILE]["rows_written"] == 9


def test_many_batches_take_few_merges(spark, tables, tmp_path, monkeypatch):
    store, merged = str(tmp_path / "many"), []
    merge = ingest.upsert_files
    monkeypatch.setattr(ingest, "upsert_files", lambda *args: merged.append(merge(*args)))
    result = ingest.ingest_restart_resume(tables, store, batch_size=1, merges=2)
    assert len(merged) == 2 and {r["batch"] for r in result.collect()} == {1, 2, 3, 4, 5, 6}
    assert {r["batch"] for r in spark.read.parquet(f"{store}/progress").collect()} == {1, 2, 3, 4, 5, 6}
    assert _rows(ingest.read_treated(spark, store)) == _rows(treat.treated_tickets(tables))
    ingest.ingest_restart_resume(tables, store, batch_size=1)
    assert len(merged) == 2


def test_first_load_writes_tickets_once(tables, tmp_path, monkeypatch):
    copied = []
    monkeypatch.setattr(ingest, "materialize", lambda df: copied.append(df.columns) or materialize(df))
    ingest.upsert_files(tables, tables.export_files, str(tmp_path / "once"))
    assert copied and not any("ticket_id" in columns for columns in copied)


def test_records_of_many_files_are_spread(spark, tables, tmp_path):
    path = str(tmp_path / "records")
    tables.export_rows.repartition(12).write.parquet(path)
    treated = treat.treated_tickets(tables.replace(export_rows=spark.read.parquet(path)))
    assert "RepartitionByExpression [file_id" in treated._jdf.queryExecution().analyzed().toString()
    assert _rows(treated) == _rows(treat.treated_tickets(tables))


def test_moved_file_leaves_its_old_month(spark, tmp_path):
    tables, store = golden_tables(spark), str(tmp_path / "moved")
    ingest.upsert_files(tables, tables.export_files, store)
    # April's only file is set to March by hand.
    override = spark.createDataFrame([(APRIL_FILE, 2026, 3, dt.datetime(2026, 6, 9))], tables.period_overrides.schema)
    moved = tables.replace(period_overrides=override)
    ingest.upsert_files(moved, tables.export_files.filter(F.col("file_id") == APRIL_FILE), store)
    assert _rows(ingest.read_treated(spark, store)) == _rows(treat.treated_tickets(moved))


def test_stop_while_the_register_is_written(spark, tables, tmp_path, monkeypatch):
    store = str(tmp_path / "stopped")
    first, rest = (tables.export_files.filter(c) for c in ("file_id <= 102", "file_id > 102"))
    ingest.upsert_files(tables, first, store)

    def stop(register, store):
        register.select("file_id").write.parquet(f"{store}/files/unfinished")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "write_register", stop)
        ingest.upsert_files(tables, rest, store)
    assert {r["file_id"] for r in ingest.read_treated(spark, store).collect()} == {APRIL_FILE, MAY_FILE}
    ingest.upsert_files(tables, rest, store)
    assert _rows(ingest.read_treated(spark, store)) == _rows(treat.treated_tickets(tables))


def test_report_bundles(spark, tables, tmp_path):
    current = treat.current_tickets(treat.treated_tickets(tables))
    single = {r["table_name"]: r["row_count"] for r in reports.single_month_report(current, str(tmp_path / "one")).collect()}
    assert single["kpis_current"] == 26
    assert single["tickets_current"] == 2
    full = {r["table_name"]: r["row_count"] for r in reports.comparison_history_report(current, str(tmp_path / "two")).collect()}
    assert full["tickets_current"] == 9 and full["tickets_previous"] == 2
    assert full["kpi_comparison"] == 14 and full["status_comparison_fcr"] == 4
    assert full["tickets_2026_04"] == 2 and full["tickets_2026_05"] == 9 and "tickets_2026_03" not in full
    assert spark.read.parquet(str(tmp_path / "two" / "monthly_history")).count() == full["monthly_history"] == 2


def test_loading_tables_from_a_folder(spark, tables, tmp_path):
    folder = str(tmp_path / "tables")
    for name in ("export_files", "export_rows", "period_overrides", "header_aliases", "customer_rules", "filter_presets"):
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    loaded = ExportTables.load(spark, folder)
    assert _rows(treat.treated_tickets(loaded)) == _rows(treat.treated_tickets(tables))


def test_tables_on_the_way_are_deleted(spark):
    outer = materialize(spark.range(3))
    inner = []

    def compute():
        inner.append(settle(lambda: materialize(outer).withColumn("x", F.lit(1))))
        return inner[0].where("id > 0")

    assert settle(compute).count() == 2 and outer.count() == 3
    assert not os.path.exists(inner[0].inputFiles()[0].removeprefix("file://"))

"""Ingest jobs that store the treated ticket table.

Layout of a store folder:

    <store>/treated/period=YYYY-MM-01/...   treated rows, partitioned by month
    <store>/files/<folder>/                 registers: one row per ingested file
    <store>/registers/                      which register is the latest complete one
    <store>/manifest/                       acceptance per file
    <store>/bindings/                       the header bound to each role, per file
    <store>/quarantine/                     rejected files with their reason
    <store>/progress/batch=N/               finished batches of a restartable run

Writes replace whole month partitions (dynamic partition overwrite), so a
rerun over the same input leaves the same table.  Merging later files only
rewrites the months they touch: the stored rows of those months are read,
the new files' rows added (rows already stored for the same file and line
are replaced, never doubled), the "superseded" flag recomputed from the file
register, and the months overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, Settings
from slaframe.operators.binding import file_catalog, schema_mapping
from slaframe.operators.manifest import ingest_manifest
from slaframe.operators.treat import TREATED_COLUMNS, treated_tickets
from slaframe.session import materialize, read_stored
from slaframe.sources.tables import ExportTables

REGISTER_COLUMNS = ("file_id", "desk", "period", "uploaded_at", "accepted", "reason")


def read_register(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest complete file register; None where nothing was stored yet.

    A register counts once it is listed in ``<store>/registers``, so a stop while one is written leaves the
    one before in force.  Stored tickets without any register mean a damaged store, which is an error: the
    next merge would drop them.
    """
    listed = read_stored(spark, f"{store}/registers")
    if listed is not None:
        return spark.read.parquet(f"{store}/files/{listed.agg(F.max_by('folder', 'number')).first()[0]}")
    if read_stored(spark, f"{store}/treated") is not None:
        raise ValueError(f"{store} holds tickets but no file register")
    return None


def write_register(register: DataFrame, store: str) -> None:
    """Store ``register`` in a folder of its own, then list it."""
    spark = register.sparkSession
    listed = read_stored(spark, f"{store}/registers")
    number = 1 if listed is None else listed.agg(F.max("number")).first()[0] + 1
    folder = uuid.uuid4().hex
    register.select(*REGISTER_COLUMNS).write.parquet(f"{store}/files/{folder}")
    entry = spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1)
    entry.write.mode("append").parquet(f"{store}/registers")


def read_treated(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored treated table, with columns in their usual order.

    Only rows in the month that the register gives their file count.  Rows of a merge that was stopped, or of
    a month that lost its last file, stay unseen until the month is written again.
    """
    register, df = read_register(spark, store), read_stored(spark, f"{store}/treated")
    if df is None:
        return None
    live = register.filter("accepted").select("file_id", "period")
    return df.withColumn("period", F.col("period").cast("date")).join(live, ["file_id", "period"], "left_semi").select(*TREATED_COLUMNS)


def _write_months(df: DataFrame, store: str) -> None:
    """Replace the stored months present in ``df``.

    Rows are gathered by month, and a large month is spread over as many tasks as its size needs.
    """
    (
        df.select(*TREATED_COLUMNS)
        .hint("rebalance", "period")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(f"{store}/treated")
    )


def with_superseded(register: DataFrame) -> DataFrame:
    """Register plus ``superseded``: a later accepted file claims the same desk and month."""
    latest = Window.partitionBy("accepted", "desk", "period").orderBy(F.desc("uploaded_at"), F.desc("file_id"))
    return register.withColumn("superseded", F.when(F.col("accepted"), F.row_number().over(latest) > 1))


def rows_written(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """Stored rows per file of ``files`` (0 when none)."""
    stored = read_treated(spark, store)
    counts = (
        stored.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_written"))
        if stored is not None
        else files.select("file_id").limit(0).withColumn("rows_written", F.lit(0).cast("long"))
    )
    return files.join(counts, "file_id", "left").withColumn(
        "rows_written", F.coalesce("rows_written", F.lit(0).cast("long"))
    )


def ingest_treat_exports(
    tables: ExportTables, store: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Treat every export file and store the result; report one row per file.

    Rejected files are written to the quarantine list with their reason and
    never stop the others.  Only the months present in this run are replaced.
    Columns: file_id, accepted, reason, period, rows_written.
    """
    spark = tables.export_rows.sparkSession
    catalog = materialize(file_catalog(tables, settings))
    manifest = ingest_manifest(tables, settings, catalog)
    manifest.write.mode("overwrite").parquet(f"{store}/manifest")
    manifest.filter(~F.col("accepted")).select("file_id", "file_name", "reason", "missing_roles").write.mode(
        "overwrite"
    ).parquet(f"{store}/quarantine")
    schema_mapping(tables, settings).write.mode("overwrite").parquet(f"{store}/bindings")
    register = catalog.select(*REGISTER_COLUMNS)
    before = read_register(spark, store)
    if before is None:
        write_register(register.limit(0), store)
    else:
        register = register.unionByName(before.join(catalog, "file_id", "left_anti").select(*REGISTER_COLUMNS))
    _write_months(treated_tickets(tables, settings, catalog), store)
    write_register(register, store)
    return rows_written(spark, store, catalog.select("file_id", "accepted", "reason", "period"))


def upsert_files(tables: ExportTables, file_ids: DataFrame, store: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Merge the export files listed in ``file_ids`` into the store.

    Safe to repeat: rows already stored for a merged file are replaced, and a
    stop between the table write and the register write is repaired by the
    next run, which recomputes the same months.
    """
    spark = tables.export_rows.sparkSession
    ids = materialize(file_ids.select("file_id").distinct())
    subset = tables.replace(export_files=tables.export_files.join(ids, "file_id", "left_semi"))
    catalog = materialize(file_catalog(subset, settings))
    before = read_register(spark, store)
    if before is None:
        before = catalog.select(*REGISTER_COLUMNS).limit(0)
        write_register(before, store)
    register = before.join(ids, "file_id", "left_anti").select(*REGISTER_COLUMNS).unionByName(catalog.select(*REGISTER_COLUMNS))
    register = materialize(with_superseded(register))

    # Months that the files carry now, and those they were stored under.
    claimed = before.join(ids, "file_id", "left_semi").select("period", "accepted").union(catalog.select("period", "accepted"))
    touched = [r["period"] for r in claimed.filter("accepted").select("period").distinct().collect()]
    rows = treated_tickets(subset, settings, catalog).drop("superseded")
    stored = read_treated(spark, store)
    if stored is not None:
        kept = stored.filter(F.col("period").isin(touched)).join(ids, "file_id", "left_anti")
        rows = kept.drop("superseded").unionByName(rows)
    merged = rows.join(register.filter("accepted").select("file_id", "superseded"), "file_id")
    # Rows read from the months that are replaced must be safe elsewhere first.
    _write_months(merged if stored is None else materialize(merged), store)
    write_register(register, store)


def treated_month_upsert(
    tables: ExportTables, store: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1), settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load files uploaded before ``cutoff``, then merge the later ones; return the stored table."""
    spark = tables.export_rows.sparkSession
    uploaded = F.col("uploaded_at")
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    upsert_files(tables, tables.export_files.filter(uploaded < limit), store, settings)
    upsert_files(tables, tables.export_files.filter(uploaded >= limit), store, settings)
    return read_treated(spark, store)


def batch_plan(export_files: DataFrame, batch_size: int = 10) -> DataFrame:
    """(file_id, batch): files in upload order (then file_id), ``batch_size`` per batch.

    The position of each file is its rank in that order, counted with a
    distributed sort (range partitioning), not on the driver.
    """
    ordered = export_files.select("file_id", "uploaded_at").orderBy("uploaded_at", "file_id")
    indexed = ordered.rdd.zipWithIndex().map(lambda r: (r[0]["file_id"], int(r[1] // batch_size) + 1))
    return indexed.toDF("file_id long, batch int")


def ingest_restart_resume(
    tables: ExportTables,
    store: str,
    batch_size: int = 10,
    stop_after: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    merges: int = 4,
) -> DataFrame:
    """Ingest in upload-order batches, recording each finished batch; resume on rerun.

    A run skips the batches already recorded under ``<store>/progress`` and
    merges the rest in order.  Every merge reads the records once, so the batches
    that are left go into the store in at most ``merges`` steps, however many they
    are; a step that was interrupted is repeated.  ``stop_after`` ends the run after
    that many new batches, as an interruption would.  Returns one row per file:
    file_id, batch, accepted, rows_written.
    """
    spark = tables.export_rows.sparkSession
    plan_path = f"{store}/batch_plan"
    plan = read_stored(spark, plan_path)
    if plan is None:
        batch_plan(tables.export_files, batch_size).write.mode("overwrite").parquet(plan_path)
        plan = spark.read.parquet(plan_path)
    done = read_stored(spark, f"{store}/progress")
    finished = set() if done is None else {r["batch"] for r in done.select("batch").distinct().collect()}
    batches = sorted(r["batch"] for r in plan.select("batch").distinct().collect())
    waiting = [batch for batch in batches if batch not in finished][:stop_after]
    step = max(1, -(-len(waiting) // merges))
    for start in range(0, len(waiting), step):
        merged = waiting[start : start + step]
        upsert_files(tables, plan.filter(F.col("batch").isin(merged)), store, settings)
        now = dt.datetime.now()
        markers = spark.createDataFrame([(now, batch) for batch in merged], "finished_at timestamp, batch int").coalesce(1)
        writer = markers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").parquet(f"{store}/progress")
    register = read_register(spark, store)
    files = plan.join(register.select("file_id", "accepted"), "file_id", "left")
    return rows_written(spark, store, files).select("file_id", "batch", "accepted", "rows_written")

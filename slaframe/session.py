"""Session-level helpers: configuration and stored tables, shared folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_config(df: DataFrame) -> list:
    """Collect a configuration table to the driver.

    Header aliases, customer rules and saved filters are written by people and
    shape the plan (they become column expressions); they don't grow with the data.
    """
    return df.collect()


def read_stored(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was stored yet; other read errors are raised."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return str(current).rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="slaframe-")
    sc.setCheckpointDir(path)
    return str(sc.getCheckpointDir() or path).rstrip("/")


# Tables written since each ``settle`` began that hasn't ended yet.
_on_the_way: list[list[str]] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a job: the
    work runs once (a single write job), later plans start from the written
    table instead of repeating a long lineage, reads of it get column pruning
    and filter pushdown, and a lost executor re-reads the table rather than
    recomputing it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if _on_the_way:
        _on_the_way[-1].append(path)
    return spark.read.parquet(path)


def settle(compute: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``compute`` returns, then delete the tables that were written on the way there.

    Nothing else may still read those tables, so ``compute`` must not hand them out in other ways.
    """
    _on_the_way.append([])
    try:
        result = compute()
        written = list(_on_the_way[-1])
        result = materialize(result)
    finally:
        made = _on_the_way.pop()
    spark = result.sparkSession
    for path in written:
        table = spark._jvm.org.apache.hadoop.fs.Path(path)
        table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)
    if _on_the_way:
        _on_the_way[-1] += [path for path in made if path not in written]
    return result

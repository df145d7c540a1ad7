"""Where streaming queries keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE = "spark.sql.streaming.stateStore"
# The state of a long history doesn't fit an executor's memory, and each batch should save only what it changed.
ON_DISK = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; settings that the session already has win.

    A query takes its settings when it starts, and the session gets its own back.  A restarted query keeps the
    kind of store that its checkpoint has.
    """
    ours = {name: value for name, value in ON_DISK.items() if name not in spark.conf.getAll}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in ours:
            spark.conf.unset(name)

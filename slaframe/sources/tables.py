"""The raw export tables and the configuration tables, as one bundle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "export_files",
    "export_rows",
    "period_overrides",
    "header_aliases",
    "customer_rules",
    "filter_presets",
)


@dataclass(frozen=True)
class ExportTables:
    """Uploaded files and their records, plus the configuration they need.

    export_files:     one row per uploaded file (name, format, header cells, upload time)
    export_rows:      one row per data record (file_id, line_no, cells)
    period_overrides: months set by hand for files
    header_aliases:   accepted header names for each role
    customer_rules:   ordered customer consolidation rules
    filter_presets:   saved report filters
    """

    export_files: DataFrame
    export_rows: DataFrame
    period_overrides: DataFrame
    header_aliases: DataFrame
    customer_rules: DataFrame
    filter_presets: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ExportTables:
        """Read ``<folder>/<table>.parquet`` for each table."""
        folder = folder.rstrip("/")

        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}.parquet")

        return cls(**{name: read(name) for name in TABLE_NAMES})

    def replace(self, **changes: DataFrame) -> ExportTables:
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values.update(changes)
        return ExportTables(**values)

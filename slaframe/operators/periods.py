"""Month of each export file, and the labels of reported months.

A file's month comes from its name by fixed rules (first match wins), unless
the user set one by hand.  The rules are regular expressions over the name,
evaluated per file as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, MONTH_NAMES_PT, MONTH_PREFIXES_PT, Settings

# Rule 1: year, '-' or '_', two-digit month.
YEAR_MONTH = r"\b(20\d\d)[-_](0[1-9]|1[0-2])\b"
# Rule 2: two-digit month, '-' or '_', year.
MONTH_YEAR = r"\b(0[1-9]|1[0-2])[-_](20\d\d)\b"
# Year used by rules 3 and 4.
STANDALONE_YEAR = r"\b(202\d|2030)\b"
# Rule 4: a standalone month number.
STANDALONE_MONTH = r"\b(0?[1-9]|1[0-2])\b"


def base_name(file_name: Column) -> Column:
    """The name after the last '/'."""
    return F.substring_index(file_name, "/", -1)


def desk_of(file_name: Column) -> Column:
    """The upload folder: the file name up to its last '/' ('' without one)."""
    return F.regexp_extract(file_name, r"^(.*)/", 1)


def _group_int(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _first_of_month(year: Column, month: Column) -> Column:
    return F.to_date(F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def detect_period(file_name: Column, settings: Settings = DEFAULT_SETTINGS) -> tuple[Column, Column]:
    """(first day of the detected month, number of the rule that fired)."""
    name = base_name(file_name)
    lower = F.lower(name)
    as_of_year = F.lit(settings.as_of.year)
    as_of_month = F.lit(settings.as_of.month)
    year34 = F.when(name.rlike(STANDALONE_YEAR), _group_int(name, STANDALONE_YEAR, 1)).otherwise(as_of_year)
    month3 = None
    for i, prefix in enumerate(MONTH_PREFIXES_PT, start=1):
        cond = lower.rlike(rf"\b{prefix}")
        month3 = F.when(cond, F.lit(i)) if month3 is None else month3.when(cond, F.lit(i))
    r1, r2 = name.rlike(YEAR_MONTH), name.rlike(MONTH_YEAR)
    r3, r4 = month3.isNotNull(), name.rlike(STANDALONE_MONTH)
    rule = F.when(r1, 1).when(r2, 2).when(r3, 3).when(r4, 4).otherwise(5)
    year = (
        F.when(r1, _group_int(name, YEAR_MONTH, 1))
        .when(r2, _group_int(name, MONTH_YEAR, 2))
        .when(r3 | r4, year34)
        .otherwise(as_of_year)
    )
    month = (
        F.when(r1, _group_int(name, YEAR_MONTH, 2))
        .when(r2, _group_int(name, MONTH_YEAR, 1))
        .when(r3, month3)
        .when(r4, _group_int(name, STANDALONE_MONTH, 1))
        .otherwise(as_of_month)
    )
    return _first_of_month(year, month), rule


def period_tagging(
    export_files: DataFrame, period_overrides: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per export file: detected_period, rule, override, period.

    Overrides win over the name; both inputs are per-file metadata, so the
    join never touches the records.
    """
    detected, rule = detect_period(F.col("file_name"), settings)
    files = export_files.select("file_id", detected.alias("detected_period"), rule.alias("rule"))
    chosen = period_overrides.groupBy("file_id").agg(
        F.max_by(
            _first_of_month(F.col("period_year"), F.col("period_month")),
            F.struct("set_at", "period_year", "period_month"),
        ).alias("override_period")
    )
    return (
        files.join(chosen, "file_id", "left")
        .select(
            "file_id",
            "detected_period",
            "rule",
            F.col("override_period").isNotNull().alias("override"),
            F.coalesce("override_period", "detected_period").alias("period"),
        )
    )


def month_labels(period: Column) -> tuple[Column, Column, Column]:
    """(long label 'Março/2025', short label 'Mar/2025', sort key '2025-03')."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    name = F.element_at(names, F.month(period))
    year = F.year(period).cast("string")
    long_label = F.concat(name, F.lit("/"), year)
    short_label = F.concat(F.substring(name, 1, 3), F.lit("/"), year)
    return long_label, short_label, F.date_format(period, "yyyy-MM")


def period_labels(treated: DataFrame) -> DataFrame:
    """One row per distinct period among current treated rows, with its labels."""
    periods = treated.filter(~F.col("superseded")).select("period").distinct()
    long_label, short_label, sort_key = month_labels(F.col("period"))
    return periods.select(
        "period", long_label.alias("long_label"), short_label.alias("short_label"), sort_key.alias("sort_key")
    )

"""Header binding and the per-file catalog.

Each file's header cells are bound to the thirteen ticket roles by alias:
pass 1 looks for a header whose match key equals an alias key, pass 2 (only
when pass 1 finds nothing) for one that contains it.  Aliases are a small
configuration table; they are read once on the driver and turned into array
expressions over the header column, so binding is a projection of the file
table, with no join and no Python per row.

The catalog gathers everything the record-level jobs need per file (desk,
month, acceptance, bound positions, supersession) into one small DataFrame
that is joined with the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaframe.config import DEFAULT_SETTINGS, ROLES, SUPPORTED_FORMATS, WORKBOOK_FORMATS, Settings
from slaframe.functions.text import match_key, match_key_py
from slaframe.operators.periods import desk_of, period_tagging
from slaframe.session import read_config
from slaframe.sources.tables import ExportTables


@dataclass(frozen=True)
class AliasConfig:
    """Alias keys per role, in priority order, and the roles a file must bind."""

    keys: dict[str, list[str]]
    required: tuple[str, ...]


def load_alias_config(header_aliases: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> AliasConfig:
    """Read the alias table (a few dozen rows) and key its aliases."""
    rows = read_config(header_aliases.dropDuplicates(["role", "priority"]).select("role", "priority", "alias", "required"))
    keys: dict[str, list[str]] = {role: [] for role in ROLES}
    required: set[str] = set()
    for row in sorted(rows, key=lambda r: (r["role"], r["priority"])):
        if row["role"] not in keys:
            continue
        key = match_key_py(row["alias"])
        if key not in keys[row["role"]]:
            keys[row["role"]].append(key)
        if row["required"]:
            required.add(row["role"])
    return AliasConfig(keys=keys, required=tuple(r for r in ROLES if r in required))


def _position(keys: Column, matches) -> Column:
    """First 1-based position whose key satisfies ``matches``; null if none."""
    return F.nullif(F.array_position(F.transform(keys, matches), F.lit(True)), F.lit(0))


def _contains(key: str):
    """Element predicate 'header key contains ``key``' (one-argument lambda for transform)."""
    return lambda h: h.contains(F.lit(key))


def role_binding(keys: Column, alias_keys: list[str]) -> tuple[Column, Column]:
    """(bound position, pass) of one role over a column of header keys."""
    if not alias_keys:
        null_int = F.lit(None).cast("int")
        return null_int, null_int
    exact = F.coalesce(*[F.nullif(F.array_position(keys, F.lit(k)), F.lit(0)) for k in alias_keys])
    loose = F.coalesce(*[_position(keys, _contains(k)) for k in alias_keys])
    pos = F.coalesce(exact, loose).cast("int")
    pass_no = F.when(exact.isNotNull(), F.lit(1)).when(loose.isNotNull(), F.lit(2)).cast("int")
    return pos, pass_no


def bind_headers(export_files: DataFrame, aliases: AliasConfig) -> DataFrame:
    """export_files plus ``pos_<role>`` and ``pass_<role>`` for every role."""
    keyed = export_files.withColumn("_keys", F.transform("header", match_key))
    cols = {}
    for role in ROLES:
        pos, pass_no = role_binding(F.col("_keys"), aliases.keys[role])
        cols[f"pos_{role}"] = pos
        cols[f"pass_{role}"] = pass_no
    return keyed.withColumns(cols).drop("_keys")


def schema_mapping(tables: ExportTables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per file with a header and per role: header, col_pos, pass."""
    aliases = load_alias_config(tables.header_aliases, settings)
    bound = bind_headers(tables.export_files.filter(F.col("header").isNotNull()), aliases)
    per_role = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(role).alias("role"),
                    F.col(f"pos_{role}").alias("col_pos"),
                    F.col(f"pass_{role}").alias("pass"),
                )
                for role in ROLES
            ]
        )
    )
    return (
        bound.select("file_id", "header", per_role.alias("b"))
        .select(
            "file_id",
            F.col("b.role").alias("role"),
            F.element_at("header", F.col("b.col_pos")).alias("header"),
            F.col("b.col_pos").alias("col_pos"),
            F.col("b.pass").alias("pass"),
        )
    )


def file_catalog(tables: ExportTables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Everything known about each export file, one row per file.

    Columns: file_id, file_name, desk, file_format, uploaded_at, header,
    n_header, pos_/pass_ per role, accepted, reason, missing_roles,
    agent_source, agent_is_approximate, is_workbook, detected_period, rule,
    override, period, superseded, plus the per-file derivation positions
    main_category_pos, type_pos, item_pos, request_alt_pos, agent_pos.
    """
    aliases = load_alias_config(tables.header_aliases, settings)
    files = tables.export_files
    bound = bind_headers(files, aliases)
    supported = F.lower("file_format").isin(*SUPPORTED_FORMATS) & F.col("header").isNotNull()
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"pos_{r}").isNull(), F.lit(r)) for r in sorted(aliases.required)])
        if aliases.required
        else F.array().cast("array<string>")
    )
    accepted = supported & (F.size(missing) == 0)
    reason = F.when(accepted, F.lit(None).cast("string")).when(~supported, "unsupported_format").otherwise(
        "missing_roles"
    )
    agent_source = (
        F.when(F.col("pos_closed_by").isNotNull(), "closed_by")
        .when(F.col("pos_assignee").isNotNull(), "assignee")
        .otherwise("none")
    )
    both_type_item = F.col("pos_ticket_type").isNotNull() & F.col("pos_item").isNotNull()
    catalog = bound.select(
        "*",
        desk_of(F.col("file_name")).alias("desk"),
        F.coalesce(F.size("header"), F.lit(0)).alias("n_header"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(supported & ~accepted, missing).otherwise(F.array().cast("array<string>")).alias("missing_roles"),
        agent_source.alias("agent_source"),
        (agent_source == "assignee").alias("agent_is_approximate"),
        F.lower("file_format").isin(*WORKBOOK_FORMATS).alias("is_workbook"),
        F.coalesce("pos_ticket_type", "pos_category", "pos_qualification").alias("main_category_pos"),
        F.when(both_type_item, F.col("pos_ticket_type")).alias("type_pos"),
        F.when(both_type_item, F.col("pos_item")).alias("item_pos"),
        F.coalesce("pos_qualification", "pos_category").alias("request_alt_pos"),
        F.coalesce("pos_closed_by", "pos_assignee").alias("agent_pos"),
    )
    periods = period_tagging(files, tables.period_overrides, settings)
    catalog = catalog.join(periods, "file_id", "left")
    latest = Window.partitionBy("accepted", "desk", "period").orderBy(F.desc("uploaded_at"), F.desc("file_id"))
    return catalog.withColumn(
        "superseded",
        F.when(F.col("accepted"), F.row_number().over(latest) > 1),
    )

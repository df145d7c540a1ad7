"""The treated ticket table and the per-record operators it is built from.

Records are joined to the file catalog on file_id and reduced to the cells bound for their file; every derived
column is then a built-in expression over those cells.  The only shuffle hash-partitions the narrow bound cells on
(file_id, line_no), which spreads the parsing evenly however the records are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.config import DATE_ROLES, DEFAULT_SETTINGS, Settings
from slaframe.functions.dates import date_cell_text, hours_between, parse_date_cells, parse_ticket_timestamp
from slaframe.functions.text import clean_label, clean_name, match_key, match_key_py, null_tokens, trim_ws
from slaframe.operators.binding import file_catalog
from slaframe.session import materialize, read_config
from slaframe.sources.tables import ExportTables

TREATED_COLUMNS = (
    "file_id",
    "line_no",
    "desk",
    "period",
    "ticket_id",
    "customer",
    "main_category",
    "request",
    "agent",
    "agent_is_approximate",
    "opened_at",
    "closed_at",
    "due_at",
    "handling_hours",
    "sla_status",
    "status_72h",
    "fcr_status",
    "superseded",
)

# Per-file fields carried into the record join.
_CATALOG_FIELDS = (
    "file_id",
    "desk",
    "period",
    "superseded",
    "agent_is_approximate",
    "is_workbook",
    "pos_company",
    "pos_requester",
    "pos_opened_at",
    "pos_closed_at",
    "pos_due_at",
    "pos_ticket_id",
    "main_category_pos",
    "type_pos",
    "item_pos",
    "request_alt_pos",
    "agent_pos",
)


@dataclass(frozen=True)
class CustomerRule:
    priority: int
    company_key: str | None
    requester_key: str
    canonical_name: str


def load_customer_rules(customer_rules: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> list[CustomerRule]:
    """Read the ordered consolidation rules (a handful of rows) and key their texts."""
    rows = read_config(customer_rules)
    rules = [
        CustomerRule(
            priority=r["priority"],
            company_key=None if r["company_contains"] is None else match_key_py(r["company_contains"]),
            requester_key=match_key_py(r["requester_contains"]),
            canonical_name=r["canonical_name"],
        )
        for r in rows
    ]
    return sorted(rules, key=lambda r: (r.priority is None, r.priority))


def consolidate_customer(
    company: Column, requester: Column, rules: list[CustomerRule],
    company_key: Column | None = None, requester_key: Column | None = None,
) -> Column:
    """struct(customer, rule_priority): the first rule that fires names the customer.

    A rule fires when the requester's match key contains its requester text
    and, unless its company text is null, the company's match key contains
    that.  Without a firing rule the cleaned company is the customer.  Pass
    precomputed keys to avoid deriving them once per rule.
    """
    fallback = F.struct(company.alias("customer"), F.lit(None).cast("int").alias("rule_priority"))
    if not rules:
        return fallback
    company_key = company_key if company_key is not None else match_key(company)
    requester_key = requester_key if requester_key is not None else match_key(requester)
    chain = None
    for rule in rules:
        fires = requester_key.contains(F.lit(rule.requester_key))
        if rule.company_key is not None:
            fires = fires & company_key.contains(F.lit(rule.company_key))
        named = F.struct(
            F.lit(rule.canonical_name).alias("customer"), F.lit(rule.priority).cast("int").alias("rule_priority")
        )
        chain = F.when(fires, named) if chain is None else chain.when(fires, named)
    return chain.otherwise(fallback)


def classify(
    opened: Column, closed: Column, due: Column, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, Column]:
    """handling_hours and the three four-way statuses of one ticket."""
    hours = hours_between(opened, closed)

    def against(limit: float) -> Column:
        return (
            F.when(closed.isNull(), "open")
            .when(opened.isNull(), "unknown")
            .when(hours <= F.lit(limit), "within")
            .otherwise("over")
        )

    sla = F.when(closed.isNull(), "open").when(due.isNull(), "unknown").when(closed <= due, "within").otherwise("over")
    return {
        "handling_hours": hours,
        "sla_status": sla,
        "status_72h": against(settings.h72_limit_hours),
        "fcr_status": against(settings.fcr_limit_hours),
    }


# Raw cells extracted per record: name -> catalog position column.
RAW_CELLS = {
    "company": "pos_company",
    "requester": "pos_requester",
    "opened_at": "pos_opened_at",
    "closed_at": "pos_closed_at",
    "due_at": "pos_due_at",
    "ticket_id": "pos_ticket_id",
    "main_category": "main_category_pos",
    "type": "type_pos",
    "item": "item_pos",
    "request_alt": "request_alt_pos",
    "agent": "agent_pos",
}


def cell(pos_col: str) -> Column:
    """The record's cell at the file's bound position; null when unbound, absent or missing."""
    return null_tokens(F.try_element_at(F.col("cells"), F.col(pos_col)))


def bound_cells(
    records: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS, spread: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Bound cells of records of accepted files, one column ``raw_<name>`` per cell.

    Records are joined to their file's layout (broadcast when the catalog is
    small) and reduced to the bound cells, missing tokens already null.  With
    ``spread`` the rows are hash-partitioned on (file_id, line_no) into
    the session's shuffle partitions: parsing costs far more than reading, and
    one split of compressed files can hold millions of records.  Only the narrow
    bound cells move, never free-text columns.  Without it, treatment needs no shuffle.
    """
    layout = catalog.filter(F.col("accepted")).select(*_CATALOG_FIELDS, *extra)
    joined = records.join(layout, "file_id")
    narrow = joined.select(
        "file_id",
        "line_no",
        "desk",
        "period",
        "superseded",
        "agent_is_approximate",
        "is_workbook",
        *extra,
        F.col("pos_requester").isNotNull().alias("has_requester"),
        F.col("type_pos").isNotNull().alias("has_type_item"),
        *[cell(pos).alias(f"raw_{name}") for name, pos in RAW_CELLS.items()],
    )
    return narrow.repartition("file_id", "line_no") if spread else narrow


def records_with_layout(
    tables: ExportTables, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None,
    current_only: bool = False,
) -> DataFrame:
    """Bound cells of every record of an accepted file (see :func:`bound_cells`).

    With ``current_only`` the layout holds only the files that count for
    their desk and month, so records of superseded exports are dropped by
    the join itself, before any parsing.
    """
    catalog = catalog if catalog is not None else materialize(file_catalog(tables, settings))
    if current_only:
        catalog = catalog.filter(~F.col("superseded"))
    return bound_cells(tables.export_rows, catalog, settings)


def raw(name: str) -> Column:
    """A bound cell extracted by :func:`records_with_layout`."""
    return F.col(f"raw_{name}")


def derive_ticket_columns(records: DataFrame, rules: list[CustomerRule], settings: Settings) -> DataFrame:
    """Derived ticket columns over the bound cells of each record (no shuffle).

    Intermediate values used several times (cleaned names, their match keys)
    are projected first, so each is computed once per row.
    """
    s = settings.sentinel
    request = F.when(
        F.col("has_type_item"),
        F.concat(
            F.coalesce(trim_ws(raw("type")), F.lit(s)),
            F.lit(" - "),
            F.coalesce(trim_ws(raw("item")), F.lit(s)),
        ),
    ).otherwise(clean_label(raw("request_alt"), s))
    cleaned = records.select(
        "file_id",
        "line_no",
        "desk",
        "period",
        "superseded",
        "agent_is_approximate",
        "is_workbook",
        trim_ws(raw("ticket_id")).alias("ticket_id"),
        clean_name(raw("company"), s).alias("_company"),
        F.when(~F.col("has_requester"), F.lit("")).otherwise(clean_name(raw("requester"), s)).alias("_requester"),
        clean_label(raw("main_category"), s).alias("main_category"),
        request.alias("request"),
        clean_label(raw("agent"), s).alias("agent"),
        *[raw(r).alias(f"_{r}") for r in DATE_ROLES],
    )
    keyed = cleaned.withColumns(
        {"_company_key": match_key(F.col("_company")), "_requester_key": match_key(F.col("_requester"))}
    )
    named = consolidate_customer(
        F.col("_company"), F.col("_requester"), rules, F.col("_company_key"), F.col("_requester_key")
    )
    base = keyed.select(
        "file_id",
        "line_no",
        "desk",
        "period",
        "ticket_id",
        named.alias("_named"),
        "main_category",
        "request",
        "agent",
        "agent_is_approximate",
        parse_date_cells([F.col(f"_{r}") for r in DATE_ROLES], F.col("is_workbook")).alias("_dates"),
        "superseded",
    ).select(
        "*",
        F.col("_named.customer").alias("customer"),
        F.col("_named.rule_priority").alias("rule_priority"),
        *[F.get("_dates", F.lit(i)).alias(r) for i, r in enumerate(DATE_ROLES)],
    )
    status = classify(F.col("opened_at"), F.col("closed_at"), F.col("due_at"), settings)
    return base.drop("_named", "_dates").withColumns(status)


def treated_with_rules(
    tables: ExportTables, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None,
    current_only: bool = False,
) -> DataFrame:
    """Treated rows plus ``rule_priority``, one row per record of an accepted file."""
    rules = load_customer_rules(tables.customer_rules, settings)
    records = records_with_layout(tables, settings, catalog, current_only)
    derived = derive_ticket_columns(records, rules, settings)
    return derived


def treated_tickets(
    tables: ExportTables, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None
) -> DataFrame:
    """The one clean ticket table every report reads (all files, superseded flagged)."""
    return treated_with_rules(tables, settings, catalog).select(*TREATED_COLUMNS)


def current_tickets(treated: DataFrame) -> DataFrame:
    """Rows of the export that counts for each desk and month."""
    return treated.filter(~F.col("superseded"))


def current_treated_tickets(
    tables: ExportTables, settings: Settings = DEFAULT_SETTINGS, catalog: DataFrame | None = None
) -> DataFrame:
    """Treated rows of the exports that count only; superseded records are never parsed."""
    return treated_with_rules(tables, settings, catalog, current_only=True).select(*TREATED_COLUMNS)


def ticket_classification(treated: DataFrame) -> DataFrame:
    return treated.select("file_id", "line_no", "handling_hours", "sla_status", "status_72h", "fcr_status")


def customer_consolidation(tables: ExportTables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return treated_with_rules(tables, settings).select("file_id", "line_no", "customer", "rule_priority")


def date_parse_audit(tables: ExportTables, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per accepted file and bound date role: cells, missing, parsed, failed.

    Files without records still get their rows (with zeros), so the record
    counts are left-joined onto the per-file role list.
    """
    catalog = materialize(file_catalog(tables, settings))
    records = records_with_layout(tables, settings, catalog)
    aggs = []
    for role in DATE_ROLES:
        text = date_cell_text(raw(role))
        parsed = parse_ticket_timestamp(raw(role), F.col("is_workbook"))
        aggs += [
            F.count_if(text.isNull()).alias(f"{role}__missing"),
            F.count_if(parsed.isNotNull()).alias(f"{role}__parsed"),
        ]
    counts = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("cells"), *aggs)
    roles = catalog.filter(F.col("accepted")).select(
        "file_id",
        F.explode(
            F.array_compact(
                F.array(*[F.when(F.col(f"pos_{r}").isNotNull(), F.lit(r)) for r in DATE_ROLES])
            )
        ).alias("role"),
    )
    joined = roles.join(counts, "file_id", "left")
    missing = F.coalesce(
        *[F.when(F.col("role") == r, F.col(f"{r}__missing")) for r in DATE_ROLES], F.lit(0)
    ).cast("long")
    parsed = F.coalesce(*[F.when(F.col("role") == r, F.col(f"{r}__parsed")) for r in DATE_ROLES], F.lit(0)).cast(
        "long"
    )
    cells = F.coalesce(F.col("cells"), F.lit(0)).cast("long")
    return joined.select(
        "file_id",
        "role",
        cells.alias("cells"),
        missing.alias("missing"),
        parsed.alias("parsed"),
        (cells - missing - parsed).alias("failed"),
    )

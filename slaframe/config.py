"""Settings shared by every job: the sentinel, targets, thresholds and the clock."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Label given to a missing dimension value (customer, category, request, agent).
SENTINEL = "Não informado"

# The thirteen roles a header can be bound to, in reporting order.
ROLES = (
    "company",
    "requester",
    "opened_at",
    "closed_at",
    "due_at",
    "ticket_type",
    "item",
    "qualification",
    "category",
    "status",
    "ticket_id",
    "closed_by",
    "assignee",
)

# The three date roles.
DATE_ROLES = ("opened_at", "closed_at", "due_at")

# File formats the ingest accepts; anything else (legacy xls) is reported unsupported.
SUPPORTED_FORMATS = ("csv", "xlsx", "xlsm")
WORKBOOK_FORMATS = ("xlsx", "xlsm")

# Status codes of the SLA, 72-hour and one-hour families, in display order.
STATUS_CODES = ("within", "over", "unknown", "open")

# Portuguese month names, January to December (used for period labels).
MONTH_NAMES_PT = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Month-name prefixes recognised in file names, January to December.
MONTH_PREFIXES_PT = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")

# Cell texts read as missing values.
NULL_TOKENS = ("", "NA")


@dataclass(frozen=True)
class Settings:
    """Parameters of the ticket jobs.

    ``as_of`` stands in for "today": it dates files whose names carry no month
    and fills the opening-date bounds of a month without openings.
    """

    as_of: dt.date = dt.date(2026, 1, 31)
    sentinel: str = SENTINEL
    h72_limit_hours: float = 72.0
    fcr_limit_hours: float = 1.0
    green_rate: float = 90.0
    red_rate: float = 80.0
    min_closed_for_quality: int = 5
    top_n: int = 10
    rate_change_points: float = 0.5
    fcr_target_rate: float = 70.0
    null_tokens: tuple[str, ...] = NULL_TOKENS


DEFAULT_SETTINGS = Settings()

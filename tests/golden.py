"""Hand-written export tables for golden tests.

All names, people and tickets here are made up for the tests.  Two CSV
exports of one desk (May and April 2026) carry the awkward cases: closings
exactly at the deadline, one minute past 1 h and 72 h, a closing before the
opening, an impossible date, blank and missing cells, names with extra
spaces and customer rules that fire on the requester.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from slaframe.sources.tables import ExportTables

HEADER = ["N", "Empresa", "De", "Abertura", "Encerramento", "Vencimento", "Tipo", "Item", "Finalizado por"]

MAY = [
    ["1", "Alfa", "Rui", "04/05/2026 08:00", "04/05/2026 09:00", "04/05/2026 09:00", "Rede", "VPN", "Ana"],
    ["2", " Alfa ", "Rui", "04/05/2026 08:00", "04/05/2026 09:01", "04/05/2026 09:00", "Rede", "VPN", "Ana"],
    ["3", "Beta   Sul", None, "05/05/2026 08:00", "08/05/2026 08:00", "09/05/2026 08:00", "Acesso", "Senha", "Ana"],
    ["4", "Beta Sul", "Rui", "05/05/2026 08:00", "08/05/2026 08:01", "06/05/2026 08:00", "Rede", "VPN", "Ana"],
    ["5", "Grupo Órbita", "Loja-do-Bairro 12", "06/05/2026 10:00", "06/05/2026 10:30", None, "Acesso", None, "Ana"],
    ["6", "Grupo Órbita", "Loja do Bairro via ÓRBITA", "07/05/2026 10:00", None, "08/05/2026 10:00", None, None, None],
    ["7", None, "Rui", None, "10/05/2026 12:00", "11/05/2026 12:00", "Rede", "Wi-Fi", "Bia"],
    ["8", "Alfa", "Rui", "12/05/2026 12:00", "12/05/2026 10:00", "13/05/2026 12:00", " ", " ", "Bia"],
    ["9", "Alfa", "Rui", "31/05/2026 23:59", "31/02/2026 10:00", "02/06/2026 10:00", "Rede", "VPN", "Bia"],
]
APRIL = [
    ["21", "Alfa", "Rui", "06/04/2026 08:00", "06/04/2026 08:30", "07/04/2026 08:00", "Rede", "VPN", "Ana"],
    ["22", "Gama", "Rui", "07/04/2026 08:00", "11/04/2026 08:00", "08/04/2026 08:00", "Impressora", "Toner", "Bia"],
    ["23", "Gama", "Rui", None, "09/04/2026 08:00", "10/04/2026 08:00", "Impressora", "Toner", "Bia"],
    ["24", "Alfa", "Rui", "20/04/2026 08:00", None, None, "Acesso", "Senha", None],
]

# Accepted header names per role: (role, priority, alias, required).
ALIASES = [
    ("company", 1, "Empresa", True), ("company", 2, "Cliente", True), ("company", 3, "Nome Fantasia", True),
    ("company", 4, "Razão Social", True),
    ("requester", 1, "De", False), ("requester", 2, "Solicitante", False), ("requester", 3, "Aberto por", False),
    ("requester", 4, "Cliente Solicitante", False),
    ("opened_at", 1, "Abertura", True), ("opened_at", 2, "Data Abertura", True),
    ("opened_at", 3, "Data de Abertura", True), ("opened_at", 4, "Criado em", True),
    ("opened_at", 5, "Data de Criação", True),
    ("closed_at", 1, "Encerramento", True), ("closed_at", 2, "Data Encerramento", True),
    ("closed_at", 3, "Data de Encerramento", True), ("closed_at", 4, "Fechado em", True),
    ("closed_at", 5, "Resolvido em", True),
    ("due_at", 1, "Vencimento", False), ("due_at", 2, "Data Vencimento", False), ("due_at", 3, "SLA", False),
    ("due_at", 4, "Prazo", False), ("due_at", 5, "Data SLA", False),
    ("ticket_type", 1, "Tipo", False), ("item", 1, "Item", False),
    ("qualification", 1, "Qualificação", False), ("qualification", 2, "Classificação", False),
    ("category", 1, "Categoria", False), ("category", 2, "Assunto", False), ("category", 3, "Serviço", False),
    ("status", 1, "Status", False), ("status", 2, "Situação", False),
    ("ticket_id", 1, "N", False), ("ticket_id", 2, "Número", False), ("ticket_id", 3, "Chamado", False),
    ("ticket_id", 4, "Ticket", False),
    ("closed_by", 1, "Finalizado por", False), ("closed_by", 2, "Encerrado por", False),
    ("closed_by", 3, "Atendente finalizador", False),
    ("assignee", 1, "Responsável", False), ("assignee", 2, "Atendente", False), ("assignee", 3, "Analista", False),
]

# Ordered consolidation rules: (priority, company_contains, requester_contains, canonical_name).
RULES = [(1, None, "orbita", "ÓRBITA LTDA"), (2, "orbita", "loja do bairro", "LOJA DO BAIRRO")]

MAY_FILE, APRIL_FILE = 101, 102

FILES_SCHEMA = (
    "file_id bigint, file_name string, file_format string, encoding string, delimiter string, "
    "header array<string>, uploaded_at timestamp_ntz"
)


def golden_tables(spark: SparkSession, extra_files=(), extra_rows=()) -> ExportTables:
    files = [
        (MAY_FILE, "desk01/tickets 2026-05.csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 6, 2, 9, 0)),
        (APRIL_FILE, "desk01/tickets 2026-04.csv", "csv", "utf-8", ";", HEADER, dt.datetime(2026, 5, 2, 9, 0)),
        *extra_files,
    ]
    rows = [(MAY_FILE, i + 2, r) for i, r in enumerate(MAY)] + [(APRIL_FILE, i + 2, r) for i, r in enumerate(APRIL)]
    rows += list(extra_rows)
    return ExportTables(
        export_files=spark.createDataFrame(files, FILES_SCHEMA),
        export_rows=spark.createDataFrame(rows, "file_id bigint, line_no int, cells array<string>"),
        period_overrides=spark.createDataFrame([], "file_id bigint, period_year int, period_month int, set_at timestamp_ntz"),
        header_aliases=spark.createDataFrame(ALIASES, "role string, priority int, alias string, required boolean"),
        customer_rules=spark.createDataFrame(
            RULES, "priority int, company_contains string, requester_contains string, canonical_name string"
        ),
        filter_presets=spark.createDataFrame(
            [],
            "preset_id bigint, preset_name string, customers array<string>, main_categories array<string>, "
            "requests array<string>, agents array<string>, sla_statuses array<string>, h72_statuses array<string>, "
            "opened_from date, opened_to date, filter_baseline boolean",
        ),
    )

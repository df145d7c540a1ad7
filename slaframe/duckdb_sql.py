"""DuckDB statements that state what several jobs return, for checking them.

Each ``operators/<name>.sql`` file is a query over ``current_tickets`` (the
treated rows that count), except ``treated_tickets.sql``, which builds the
treated table from the raw tables.  :func:`statement` joins the two into one
statement that runs on DuckDB with the raw tables registered as views under
their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The complete DuckDB statement for the job ``name``."""
    treated = _body("treated_tickets")
    if name == "treated_tickets":
        return treated
    prefix = f"WITH treated AS ({treated}),\ncurrent_tickets AS (SELECT * FROM treated WHERE NOT superseded)"
    body = _body(name)
    if body[:4].upper() == "WITH":
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"

"""DuckDB statements of what the warehouse jobs return, for testing.

Each job with a SQL statement has a ``sql/<job>.sql`` file holding its final
SELECT over the CTEs of ``sql/warehouse_prelude.sql``, which restates the
warehouse from raw tables to mart in plain SQL. DuckDB runs them over the
raw tables registered as views under their own names.
"""

from __future__ import annotations

import os

from .functions.currency import label_rows

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PRELUDE = "warehouse_prelude"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _quote(value) -> str:
    return "NULL" if value is None else "'" + str(value).replace("'", "''") + "'"


def prelude() -> str:
    values = ", ".join(f"({_quote(label)}, {_quote(code)})" for label, code in label_rows())
    body = _read(PRELUDE).replace("{currency_labels}", values)
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != PRELUDE)


def sql(name: str) -> str:
    """The full statement of one job: the prelude's CTEs and the job's SELECT."""
    final = _read(name).strip()
    if final.upper().startswith("WITH "):
        return f"WITH {prelude()},\n{final[5:]}"
    return f"WITH {prelude()}\n{final}"


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}

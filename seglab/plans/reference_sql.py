"""Reference SQL texts for the jobs, kept beside them as ``.sql`` files.

Each file not starting with an underscore states in plain SQL (DuckDB dialect, default parameters) what the job
of the same name returns, over views named like the input tables. A file may
embed another as a sub-query with ``{{name}}``. The texts serve as independent
checks of the DataFrame plans.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{([a-z_]+)\}\}")


def sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL text."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The SQL text for ``name`` with embedded texts expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)

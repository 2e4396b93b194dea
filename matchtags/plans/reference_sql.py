"""DuckDB reference SQL for the reports, used to test the Spark plans.

Each report's SQL lives in ``sql/<report>.sql`` and reads the common
definitions of ``sql/loaded_moments.sql`` (the loading rules, default view and
mention tables) over tables registered under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "loaded_moments"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for report ``name``."""
    lines = [line for line in _read(name).splitlines() if not line.startswith("--")]
    body = "\n".join(lines) + "\n"
    if body.lstrip().startswith("WITH"):
        return body
    return _read(PRELUDE) + body

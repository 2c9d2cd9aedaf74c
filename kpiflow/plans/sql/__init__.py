"""Reference SQL (DuckDB dialect) stating what some reports return.

Each file is a plain query over the source tables registered as views under
their own names; the tests run it and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))

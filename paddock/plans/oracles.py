"""Reference SQL (DuckDB dialect) stating what queries return, for tests.

Each ``<query>.sql`` file beside this module reads the raw_<feed> tables as
views under those names and computes the query's full result independently
of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

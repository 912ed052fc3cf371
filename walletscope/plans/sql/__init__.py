"""Independent DuckDB formulations of the wallet jobs, used to test them.

Each ``<job>.sql`` file states in plain SQL what the job of the same name
returns, over views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

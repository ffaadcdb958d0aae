"""DuckDB SQL stating what each query returns, stored beside the queries, one file per query."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_all() -> dict[str, str]:
    """Every ``<query>.sql`` under the sql folder, keyed by query name."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

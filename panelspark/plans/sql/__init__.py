"""DuckDB SQL stating what a query returns, one file per query, over views of the raw tables.

Each file states what its query returns independently of the Spark plan, so tests
can compare the two on the same tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_result_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}

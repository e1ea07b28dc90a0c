"""Access to the reference SQL kept beside each query.

Each ``<query>.sql`` file states in plain SQL (DuckDB dialect) what the Spark
query of the same name returns over the source tables registered as views.
Tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent


def _files() -> list[Path]:
    return sorted(_PACKAGE.glob("plans/*/*.sql")) + sorted(_PACKAGE.glob("streaming/*.sql"))


def sql_text(domain: str, name: str) -> str:
    """The reference SQL of query ``name`` kept in the folder ``domain``
    (a folder of plans/, or streaming)."""
    for path in _files():
        if path.stem == name and path.parent.name == domain:
            return path.read_text(encoding="utf-8")
    raise FileNotFoundError(f"no reference SQL {domain}/{name}.sql")


def available() -> dict[str, str]:
    """All reference SQL files as {query name: domain}."""
    return {p.stem: p.parent.name for p in _files()}

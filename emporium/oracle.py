"""Independent SQL statements of what some jobs return, used to test them.

Each statement is written for DuckDB over the raw tables registered as views under
their own names (``purchases``, ``order_items`` ...), so the test compares two engines
that share no code.  Statements live beside the models in ``emporium/plans/sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    folder = resources.files("emporium.plans") / "sql"
    if folder.is_dir():
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()

"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes what the query of that name returns,
over the stored tables registered as views under their table names. The
tests run these statements in DuckDB and compare the results with the
Spark queries.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

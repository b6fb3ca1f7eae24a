"""DuckDB SQL stating the results of the analyses in :mod:`orderlens.plans.queries`.

Each ``sql/<name>.sql`` file computes what the query of the same name returns,
over the tables registered as views under their names.  They are written
independently of the Spark plans (plain windows over whole groups, no skew
handling) and serve as a cross-check of them.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("orderlens.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out

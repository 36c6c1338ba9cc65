"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file is DuckDB SQL over the input tables registered
as views under their table names; ``tests/`` compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its SQL text, one per file of the ``sql`` folder."""
    folder = resources.files("quayside.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out

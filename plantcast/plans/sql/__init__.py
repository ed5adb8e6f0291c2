"""DuckDB SQL stating what some queries return, over views named after the tables.

Each ``<query>.sql`` file beside this module is the SQL form of the query of that
name; tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out

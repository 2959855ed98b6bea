"""Reference implementations of the exact queries in DuckDB SQL, used by tests to check results.

Each file is one SELECT, named for what it computes, that may reference the input tables and other
files by name. The SQL favours obvious correctness over performance and assumes the UTC time zone.
"""

import re
from functools import cache
from importlib import resources

# Queries that reuse another query with different events: name -> (base query, event source).
EVENT_SOURCE_VARIANTS = {
    "punctual_graded_readings": ("graded_readings", "punctual_events"),
}


@cache
def _load_sql_files() -> dict[str, str]:
    sql_paths = (
        path
        for path in resources.files(__name__).iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_paths
    }


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for the named query."""
    return name in EVENT_SOURCE_VARIANTS or name in _load_sql_files()


def build_statement(name: str, event_source: str = "sensor_events") -> str:
    """Build a query's self-contained SQL, with `monitored_events` reading from `event_source`."""
    name, event_source = EVENT_SOURCE_VARIANTS.get(name, (name, event_source))
    sql_by_name = {
        **_load_sql_files(),
        "monitored_events": f"SELECT * FROM {event_source}\n",
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        if cte_name in EVENT_SOURCE_VARIANTS:
            ctes[cte_name] = build_statement(cte_name)
        elif cte_name in sql_by_name:
            for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[cte_name]):
                add_cte(dependency)
            ctes[cte_name] = sql_by_name[cte_name]

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}\n"

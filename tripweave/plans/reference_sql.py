"""DuckDB SQL that states what some queries return, used to check them.

Each ``<query>.sql`` file beside the query code is standalone SQL over the raw
tables registered under their own names. Only queries whose result SQL can
state exactly have one.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}

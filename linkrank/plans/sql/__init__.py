"""DuckDB SQL stating the jobs' results, one file per result it computes.

Each file reads the input tables as views under their table names and
states a job's result in plain SQL, so the Spark jobs can be checked
against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

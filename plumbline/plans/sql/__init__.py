"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it checks and reads the landing-zone
tables as views of the same names.  The test suite runs the job and the
SQL over the same tables and compares the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )

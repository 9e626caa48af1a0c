"""Reference SQL of the queries, for DuckDB over the input tables as views.

Each ``<query>.sql`` states what the query of the same name in
``retarget.queries`` returns, written independently of the Spark plan; the test
suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

"""DuckDB reference SQL for the named queries, used to test the Spark jobs.

``input_views.sql`` names the raw trips and prepares the daily series; each ``<query>.sql``
is the final select of one query over them.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Full SQL text of query ``name``: the shared views followed by its final select."""
    views = _read("input_views").strip().rstrip(",")
    return f"WITH {views}\n{_read(name).strip()}"


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "input_views.sql"
    )

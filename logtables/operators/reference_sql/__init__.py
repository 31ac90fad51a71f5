"""DuckDB SQL that states, independently of Spark, what each query returns.

Each ``<query>.sql`` runs over views named after the tables (``log_messages``, ``log_documents``,
``log_store``, ``metric_rows``, ``service_catalog``).  The test suite runs it and compares results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def without_alert_time(name: str) -> str:
    """SQL for an alert query's columns other than ``alert_time``, which is the processing time."""
    return resources.files(__name__).joinpath("without_alert_time", f"{name}.sql").read_text()


def alert_queries() -> list[str]:
    """Alert queries that have SQL for every column but ``alert_time``."""
    folder = resources.files(__name__).joinpath("without_alert_time")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def check(name: str, **parameters: object) -> str:
    """SQL the tests use for answers that are not a query's exact rows: bounds, exact inputs of an
    estimate, counts.  ``parameters`` fill ``@name@`` placeholders."""
    text = resources.files(__name__).joinpath("checks", f"{name}.sql").read_text()
    for key, value in parameters.items():
        text = text.replace(f"@{key}@", str(value))
    return text

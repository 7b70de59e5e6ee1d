"""The registry as temporary views, for analysts who work in Spark SQL.

``register_views`` registers each stored table under its own name (read
with its declared schema, so SQL queries get the same column pruning and
filter pushdown as the DataFrame jobs) and the citizen access-history view
under ``citizen_access_history``.  Views are lazy: registering them reads
nothing.
"""

from __future__ import annotations

from consentry.schemas import REGISTRY_TABLES
from consentry.sources.registry import Registry

ACCESS_HISTORY_VIEW = "citizen_access_history"


def register_views(reg: Registry, tables: list[str] | None = None) -> list[str]:
    """Register the registry tables (default: the ten stored tables and the
    two command feeds) and the access-history view; returns the view names."""
    from consentry.plans.analytics import citizen_access_history_view

    names = list(tables or [*REGISTRY_TABLES, "citizen_commands", "request_commands"])
    for name in names:
        reg.table(name).createOrReplaceTempView(name)
    citizen_access_history_view(reg).createOrReplaceTempView(ACCESS_HISTORY_VIEW)
    return [*names, ACCESS_HISTORY_VIEW]

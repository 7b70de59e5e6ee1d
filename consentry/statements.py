"""Plain SQL statements of what some jobs return.

Each ``<job>.sql`` beside the job's module states its result the
straightforward way (fan-out joins, correlated and scalar subqueries) over
the tables registered as views under their names, with the default clock
2025-12-31 23:59:59 and default parameters.  They serve as independent
checks of the jobs' Spark plans.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent
FOLDERS = [PACKAGE / "plans" / "sql", PACKAGE / "operators" / "sql"]


def sql_statements() -> dict[str, str]:
    """Job name -> SQL statement of its result."""
    out: dict[str, str] = {}
    for folder in FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out

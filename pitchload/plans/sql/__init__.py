"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the
Spark jobs. Each ``<query>.sql`` reads the input tables by their names.

Files starting with ``_`` are shared fragments: ``{{name}}`` in a query inserts
``_name.sql``, and ``{{offsets:x}}`` inserts the match-offset columns for the row
alias ``x``. Queries that combine branches are composed from the branch files, so
each rule is written once.
"""

from __future__ import annotations

import re
from importlib import resources

BRANCHES = (
    "positioning_load",
    "wearable_load",
    "training_session_totals",
    "match_totals",
    "friendly_totals",
    "exercise_totals",
    "external_load_report",
)
DETAIL_BRANCHES = BRANCHES[:2]
FACT_TABLES = ("positioning", "wearable_periods", "rpe_answers", "readiness_answers", "external_load")
REPORT_COLUMN_COUNT = 54
_FRAGMENT = re.compile(r"\{\{(\w+)(?::(\w+))?\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def _expand(text: str) -> str:
    def insert(match: re.Match) -> str:
        fragment = _read(f"_{match.group(1)}")
        if match.group(2):
            fragment = fragment.replace("{t}", match.group(2))
        return _expand(fragment)

    return _FRAGMENT.sub(insert, text)


def load(name: str) -> str:
    """The full SQL text of one query."""
    composed = _composed()
    return composed[name] if name in composed else _expand(_read(name))


def _branch(name: str) -> str:
    return _expand(_read(name))


def _union(names: tuple[str, ...], distinct: bool = True) -> str:
    parts = "\nUNION ALL\n".join(f"SELECT * FROM ({_branch(n)})" for n in names)
    return f"SELECT DISTINCT * FROM (\n{parts}\n)" if distinct else parts


def _replicated(sql: str, copies: int) -> str:
    """``sql`` over fact tables replicated ``copies`` times (CTEs shadow the tables)."""
    ctes = ",\n".join(f"{t} AS (SELECT {t}.* FROM {t}, range({copies}))" for t in FACT_TABLES)
    return f"WITH {ctes}\nSELECT * FROM ({sql})"


def _composed() -> dict[str, str]:
    report = _union(BRANCHES)
    counts = "\nUNION ALL\n".join(
        [f"SELECT '{n}' AS branch, CAST(count(*) AS BIGINT) AS row_count FROM ({_branch(n)})" for n in BRANCHES]
        + [f"SELECT 'player_load_report' AS branch, CAST(count(*) AS BIGINT) AS row_count FROM ({report})"])
    order = ", ".join(f"#{i} ASC NULLS FIRST" for i in range(1, REPORT_COLUMN_COUNT + 1))
    busiest = ("SELECT player_id FROM wearable_periods WHERE player_id IS NOT NULL "
               "GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1")
    return {
        "player_load_report": report,
        "player_load_report_from_layout": report,
        "union_distinct_branches": _union(DETAIL_BRANCHES),
        "report_branch_counts": counts,
        "preview_report_rows": f"SELECT * FROM ({report}) ORDER BY {order} LIMIT 20",
        "player_load_report_replicated": _replicated(report, 21),
        "player_report_slice": (f"SELECT * FROM ({report}) WHERE player_id = ({busiest}) "
                                "AND session_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"),
    }


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL, for every query whose result SQL states."""
    folder = resources.files(__package__)
    names = sorted(e.name[:-4] for e in folder.iterdir() if e.name.endswith(".sql") and not e.name.startswith("_"))
    queries = {name: _expand(_read(name)) for name in names}
    queries.update(_composed())
    return dict(sorted(queries.items()))

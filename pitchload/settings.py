"""Parameters of the load report that the club, not the code, decides."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Calendar columns are named team_<N>_days_before / team_<N>_days_after.
_CALENDAR_COLUMN = re.compile(r"^team_(\d+)_days_(before|after)$")


@dataclass(frozen=True)
class ReportSettings:
    """Settings shared by every branch of the report.

    marker: text inside a period or exercise name that marks a match of the club
        (case-sensitive).
    calendar_teams: team id -> calendar column prefix holding that team's match
        offsets. None means: derive it from the calendar's ``team_<N>_days_*`` columns.
    """

    marker: str = "Club"
    calendar_teams: dict[int, str] | None = None

    def teams_in_calendar(self, calendar_columns: list[str]) -> dict[int, str]:
        if self.calendar_teams is not None:
            return dict(self.calendar_teams)
        found: dict[int, str] = {}
        for name in calendar_columns:
            match = _CALENDAR_COLUMN.match(name)
            if match:
                found[int(match.group(1))] = f"team_{match.group(1)}"
        return dict(sorted(found.items()))


DEFAULT_SETTINGS = ReportSettings()

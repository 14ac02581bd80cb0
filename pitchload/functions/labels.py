"""Text rules that turn raw exercise, period and remark fields into report labels.

All rules are native Column expressions (no Python UDF), so they run inside
whole-stage code generation. Matching is case-sensitive and the first rule that
matches wins; a NULL input never matches a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed labels that the report writes into exercise_name and activity.
WARM_UP = "W-up"
EXTRA = "Extra"
INDIVIDUAL = "Individueel"
MATCH, FRIENDLY, REHAB, INDIVIDUAL_TRAINING, TEAM_TRAINING = "WD", "OEF", "RH", "IT", "TR"


def strip_exercise_prefix(name: Column) -> Column:
    """Drop a numbering prefix such as '(3) ': when the name holds ')' followed by a
    space, keep the text after the first ')' without its leading spaces."""
    after_paren = F.ltrim(F.substr(name, F.instr(name, ")") + 1))
    return F.when(name.contains(") "), after_paren).otherwise(name)


def exercise_number(name: Column) -> Column:
    """The single digit after a leading '(' ('(12) Pass' gives '1'); NULL otherwise."""
    return F.nullif(F.regexp_extract(name, r"^\(([0-9])", 1), F.lit(""))


def positioning_exercise_name(name: Column, part: Column, marker: str) -> Column:
    """Clean exercise name of the tracking feed.

    A match (name holds the marker) takes its part, e.g. the half; warm-ups, extras
    and individual work get fixed labels; otherwise the numbering prefix goes.
    """
    return (
        F.when(name.contains(marker), part)
        .when(name.contains("w-up"), F.lit(WARM_UP))
        .when(name.contains("extra"), F.lit(EXTRA))
        .when(name.endswith("individueel"), F.lit(INDIVIDUAL))
        .when(name.contains("rehab"), F.lit(INDIVIDUAL))
        .otherwise(strip_exercise_prefix(name))
    )


def wearable_exercise_name(period: Column, remark: Column, activity: Column, marker: str) -> Column:
    """Clean exercise name of the wearable feed from period name, remark and activity."""
    return (
        F.when(period.contains(marker), remark)
        .when(period.contains(INDIVIDUAL), F.lit(INDIVIDUAL))
        .when(activity.isin(REHAB, INDIVIDUAL_TRAINING) & (period != F.lit(EXTRA)), F.lit(INDIVIDUAL))
        .otherwise(period)
    )


def exercise_part(name: Column, part: Column, marker: str) -> Column:
    """For a match row the part becomes the raw name holding the marker, which with
    the name rules swaps name and part: 'Club - X' / '1e helft' -> '1e helft' / 'Club - X'."""
    return F.when(name.contains(marker), name).otherwise(part)


def split_remark(remark: Column) -> dict[str, Column]:
    """Unpack 'qualifier;pitch;comment'.

    With c the number of ';': qualifier is the text before the first ';' (c >= 1);
    pitch the text between the first two and comment the text after the last (c >= 2).
    """
    separators = F.length(remark) - F.length(F.replace(remark, F.lit(";"), F.lit("")))
    return {
        "exercise_qualifier": F.when(separators >= 1, F.substring_index(remark, ";", 1)),
        "pitch_size": F.when(separators >= 2, F.substring_index(F.substring_index(remark, ";", 2), ";", -1)),
        "comment": F.when(separators >= 2, F.substring_index(remark, ";", -1)),
    }


def classify_activity(kind: Column, name: Column, remark: Column) -> Column:
    """Activity code of a tracking row: match, friendly, rehab, individual or team training."""
    individual_work = name.contains("individueel")
    return (
        F.when(kind == F.lit("Match"), F.lit(MATCH))
        .when(kind == F.lit("Test match"), F.lit(FRIENDLY))
        .when(remark.contains("RH") & individual_work, F.lit(REHAB))
        .when(remark.contains("IT") & individual_work, F.lit(INDIVIDUAL_TRAINING))
        .when(name.contains("rehab"), F.lit(REHAB))
        .otherwise(F.lit(TEAM_TRAINING))
    )


def player_display_name(initial: Column, last_name: Column) -> Column:
    """Initial, '. ', last name, characters kept exactly; NULL when either is NULL."""
    return F.concat(initial, F.lit(". "), last_name)

"""Spreadsheet headers to plain column identifiers.

Headers are schema metadata, so this rule runs once on the driver over the column
names; the rows themselves are never touched by a rename.
"""

from __future__ import annotations

import re

# Header fragment -> replacement, applied in this order (' - ' before single spaces).
HEADER_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    (" - ", "_B_"),
    (">", "BT"),
    (".", "_DOT_"),
    ("%", ""),
    ("/", "_"),
    (" ", "_"),
)

_RUNS = re.compile(r"_+")


def plain_name(header: str) -> str:
    """'Distance 15 - 17.5 km/u' -> 'Distance_15_B_17_DOT_5_km_u'; plain names stay as they are."""
    name = header
    for fragment, replacement in HEADER_REPLACEMENTS:
        name = name.replace(fragment, replacement)
    return _RUNS.sub("_", name).strip("_")


def plain_names(headers: list[str]) -> dict[str, str]:
    """Header -> plain name for every header; raises if two headers map to one name."""
    mapping = {header: plain_name(header) for header in headers}
    seen: dict[str, str] = {}
    for header, name in mapping.items():
        key = name.lower()  # Spark resolves column names case-insensitively
        if key in seen:
            raise ValueError(f"headers {seen[key]!r} and {header!r} both become {name!r}")
        seen[key] = header
    return mapping


def has_unsafe_characters(name: str) -> bool:
    """Parentheses in a column name break table creation, so such columns are dropped."""
    return "(" in name or ")" in name

"""Spreadsheet headers as snake-case column names: `O*NET-SOC Code` becomes `onet_soc_code`."""

import re

from wagemill.functions.cells import WHITESPACE
from wagemill.functions.quoting import literal

# Regex replacements applied in order to a lowercased header. The patterns behave the same in Python and Java.
_SNAKE_CASE_REPLACEMENTS = (
    (f"[{WHITESPACE}/-]", "_"),
    ("[^a-z0-9_]", ""),
    ("(?<![a-z0-9])_+|_+$", ""),
)


def snake_case(header: str) -> str:
    """Build a SQL expression that converts a header cell to snake_case. Symbol-only headers become empty strings."""
    name = f"lower({header})"
    for pattern, replacement in _SNAKE_CASE_REPLACEMENTS:
        name = f"regexp_replace({name}, {literal(pattern)}, {literal(replacement)})"
    return name


def snake_case_name(header: str) -> str:
    """Convert a DataFrame column name in Python, using the same rules as `snake_case`."""
    name = header.lower()
    for pattern, replacement in _SNAKE_CASE_REPLACEMENTS:
        name = re.sub(pattern, replacement, name)
    return name

"""Quote and escape Spark SQL identifiers and string literals."""

import re
from collections.abc import Iterable

_NEEDS_ESCAPE = re.compile(r"[^ -~]|['\\$]")


def quoted(name: str) -> str:
    """Quote a column name, table name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote arbitrary text as a SQL string literal."""
    return "'" + _NEEDS_ESCAPE.sub(_escape, text) + "'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def _escape(match: re.Match) -> str:
    code_point = ord(match.group())
    return f"\\u{code_point:04x}" if code_point <= 0xFFFF else f"\\U{code_point:08x}"

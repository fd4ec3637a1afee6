"""SQL expressions that map cells to columns by name when column order varies between source files.

Each file's header is an array on the same row as its records. The positions of the requested columns
are resolved once per file, before the records are exploded, so no join or shuffle is needed.
"""

from collections.abc import Callable, Sequence

from wagemill.functions.headers import snake_case
from wagemill.functions.quoting import literals, quoted


def column_names(header_expr: str) -> str:
    """Build an expression that converts an array of headers to snake case. Null headers stay null."""
    return f"transform({header_expr}, text -> {snake_case('text')})"


def has_empty_or_duplicate_name(names_expr: str) -> str:
    """Build a predicate that is true if any non-null column name is empty or duplicated."""
    non_null_names = f"array_compact({names_expr})"
    return f"(array_contains({non_null_names}, '') OR size(array_distinct({non_null_names})) < size({non_null_names}))"


def column_positions(names_expr: str, columns: Sequence[str]) -> str:
    """Build an expression for each requested column's zero-based index in `names_expr`, or -1 if it is missing."""
    return f"transform(array({literals(columns)}), name -> int(array_position({names_expr}, name)) - 1)"


def project_cells(
    columns: Sequence[str], convert: Callable[[str], str] = str
) -> list[str]:
    """Build expressions that select the requested columns from the `cells` and `positions` arrays.

    A value is null if its column is missing or the record is too short.
    """
    return [
        f"{convert(f'get(cells, get(positions, {i}))')} AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]

"""Shared SQL predicates over cleaned columns."""

from wagemill.functions.codes import is_parent_code
from wagemill.functions.quoting import literal

# Totals and models use only detailed rows, since summary rows would double-count employment.
IS_DETAILED_ESTIMATE = (
    f"o_group = 'detailed' AND {is_parent_code('occ_code')} AND prim_state IS NOT NULL"
)

# Rows need both employment and a wage to avoid biasing an employment-weighted mean.
HAS_EMPLOYMENT_AND_WAGE = "tot_emp > 0 AND a_mean > 0"

HAS_INVALID_CODE = f"NOT coalesce({is_parent_code('occ_code')}, false)"


def equals_if_given(column: str, value: str | None) -> str:
    """Build a SQL predicate comparing `column` to the trimmed, lowercased `value`. None matches every row."""
    return "true" if value is None else f"{column} = {literal(value.strip().lower())}"


def all_not_null(*columns: str) -> str:
    """Build a SQL predicate requiring all the given columns to be non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"

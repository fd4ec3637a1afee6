"""SQL expressions for cleaning missing or blank spreadsheet cells and parsing numbers, flags and months."""

from wagemill.functions.quoting import literal, literals

# Unicode whitespace plus the four ASCII separators U+001C to U+001F, as a string and as a regex character class.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Null markers used in CSV files written by DataFrame libraries.
CSV_NULLS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# The subset of null markers that can match a lowercased cell.
MISSING_MARKERS = tuple(marker for marker in CSV_NULLS if marker == marker.lower())

# The publisher's placeholders for numeric values: suppressed (* and **), above the cap (#) and negligible (~).
FOOTNOTE_MARKERS = ("*", "**", "#", "~")

# Release flag values that are treated as true.
TRUE_FLAGS = ("TRUE", "true", "t", "1")

_NUMBER_PATTERN = rf"\A{WHITESPACE_CLASS}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{WHITESPACE_CLASS}*+\z"
_MONTH_PATTERN = r"\A(?:0[1-9]|1[0-2])/[0-9]{4}\z"


def matches(text: str, pattern: str) -> str:
    """Check whether the text contains a match for the regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def present(lowered: str) -> str:
    """Replace empty strings and missing-value markers in a lowercased cell with null. Whitespace is preserved."""
    return f"if({lowered} IN ({literals(MISSING_MARKERS)}), NULL, {lowered})"


def stripped(text: str) -> str:
    """Trim all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def cleaned(cell: str) -> str:
    """Lowercase and trim a cell, returning null if it is missing or blank.

    Trimming costs several times more than the rest of the expression, so it is skipped when the cell
    starts and ends with visible ASCII characters. All non-empty missing-value markers take this fast path.
    """
    is_trimmed = " AND ".join(
        f"{end} > '!' AND {end} < '~'" for end in (cell, f"substr({cell}, -1)")
    )
    return f"if({is_trimmed}, {present(f'lower({cell})')}, nullif({stripped(f'lower({cell})')}, ''))"


def squeezed(text: str) -> str:
    """Trim the text and collapse consecutive whitespace to one space, returning null if it is blank."""
    return f"nullif(trim(regexp_replace({text}, {literal(WHITESPACE_CLASS + '+')}, ' ')), '')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite doubles with null.

    Taking the value modulo infinity preserves finite values and converts infinite ones to NaN, so the
    input expression is evaluated only once.
    """
    return f"nanvl(({value}) % double('inf'), NULL)"


def number(text: str) -> str:
    """Parse decimal or scientific notation as a finite double, returning null for anything else.

    A cast alone would also accept `9d`, `0x1p3` and `nan`. Casting is safe when the text starts and ends with a
    digit and has no letter after a leading zero, so most cells skip the much slower regular expression.
    """
    has_numeric_prefix = (
        f"({text} >= '1' AND {text} < ':' OR {text} >= '0' AND {text} < '0:')"
    )
    is_safe_to_cast = (
        f"{has_numeric_prefix} AND contains('0123456789', substr({text}, -1))"
    )
    regex_fallback = f"if({matches(text, _NUMBER_PATTERN)}, {stripped(text)}, NULL)"
    return finite_or_null(
        f"try_cast(if({is_safe_to_cast}, {text}, {regex_fallback}) AS double)"
    )


def flag(text: str) -> str:
    """Parse a release flag as 1 if the text is in `TRUE_FLAGS`, otherwise 0."""
    return f"if({text} IN ({literals(TRUE_FLAGS)}), 1, 0)"


def month(text: str) -> str:
    """Parse MM/YYYY as the first day of that month, returning null for invalid input."""
    return f"if({matches(text, _MONTH_PATTERN)}, make_date(int(right({text}, 4)), int(left({text}, 2)), 1), NULL)"


def isolate_codegen(value: str) -> str:
    """Move an expression into its own generated method without changing its value, for use in wide projections.

    Spark compiles a projection into one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    Repeating the expression triggers subexpression elimination, which evaluates it once in a small separate method.
    """
    return f"greatest({value}, {value})"

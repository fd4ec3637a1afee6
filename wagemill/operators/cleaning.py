"""Projections that clean column names and values. None of them causes a shuffle."""

import warnings
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from wagemill.functions import cells
from wagemill.functions.headers import snake_case_name
from wagemill.functions.quoting import quoted

_MAX_COLUMNS_PER_METHOD = 9


def normalize_headers(df: DataFrame) -> DataFrame:
    """Convert all column names to snake case. Raise ValueError if a resulting name is empty or duplicated."""
    return _with_column_names(df, [snake_case_name(header) for header in df.columns])


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so that they never chain. Entries for missing columns are ignored."""
    return _with_column_names(df, [renames.get(name, name) for name in df.columns])


def _with_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    name_counts = Counter(name.lower() for name in names)
    invalid_renames = {
        old: new
        for old, new in zip(df.columns, names)
        if not new or name_counts[new.lower()] > 1
    }
    if invalid_renames:
        raise ValueError(
            f"These columns would get an empty or a shared name: {invalid_renames}"
        )
    return df.toDF(*names)


def require_columns(available: Collection[str], required: Iterable[str]) -> None:
    """Raise ValueError if any required columns are missing, listing all of them."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"Required columns are absent: {missing}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Raise ValueError if any is missing."""
    require_columns(df.columns, columns)
    return df.selectExpr(*map(quoted, columns))


def resolve_column_name(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first candidate column name found in `df`. Raise ValueError if none is found."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"None of the columns {list(candidates)} is among {df.columns}.")


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(*(replacements.get(name, quoted(name)) for name in df.columns))


def _build_column_expressions(
    transform: Callable[[str], str], columns: Iterable[str]
) -> dict[str, str]:
    return {name: f"{transform(quoted(name))} AS {quoted(name)}" for name in columns}


def map_text_columns(
    df: DataFrame, transform: Callable[[str], str], skip: Collection[str] = ()
) -> DataFrame:
    """Apply a SQL transform to every string column not in `skip`, leaving other columns unchanged."""
    return _replace_columns(
        df, _build_column_expressions(transform, set(_text_columns(df)) - set(skip))
    )


def lowercase_values(df: DataFrame) -> DataFrame:
    """Lowercase all string values. This is the only value transformation in the raw layer."""
    return map_text_columns(df, "lower({})".format)


def mask_missing(df: DataFrame) -> DataFrame:
    """Lowercase strings and replace missing values with null, preserving whitespace. Profiles use this form."""
    return map_text_columns(lowercase_values(df), cells.present)


def cleaning_expressions(
    columns: Sequence[str], measures: Collection[str]
) -> dict[str, str]:
    """Build an aliased SQL cleaning expression for each string column, parsing measures as numbers."""

    def build_expressions(
        transform: Callable[[str], str], names: list[str]
    ) -> dict[str, str]:
        is_wide = len(names) > _MAX_COLUMNS_PER_METHOD
        return _build_column_expressions(
            lambda col: (
                cells.isolate_codegen(transform(col)) if is_wide else transform(col)
            ),
            names,
        )

    text_columns = [name for name in columns if name not in measures]
    numeric_columns = [name for name in columns if name in measures]
    return build_expressions(cells.cleaned, text_columns) | build_expressions(
        cells.number, numeric_columns
    )


def _convert_columns(
    df: DataFrame, text_columns: Sequence[str], measures: Collection[str]
) -> DataFrame:
    for name in measures:
        if name not in df.columns:
            warnings.warn(
                f"Column {name} is absent and was not converted.", stacklevel=3
            )
    cast_exprs = _build_column_expressions(
        lambda col: cells.number(f"string({col})"), set(measures) - set(text_columns)
    )
    return _replace_columns(
        df, cast_exprs | cleaning_expressions(text_columns, measures)
    )


def coerce_numeric(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert the given columns to doubles, replacing invalid or non-finite values with null.

    Missing columns are skipped with a warning.
    """
    return _convert_columns(
        df, [name for name in _text_columns(df) if name in columns], columns
    )


def clean(df: DataFrame, measures: Collection[str] = ()) -> DataFrame:
    """Clean values for the curated layer: convert measures as in `coerce_numeric`, lowercase and trim other strings."""
    return _convert_columns(df, _text_columns(df), measures)

"""Helpers for building small document DataFrames. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "row",
    "id",
    "hash",
    "words",
    "n_words",
    "spans",
    "body",
    "kept",
    "host",
    "start",
    "i",
    "ids",
    "rank",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text made of random alphabetic words."""
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubcdfg")
    return " ".join(
        f"w{rng.randrange(vocabulary):03}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, very long and non-ASCII text, duplicate rows, and duplicate and null IDs."""
    duplicate_text = random_text(901, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "naïve café 😀 漢字　かな \x00 \x1c é́ end"),
        (9007, random_text(902, 30_000)),
        (9008, "x" * 50_000),
        (9009, "la " * 400),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9011, random_text(903, 60)),
        (9011, duplicate_text),
        (None, duplicate_text),
        (None, None),
        (-(2**63), random_text(904, 55)),
        (2**63 - 1, random_text(904, 55)),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, source) rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "doc_id bigint, text string, source string"
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching `tests.support.compare.as_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

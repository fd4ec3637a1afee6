"""Shared conventions and helpers for document DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT = "coalesce(text, '')"

# Forms a composite key with `doc_id` to distinguish rows with null or duplicate IDs.
TEXT_HASH = f"xxhash64({TEXT})"


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` and any extra expressions, treating null text as empty and replacing invalid UTF-8."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"make_valid_utf8({TEXT}) AS text", *extra_exprs
    )


def drop_rejected(
    docs: DataFrame, rejected: DataFrame, text_hash: str = TEXT_HASH
) -> DataFrame:
    """Anti-join `docs` against `rejected` on `doc_id` and `text_hash`, preserving all columns."""
    keyed_docs = docs.selectExpr(
        "bigint(doc_id) AS id", f"{text_hash} AS hash", "struct(*) AS row"
    )
    join_condition = F.expr("id <=> doc_id AND hash = text_hash")
    return keyed_docs.join(
        rejected.select("doc_id", "text_hash"), join_condition, "left_anti"
    ).select("row.*")

"""Queries that run each operator on a full table in a folder and summarize large outputs as counts and digests."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.llm import (
    bpe,
    chat,
    decontamination,
    jaccard,
    language_model,
    licenses,
    pii,
    quality,
    substrings,
)
from wagemill.llm.token_store import read_store, write_store
from wagemill.storage.scratch import new_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return language_model.score_held_out(read_table(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses detected in each document, with notices formatted as license:start:end."""
    return licenses.scan_licenses(read_table(spark, folder)).selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(sort_array(array_distinct(notices.license)), ',') AS licenses",
        "coalesce(array_max(notices.coverage), 0) AS best_coverage",
        "array_join(transform(notices, n -> concat_ws(':', n.license, n.start, n.end)), ',') AS notices",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count PII matches in each document, and list each span as kind:start:end."""
    kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return pii.find_personal_data(read_table(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {tuple(kinds)})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return bpe.encode(read_table(spark, folder), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Assess each document using the quality rules and its host's failure rate."""
    return quality.assess(read_table(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return a digest of the remaining text."""
    deduplicated = substrings.remove_repeats(read_table(spark, folder))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with a benchmark item."""
    return decontamination.flag_contaminated(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the loss mask as start:end spans."""
    return chat.rotate_perspectives(
        read_table(spark, folder, "conversations")
    ).selectExpr(
        "* EXCEPT (mask)",
        "array_join(transform(mask, s -> concat_ws(':', s.start, s.end)), ',') AS mask",
        "aggregate(mask, 0L, (total, s) -> total + s.end - s.start) AS n_trained_chars",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store in scratch space, and read back each one's offset and checksum."""
    path = new_scratch_folder(spark, "tokens")
    write_store(read_table(spark, folder), path)
    return read_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.similarity_classes(read_table(spark, folder))

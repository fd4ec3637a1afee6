"""Turn raw documents into token IDs: quality filtering, deduplication, decontamination, PII masking, tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of column names. Text is never truncated, and empty
input produces empty output. Null text is treated as empty: the quality filter drops it, and the other
stages pass it through. Duplicate rows are processed identically, except that deduplication keeps only one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.llm.bpe import encode
from wagemill.llm.decontamination import drop_contaminated
from wagemill.llm.jaccard import drop_near_duplicates
from wagemill.llm.pii import redact
from wagemill.llm.quality import drop_low_quality
from wagemill.llm.queries import read_table
from wagemill.storage.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and update `n_chars` where the text changed."""
    if "n_chars" not in docs.columns:
        return redact(docs)
    masked_df = redact(
        docs.withColumn("n_chars", F.expr("struct(text AS of_text, n_chars AS stated)"))
    )
    n_chars = F.expr("if(text <=> n_chars.of_text, n_chars.stated, length(text))")
    return masked_df.withColumn(
        "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each document, with SHA-256 digests of the IDs and decoded text."""
    return encode(docs, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs, staged_dfs = read_table(spark, sf_dir), []
    with Workspace() as workspace:
        for _, stage_fn in STAGES:
            docs = workspace.stage(stage_fn(spark, docs, sf_dir))
            workspace.release(*staged_dfs)
            staged_dfs = [docs]
        return workspace.keep(docs)

"""Test the queries and the corpus pipeline end to end."""

import struct
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support.compare import as_tuples, assert_same_rows, as_sorted_tuples
from wagemill.llm import crosscheck, queries
from wagemill.llm.bpe import decode
from wagemill.session import run_concurrently

SQL_BY_QUERY = {
    queries.lm_scores: crosscheck.LM_SCORES_SQL,
    queries.substring_dedup: crosscheck.SUBSTRING_DEDUP_SQL,
    queries.near_duplicates: crosscheck.NEAR_DUPLICATES_SQL,
}
QUERIES = (
    *SQL_BY_QUERY,
    queries.license_scan,
    queries.personal_data,
    queries.bpe_round_trip,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.chat_perspectives,
    queries.token_files,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{medium}/documents.parquet'")
        assert_same_rows(query(spark, medium), pa.table(conn.sql(SQL_BY_QUERY[query])))


def test_empty_input_returns_no_rows(spark, small, tmp_path):
    for name in ("documents", "benchmark", "conversations"):
        pq.write_table(
            pq.read_schema(small / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    counts = run_concurrently(
        spark,
        *(
            lambda query=query: query(spark, tmp_path).toArrow().num_rows
            for query in QUERIES
        ),
    )
    assert counts == [0] * len(QUERIES)


def test_digests_match_full_outputs(spark, tmp_path):
    # The addresses and account number are synthetic.
    rows = [
        (2, "Hello world<|endoftext|>"),
        (1, None),
        (3, "é a@b.example DE89370400440532013000 192.0.2.7"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_ids = struct.pack("<3I", 15496, 995, 50256)
    empty_digest = sha256().hexdigest()
    assert as_sorted_tuples(queries.bpe_round_trip(spark, tmp_path))[:2] == [
        (1, 0, empty_digest, empty_digest),
        (2, 3, sha256(packed_ids).hexdigest(), sha256(rows[0][1].encode()).hexdigest()),
    ]
    end_token = bytes(4)
    assert as_sorted_tuples(queries.token_files(spark, tmp_path))[:2] == [
        (1, 0, 1, crc32(end_token)),
        (2, 1, 4, crc32(packed_ids + end_token)),
    ]
    assert as_sorted_tuples(queries.personal_data(spark, tmp_path))[::2] == [
        (1, 0, 0, 0, 0, empty_digest, ""),
        (
            3,
            1,
            1,
            0,
            0,
            sha256(b"email:2:13,ip:37:46").hexdigest(),
            "email:2:13,iban:14:36,ip:37:46",
        ),
    ]


def test_quality_rules_agree_with_the_labels(spark, medium):
    assessed_df = queries.quality_verdicts(spark, medium).join(
        queries.read_table(spark, medium, "labels"), "doc_id"
    )
    assert (
        assessed_df.filter("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.98
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium):
    items = [
        text.lower()
        for (text,) in as_tuples(queries.read_table(spark, medium, "benchmark"), "text")
    ]
    rows = as_sorted_tuples(queries.read_table(spark, medium), "doc_id", "text")
    expected = [
        (doc_id,)
        for doc_id, text in rows
        if any(item in text.lower() for item in items)
    ]
    assert (
        expected
        and as_sorted_tuples(
            queries.benchmark_leaks(spark, medium).filter("contaminated"), "doc_id"
        )
        == expected
    )


def test_personal_data_plan_has_no_python_udf_or_shuffle(spark, small, capsys):
    queries.personal_data(spark, small).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert "struct<doc_id:bigint,text:string>" in plan


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is synthetic.
    clean_text = random_text(1, 200)
    item_text = random_text(2, 30)
    pii_text = random_text(3, 80) + " ann@example.org"
    rows = [
        (1, clean_text),
        (2, replace_random_words(clean_text, 1, 1)),
        (3, f"{random_text(4, 80)} {item_text}"),
        (4, pii_text),
        (5, "### " * 60),
    ]
    create_documents_df(spark, rows + edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [item_text]}), tmp_path / "benchmark.parquet"
    )
    actual = as_sorted_tuples(decode(corpus_pipeline.run(spark, str(tmp_path))))
    assert [doc_id for doc_id, _ in actual] == [None, -(2**63), 1, 4, 9007, 9010]
    assert actual[2:4] == [(1, clean_text), (4, random_text(3, 80) + " [EMAIL]")]


def test_masking_updates_n_chars_only_when_text_changes(spark):
    docs = spark.createDataFrame(
        [(1, "at 192.0.2.7", 12), (2, None, 5)],
        "doc_id bigint, text string, n_chars bigint",
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert masked_df.dtypes == docs.dtypes
    assert as_sorted_tuples(masked_df) == [(1, "at [IP]", 7), (2, None, 5)]

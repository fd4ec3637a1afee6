"""Tests for warehouse tables, CSV exports, database tables and scratch storage."""

from types import SimpleNamespace
from urllib.parse import unquote

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows, as_sorted_tuples
from tests.support.odd_tables import PADDING, TEXTS
from wagemill.storage import warehouse as warehouse_module
from wagemill.storage.csv import latest_export_path, export_csv, read_csv, read_export
from wagemill.storage.database import URL_CONFIG_KEY, Database
from wagemill.storage.scratch import scratch_root, stage
from wagemill.storage.warehouse import EmptyTableError, TableExistsError, Warehouse

# Synthetic strings that exercise edge cases in CSV writers and databases.
EDGE_CASE_STRINGS = [
    *TEXTS,
    *PADDING,
    '"',
    '""',
    '"a"',
    '\\"',
    ",",
    "\r",
    "a\r",
    "007",
    "nul\x00",
    "\x00",
    "é" * 40_000,
    None,
]


@pytest.fixture
def rows(spark):
    schema = pa.schema([("k", pa.string()), ("v", pa.int64())])
    return lambda *pairs: spark.createDataFrame(
        pa.Table.from_pylist([dict(k=k, v=v) for k, v in pairs], schema)
    )


def test_write_modes(spark, warehouse, rows):
    table = warehouse.table("curated", "t")
    table.write(rows(("a", 1)), "fail")
    table.write(rows(("b", 2)).select("v", "k"), "append")
    with pytest.raises(TableExistsError):
        table.write(rows(("c", 3)), "fail")
    with pytest.raises(EmptyTableError):
        table.write(rows(), "replace")
    with pytest.raises(ValueError, match="has columns"):
        table.write(rows(("c", 3)).drop("v"), "append")
    with pytest.raises(ValueError, match="Unknown mode"):
        table.write(rows(("c", 3)), "overwrite")
    assert as_sorted_tuples(spark.table(table.catalog_name)) == [("a", 1), ("b", 2)]

    snapshot_df = table.read()
    table.write(rows(("d", 4)).drop("v"), "replace")
    assert as_sorted_tuples(spark.table(table.catalog_name)) == [("d",)]
    assert as_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert len(table.folder.superseded()) == 3


def test_failed_write_preserves_existing_table(spark, warehouse, rows):
    table = warehouse.table("curated", "t")
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "'b' AS k", "if(id = 7, raise_error('stop'), id) AS v"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert as_sorted_tuples(spark.table(table.catalog_name)) == [("a", 1)]
    assert as_sorted_tuples(
        Warehouse(spark, warehouse.root).table("curated", "t").read()
    ) == [("a", 1)]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERT_FOLDERS", 3)
    table = warehouse.table("curated", "t", key=["k"], removed="v < 0")
    table.upsert(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)), "one")
    table.upsert(rows(("a", 3), (None, 3), ("d", 3), ("d", 3)), "two")
    table.upsert(rows(("a", 4), ("b", -1)), "three")
    expected = [(None, 3), ("a", 4), ("c", 1), ("d", 3), ("d", 3)]
    assert as_sorted_tuples(spark.table(table.catalog_name)) == expected

    table.upsert(rows(), "four")
    table.upsert(rows(("a", 9)), "two")
    assert len(table.folder.current()) == 1
    assert as_sorted_tuples(spark.table(table.catalog_name)) == expected
    assert ("b", -1) in as_sorted_tuples(table.read(with_removed=True))


def test_appends_trigger_compaction_when_table_size_doubles(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "APPENDS_PER_SIZE_CHECK", 2)
    warehouse.table("curated", "t", partition_by=["k"]).replace(rows(("a", 1)))
    table = warehouse.table("curated", "t")
    table.append(rows(("b", 2)), "one")
    assert len(table.folder.current()) == 2

    assert as_sorted_tuples(table.append(rows((None, 3)), "two").select("k", "v")) == [
        (None, 3)
    ]
    table.append(rows(("b", 2)), "one")
    assert len(table.folder.current()) == 1
    assert as_sorted_tuples(spark.table(table.catalog_name).select("k", "v")) == [
        (None, 3),
        ("a", 1),
        ("b", 2),
    ]
    assert all("/k=" in unquote(path) for path in table.read().inputFiles())


def test_small_appends_do_not_rewrite_a_large_table(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "APPENDS_PER_SIZE_CHECK", 1)
    table = warehouse.table("curated", "t")
    table.replace(spark.range(10_000).selectExpr("md5(string(id)) AS k", "id AS v"))
    table.append(rows(("a", 1)))
    assert len(table.folder.current()) == 2


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    expected = pa.table(
        {
            "first": EDGE_CASE_STRINGS,
            "middle": EDGE_CASE_STRINGS[::-1],
            "last": EDGE_CASE_STRINGS,
        }
    )
    export_csv(spark.createDataFrame(expected), str(tmp_path))
    assert_same_rows(read_export(spark, str(tmp_path)), expected)


def test_csv_export_replaces_previous_export_unless_empty(spark, tmp_path, rows):
    export_csv(rows(("a", 1)), str(tmp_path))
    path = export_csv(rows(('say "b"', 2)).coalesce(1), str(tmp_path))
    with pytest.warns(UserWarning, match="no rows"):
        assert export_csv(rows(), str(tmp_path)) is None
    assert as_sorted_tuples(
        read_export(spark, str(tmp_path), "k string, v bigint")
    ) == [('say "b"', 2)]
    assert [file.read_text() for file in (tmp_path / path).glob("*.csv")] == [
        'k,v\n"say ""b""",2\n'
    ]


def test_csv_export_evaluates_input_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    export_csv(
        spark.range(100, numPartitions=4)
        .mapInArrow(count_rows, "id bigint")
        .repartition(2),
        str(tmp_path),
    )
    assert row_counter.value == read_export(spark, str(tmp_path)).count() == 100


@pytest.mark.parametrize(
    "query",
    [
        "SELECT * FROM range({})",
        "SELECT * FROM range(9) LIMIT {}",
        "SELECT * FROM range(0, 9, 1, 3) WHERE id > 8 - {}",
        "SELECT id, count(*) AS n FROM range(9) WHERE id < {} GROUP BY id ORDER BY n",
    ],
)
def test_csv_export_detects_empty_results_across_query_plans(spark, tmp_path, query):
    with pytest.warns(UserWarning, match="no rows"):
        assert export_csv(spark.sql(query.format(0)), str(tmp_path)) is None
    with pytest.raises(FileNotFoundError):
        latest_export_path(spark, str(tmp_path))
    assert export_csv(spark.sql(query.format(1)), str(tmp_path)) == latest_export_path(
        spark, str(tmp_path)
    )


def test_read_csv_infers_types_and_recognizes_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("k\tv\nNone\t1\n#N/A\t2\nnone\t3\n")
    df = read_csv(spark, str(tmp_path), sep="\t", inferSchema=True, multiLine=False)
    assert as_sorted_tuples(df) == [(None, 1), (None, 2), ("none", 3)]


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_database_round_trips_values_with_partitioned_read(spark, database):
    expected = pa.table(
        {
            "text": EDGE_CASE_STRINGS,
            "figure": [
                None,
                1e-300,
                *(n / 7 for n in range(len(EDGE_CASE_STRINGS) - 2)),
            ],
        }
    )
    database.write(
        spark.createDataFrame(expected).repartition(3), 'odd "schema"', "order"
    )
    stored_df = database.read('odd "schema"', "order")
    assert_same_rows(stored_df, expected)
    assert stored_df.rdd.getNumPartitions() == 3
    assert stored_df.filter("text = 'Nurses'").count() == 1


def test_database_write_modes(database, rows):
    database.write(rows(("a", 1)), "curated", "t", "fail")
    database.write(rows(("b", 2)), "curated", "t", "append")
    with pytest.raises(TableExistsError):
        database.write(rows(("c", 3)), "curated", "t", "fail")
    with pytest.raises(EmptyTableError):
        database.write(rows(), "curated", "t")
    assert as_sorted_tuples(database.read("curated", "t")) == [("a", 1), ("b", 2)]

    database.write(rows(("d", 4)).drop("k"), "curated", "t")
    database.execute(
        'CREATE VIEW "curated"."doubled" AS SELECT 2 * "v" AS "v" FROM "curated"."t"'
    )
    database.write(rows(("e", 5), ("f", 6)).drop("k"), "curated", "t")
    assert as_sorted_tuples(
        database.read("curated", "doubled", predicates=['"v" <= 10', '"v" > 10'])
    ) == [(10,), (12,)]


def test_database_url_is_read_from_config(spark, database, configure):
    with pytest.raises(ValueError, match=URL_CONFIG_KEY):
        Database.configured(spark)
    configure({URL_CONFIG_KEY: database.url})
    assert Database.configured(spark).url == database.url


def test_stage_writes_to_checkpoint_directory(spark, rows):
    staged_df = stage(rows(("a", 1)))
    assert as_sorted_tuples(staged_df) == [("a", 1)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch_root(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_stub_session("yarn"))

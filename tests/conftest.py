import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from tests.support.odd_tables import build_edge_case_tables
from tests.support.tables import write_tables
from wagemill.jobs import JOBS
from wagemill.session import build_session
from wagemill.storage.database import Database
from wagemill.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session", params=["medium", "odd"])
def source(request) -> Path:
    """Return the input directory, parametrized over the supplied dataset and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_jobs(spark, request):
    """Concurrently run the jobs in the `name` parameter of the module's selected tests, returning futures by name."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name: str, input_dir: Path):
        options = (
            {"database": Database.embedded(spark)}
            if "database" in signature(JOBS[name]).parameters
            else {}
        )
        return JOBS[name](spark, str(input_dir), **options).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield lambda input_dir: {
            name: pool.submit(run_job, name, input_dir) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house", suffix=f"_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Make small tables behave like large ones: many partitions, small Arrow batches, no automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )

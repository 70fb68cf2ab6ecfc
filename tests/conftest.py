import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedsift.sinks.tables import Database
from feedsift.streaming.runner import StreamOptions
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import FileStreamInput, write_data_folder

pytest.register_assert_rewrite("tests.support.compare")


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # A half-hour UTC offset and daylight saving time expose time zone-dependent results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Share the codegen cache to speed up the suite's hundreds of small queries.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data() -> str:
    """Return the sample directory with nulls and duplicate rows and keys, or skip if missing."""
    if not Path(get_sample_dir("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return get_sample_dir("odd")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database.open(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the tables")
    )


@pytest.fixture
def stream_options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamInput:
    return FileStreamInput(spark, tmp_path / "inbox")

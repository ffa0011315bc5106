"""Shared Spark session and warehouse fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.operators.joins import PAIRS_PER_TASK_SETTING
from tallyhouse.operators.ordered import SPLIT_ABOVE_SETTING
from tallyhouse.operators.spread import COPIES_PER_TASK_SETTING
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import build_session
from tests.awkward_rows import generate_edge_case_tables
from tests.support import (
    get_data_dir,
    find_plan_antipatterns,
    settings,
    write_warehouse,
)


@pytest.fixture(scope="session")
def session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    overrides = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny jobs run faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        # A large, fractional UTC offset exposes unintended session time zone conversions.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    spark = build_session("tallyhouse-tests", "local[*]", overrides)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def split_everything(spark: SparkSession) -> Iterator[None]:
    """Lower the skew thresholds so that even tiny inputs exercise hot-key splitting."""
    skew_thresholds = {
        SPLIT_ABOVE_SETTING: 0,
        PAIRS_PER_TASK_SETTING: 2,
        COPIES_PER_TASK_SETTING: 3,
    }
    with settings(spark, skew_thresholds):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "split keys":
        request.getfixturevalue("split_everything")


@pytest.fixture(scope="session")
def sample_warehouse() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(
    session: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_warehouse(
    session: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scalable_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if it writes or collects a DataFrame whose plan has a scalability antipattern."""

    def add_plan_check(cls: type, method_name: str, get_df: Callable) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(instance, *args, **kwargs):
            assert find_plan_antipatterns(get_df(instance)) == []
            return original_method(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    add_plan_check(DataFrameWriter, "parquet", lambda writer: writer._df)
    add_plan_check(DataFrame, "toArrow", lambda df: df)
    add_plan_check(DataFrame, "collect", lambda df: df)


@pytest.fixture(params=["sample", "awkward"])
def warehouse(request: pytest.FixtureRequest, scalable_plans: None) -> str:
    """Provide the sample data with default settings, and edge-case data with every key treated as hot.

    Executed plans are checked for antipatterns in both cases.
    """
    if request.param == "awkward":
        request.getfixturevalue("split_everything")
    return request.getfixturevalue(f"{request.param}_warehouse")

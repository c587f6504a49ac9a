import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import made_up
from tillstream.plans.pipeline import PipelineLocations
from tillstream.queries.index import Query
from tillstream.session import build_session, create_tuned_session
from tillstream.streaming.runner import StreamOptions
from tillstream.tables import Namespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler; it isn't worth its cost for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual time zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tillstream-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_history(tmp_path_factory.mktemp("awkward"), rows=600)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_history(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["recorded", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory of each historical dataset: realistic, edge-case and empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict]:
    """Run the queries for the module's selected tests concurrently, since they mostly wait."""

    def run_query(query: Query, input_dir: str) -> pa.Table:
        return query(create_tuned_session(spark, {}), input_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for test in request.session.items:
        if test.module is request.module and "result" in test.fixturenames:
            params = test.callspec.params
            case = params["query"], request.getfixturevalue(f"{params['data_dir']}_dir")
            if case not in futures:
                futures[case] = pool.submit(run_query, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    started_queries: dict[tuple, Future], query: Query, data_dir: str
) -> pa.Table:
    """Return the result of running the test's ``query`` parameter on ``data_dir``."""
    return started_queries[query, data_dir].result()


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> Iterator[PipelineLocations]:
    namespace = Namespace(spark, f"test_{uuid.uuid4().hex}", tmp_path / "tables")
    site = PipelineLocations(namespace, tmp_path / "landing", tmp_path / "checkpoints")
    site.set_up()
    yield site
    site.tear_down()


@pytest.fixture
def namespace(site: PipelineLocations) -> Namespace:
    return site.namespace


@pytest.fixture
def once(site: PipelineLocations) -> StreamOptions:
    return site.stream_options()

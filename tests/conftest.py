import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_tables import write_edge_case_tables
from tests.support import get_physical_plan, collect_rows
from tickframe.plans import anomalies
from tickframe.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task so tests can verify recovery from task failures.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def processed(spark, data_dir):
    """Return the rows of the processed table, the baseline for every summary and report."""
    return collect_rows(anomalies.detect_anomalies(spark, data_dir))


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run the queries of a module's selected tests concurrently, as each leaves most cores idle."""
    queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            query: pool.submit(
                lambda query: collect_rows(query(spark, data_dir)), query
            )
            for query in dict.fromkeys(queries)
        }


@pytest.fixture
def result(running_queries, query):
    """Return the result rows for the test's ``query`` parameter."""
    return running_queries[query].result()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def wide_shuffle(monkeypatch, odd_dir):
    """Make the edge-case bars need more shuffle tasks than the default; return the task count."""
    num_tasks = 11
    file_size = os.path.getsize(f"{odd_dir}/daily_bars.parquet")
    monkeypatch.setattr(
        "tickframe.session.SOURCE_BYTES_PER_TASK", -(-file_size // num_tasks)
    )
    return num_tasks


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during one test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans

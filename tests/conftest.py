"""Shared pytest fixtures for Spark sessions and input tables."""

import os

import pytest

from formtally import build_session
from tests.awkward import generate_edge_case_rows
from tests.tables import write_tables

# Use a large UTC offset to expose unintended time zone dependencies.
TIME_ZONE = "Pacific/Auckland"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that forces large-table plans by disabling auto-broadcast and coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture
def run_and_list_plans(cluster_like):
    """Return a helper that builds and runs a DataFrame and lists each query's final physical plan."""
    status_store = cluster_like._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        cluster_like.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def run(build_df):
        cluster_like.range(1).collect()
        baseline_id = get_last_execution_id()
        build_df(cluster_like).write.format("noop").mode("append").save()
        executions = map(
            status_store.execution, range(baseline_id + 1, get_last_execution_id() + 1)
        )
        return [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]

    return run


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from ledeline.plans.catalog import QUERIES
from ledeline.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.tables import write_tables

_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ledeline.statePartitions": "2",
    "spark.ui.showConsoleProgress": "false",
    # A half-hour offset and a DST transition within the data expose code that assumes UTC.
    "spark.sql.session.timeZone": "America/St_Johns",
}

_SAMPLE_SCALE_FACTORS = {"small": "sf0.001", "sample": "sf0.01"}

_MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("ledeline-tests", "local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


class _LazyDataDirs(dict):
    """Resolves sample data paths lazily, so tests that do not need the data can run without it."""

    def __missing__(self, name: str) -> str:
        return os.path.join(os.environ["TEST_DATA_DIR"], _SAMPLE_SCALE_FACTORS[name])


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: two sample sizes, edge cases and empty tables."""
    return _LazyDataDirs(
        odd=write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="module")
def result_of(request, spark, folders) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a function that returns a catalog query's result on a named dataset.

    A query on small tables leaves most cores idle, so the ``query`` and ``data`` combinations of
    the module's selected tests are submitted to a thread pool up front.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:

        @cache
        def submit_query(query: str, dataset: str) -> Future:
            return pool.submit(
                lambda: QUERIES[query](spark.newSession(), folders[dataset]).toArrow()
            )

        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if test.module is request.module and {"query", "data"} <= params.keys():
                submit_query(params["query"], params["data"])
        yield lambda query, dataset: submit_query(query, dataset).result()
        pool.shutdown(cancel_futures=True)

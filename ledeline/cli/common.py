"""Shared helpers for CLI commands."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from ledeline.operators.words import StopList
from ledeline.plans.common import read_stop_list
from ledeline.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

PRINTED_ROWS = 50

# A periodic command aborts after this many consecutive failures.
MAX_FAILURES = 5


def stop_words(spark: SparkSession, data_dir: str | None, name: str) -> StopList:
    """Load the named list from the ``stop_words`` table, defaulting to the built-in English one."""
    return read_stop_list(spark, data_dir, name) if data_dir else StopList.english(name)


def run_periodically(
    spark: SparkSession, interval: timedelta | None, step: Callable[[], object]
) -> None:
    """Run ``step`` repeatedly with ``interval`` between runs, or once if ``interval`` is None.

    Periodic runs are retried until ``MAX_FAILURES`` consecutive attempts have failed.
    """
    consecutive_failures = 0
    while True:
        try:
            with scratch_scope(spark):
                step()
            consecutive_failures = 0
        except Exception:
            consecutive_failures += 1
            if interval is None or consecutive_failures == MAX_FAILURES:
                raise
            logger.exception("failed; trying again in %s", interval)
        if interval is None:
            return
        time.sleep(interval.total_seconds())

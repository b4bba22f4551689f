"""Call an external service once per row from Spark tasks."""

import socket
import ssl
import urllib.error
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from ledeline.sources.scratch import materialize

# Maps the cause of a failed call to a failure label. The first matching type is used.
_FAILURE_TYPES = {
    TimeoutError: "timeout",
    socket.gaierror: "dns",
    ssl.SSLError: "tls",
    ConnectionError: "reset",
    ValueError: "bad_request",
    object: "unreachable",
}


def call_per_row(
    df: DataFrame,
    input_col: str,
    request_fn: Callable[[str], str | bytes],
    reply_type: str,
    parallel_calls: int,
) -> DataFrame:
    """Call ``request_fn`` on each row's ``input_col`` and add the ``reply`` or ``failure`` type.

    Request failures are recorded rather than raised. Results are materialized immediately so
    that downstream actions cannot repeat the calls.
    """

    def try_call(value: str) -> tuple[str | bytes | None, str | None]:
        try:
            return request_fn(value), None
        except urllib.error.HTTPError as error:
            return None, f"http_{error.code}"
        except (OSError, HTTPException, ValueError) as error:
            cause = error.reason if isinstance(error, urllib.error.URLError) else error
            return None, next(
                label
                for error_type, label in _FAILURE_TYPES.items()
                if isinstance(cause, error_type)
            )

    @pandas_udf(f"reply {reply_type}, failure string")
    def request_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(try_call, batch), columns=["reply", "failure"])

    outcome = request_udf.asNondeterministic()(input_col)
    results_df = df.repartition(parallel_calls).withColumn("outcome", outcome)
    return materialize(results_df.select(*df.columns, "outcome.*"))

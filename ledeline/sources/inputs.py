"""Input tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledeline.functions.json_lines import HEADLINE_SCHEMA
from ledeline.sources.files import UNLIMITED_FILE_AGE_OPTIONS, SharedPath

SCHEMAS = {
    "feeds": "source string, url string",
    "stop_words": "word string, in_short boolean",
    "feed_polls": (
        "poll_id bigint, round_id bigint, source string, fetched_at timestamp, "
        "failure string, payload string"
    ),
    "feed_entries": (
        "fetch_id bigint, entry_no int, source string, fetched_at timestamp, "
        "title string, link string, published string, updated string"
    ),
    "landing_files": (
        "file_id bigint, folder string, file_name string, written_at timestamp, file_text string"
    ),
    "headlines": f"batch_id bigint, landed_at timestamp, {HEADLINE_SCHEMA}",
    "summary_calls": (
        "call_id bigint, called_at timestamp, keywords array<struct<word: string, count: bigint>>, "
        "reply_shape string, failure string, reply string"
    ),
    "documents": "doc_id bigint, text string",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether an input table exists."""
    return SharedPath(spark, input_path(data_dir, table_name)).exists()


def append_input(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Append rows to a directory-backed input table, rebalancing to avoid small files."""
    df.hint("rebalance").write.mode("append").parquet(input_path(data_dir, table_name))


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read an input table as a stream: existing rows first, then new files as they arrive."""
    schema = read_input(spark, data_dir, table_name).select(*columns).schema
    path = input_path(data_dir, table_name)
    if SharedPath(spark, path).is_file():
        # A file stream requires a directory or glob, so match a single file with a glob pattern.
        path = input_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(path)
    )

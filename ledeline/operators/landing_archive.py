"""Parse and audit the landing archive, a table with one row per landed file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode_outer,
    posexplode_outer,
    split,
    struct,
    when,
)

from ledeline.functions.json_lines import (
    LINE_SCHEMA,
    parse_single_object,
    typed_headline_columns,
)
from ledeline.functions.text import is_blank, strip
from ledeline.primitives.partitioning import spread
from ledeline.sources.scratch import materialize

RECORD = "record"
BAD_LINE = "bad_line"
BLANK = "blank"
UNREADABLE = "unreadable"

_PATH_COLUMNS = ["folder", "file_name"]


def is_hidden() -> Column:
    """Check whether ``file_name`` is a hidden file, which Spark's file sources ignore."""
    return col("file_name").startswith(".") | col("file_name").startswith("_")


def is_stream_file() -> Column:
    """Check whether the landing stream reads a file with this ``file_name``."""
    return col("file_name").endswith(".json") & ~is_hidden()


def is_batch_file() -> Column:
    """Check whether ``file_name`` is a completed poller batch (``batch_*.json``)."""
    return col("file_name").startswith("batch_") & col("file_name").endswith(".json")


def parse_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into rows of ``line_no``, ``line``, ``kind`` and the headline fields.

    ``kind`` is ``record`` for a single complete JSON object, otherwise ``blank`` or ``bad_line``.
    Every file produces at least one row; a file with null text has the kind ``unreadable``.
    """
    file_cols = [name for name in files.columns if name != "file_text"]
    kind = (
        when(col("record").isNotNull(), RECORD)
        .when(col("line").isNull(), UNREADABLE)
        .when(is_blank("line"), BLANK)
        .otherwise(BAD_LINE)
    )
    return (
        files.select(
            *file_cols, posexplode_outer(split("file_text", "\n")).alias("pos", "line")
        )
        .withColumn(
            "record", explode_outer(parse_single_object(strip("line"), LINE_SCHEMA))
        )
        .select(
            *file_cols,
            (col("pos") + 1).alias("line_no"),
            "line",
            kind.alias("kind"),
            "record.*"
        )
        .select(*file_cols, "line_no", "line", "kind", *typed_headline_columns())
    )


def _get_first_and_last_file_ids(files: DataFrame) -> DataFrame:
    """Return the IDs of the first and last file written to each path."""
    version = struct("written_at", "file_id")
    file_ids = files.groupBy(*_PATH_COLUMNS).agg(
        F.min(version)["file_id"].alias("first_id"),
        F.max(version)["file_id"].alias("last_id"),
    )
    return materialize(file_ids)


def landing_audit(files: DataFrame) -> DataFrame:
    """Classify each file's state and count its valid records and malformed lines.

    The state is ``hidden``, ``temporary``, ``foreign``, ``overwritten`` or ``current``.
    """
    kind = col("kind")
    file_stats = (
        parse_file_lines(spread(files))
        .groupBy("file_id", *_PATH_COLUMNS)
        .agg(
            bool_and(kind != UNREADABLE).alias("readable"),
            count_if(kind == RECORD).alias("records"),
            count_if(kind == BAD_LINE).alias("bad_lines"),
            count_if((kind == RECORD) & col("ts").isNull()).alias("untimed"),
        )
    )
    state = (
        when(is_hidden(), "hidden")
        .when(col("file_name").endswith(".tmp"), "temporary")
        .when(~is_batch_file(), "foreign")
        .when(col("file_id") != col("last_id"), "overwritten")
        .otherwise("current")
    )
    return file_stats.join(_get_first_and_last_file_ids(files), _PATH_COLUMNS).select(
        "file_id", state.alias("state"), "readable", "records", "bad_lines", "untimed"
    )


def stream_dashboard_gap(files: DataFrame) -> DataFrame:
    """Compare per-source row counts between an unfiltered file stream and the dashboard.

    The stream reads each non-hidden path once, including temporary files, and counts malformed
    lines under the null source. The dashboard reads the latest version of each batch file and
    counts only records with a source.
    """
    in_stream = (col("file_id") == col("first_id")) & ~is_hidden()
    in_dashboard = (
        (col("file_id") == col("last_id")) & is_batch_file() & col("source").isNotNull()
    )
    return (
        parse_file_lines(spread(files.filter(~is_hidden())))
        .filter(col("kind").isin(RECORD, BAD_LINE))
        .groupBy("file_id", *_PATH_COLUMNS, "source")
        .count()
        .join(_get_first_and_last_file_ids(files), _PATH_COLUMNS)
        .filter(in_stream | in_dashboard)
        .groupBy("source")
        .agg(
            F.sum(when(in_stream, col("count")).otherwise(0)).alias("stream_count"),
            F.sum(when(in_dashboard, col("count")).otherwise(0)).alias(
                "dashboard_count"
            ),
        )
        .withColumn("gap", col("stream_count") - col("dashboard_count"))
    )

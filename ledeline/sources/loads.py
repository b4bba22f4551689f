"""Split stored rows into loads by time range or day, and find unprocessed rows."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date, unix_micros

from ledeline.functions.times import DAY
from ledeline.sources.files import SharedPath
from ledeline.sources.scratch import materialize, scratch_path
from ledeline.sources.table import LoadId, write_partitioned

# A row group cannot be split across tasks, so limit its row count and size for staged loads.
_SMALL_ROW_GROUPS = {"maxRecordsPerFile": 250_000, "parquet.block.size": 8 << 20}


def _compute_time_boundaries(
    df: DataFrame, time_col: str, num_ranges: int
) -> list[Column]:
    """Return ``num_ranges + 1`` timestamps that split a time column into equal half-open ranges."""
    min_micros, max_micros = df.agg(
        F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
    ).head()
    start, span = (
        (0, 0) if min_micros is None else (min_micros, max_micros - min_micros + 1)
    )
    return [
        timestamp_micros(lit(start + span * i // num_ranges))
        for i in range(num_ranges + 1)
    ]


def split_by_time(df: DataFrame, time_col: str, num_ranges: int) -> list[DataFrame]:
    """Split rows into equal ranges of a non-null time column, using predicate pushdown."""
    boundaries = _compute_time_boundaries(df, time_col, num_ranges)
    return [
        df.filter((col(time_col) >= start) & (col(time_col) < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def time_range_index(df: DataFrame, time_col: str, num_ranges: int) -> Column:
    """Return the 1-based index of the ``split_by_time`` range that contains each row."""
    return sum(
        (col(time_col) >= boundary).cast("int")
        for boundary in _compute_time_boundaries(df, time_col, num_ranges)
    )


def filter_by_day(df: DataFrame, time_col: str, day: date) -> DataFrame:
    """Filter rows to one UTC date of ``time_col``, using predicate pushdown."""
    start = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return df.filter((col(time_col) >= start) & (col(time_col) < start + DAY))


def filter_by_completed_day(df: DataFrame, time_col: str, day: date) -> DataFrame:
    """Apply ``filter_by_day`` but reject incomplete days, for jobs that process each day once."""
    if day >= datetime.now(UTC).date():
        raise ValueError(f"{day} is not over yet")
    return filter_by_day(df, time_col, day)


def find_unprocessed_rows(
    df: DataFrame, processed_df: DataFrame, key: str, time_col: str
) -> DataFrame | None:
    """Return rows whose unique ``key`` is not in ``processed_df``, or None if there are none.

    The earliest unprocessed timestamp is computed from ``key`` and ``time_col`` alone and pushed
    down to both scans, so the wide columns of older rows are neither read nor shuffled. Processed
    rows older than the earliest row of ``df`` are skipped as well.
    """
    processed_df = processed_df.filter(
        col(time_col) >= df.agg(F.min(time_col)).scalar()
    )
    min_new_micros = (
        df.join(processed_df, key, "left_anti")
        .agg(unix_micros(F.min(time_col)))
        .head()[0]
    )
    if min_new_micros is None:
        return None
    is_recent = col(time_col) >= timestamp_micros(lit(min_new_micros))
    out_of_order_keys = processed_df.filter(is_recent).select(key)
    if out_of_order_keys.isEmpty():
        return df.filter(is_recent)
    return df.filter(is_recent).join(materialize(out_of_order_keys), key, "left_anti")


def stage_loads(df: DataFrame, load_number: Column) -> list[tuple[int, SharedPath]]:
    """Write rows to one scratch folder per ``load_number``, in one pass without a shuffle."""
    staging_folder = SharedPath(df.sparkSession, scratch_path(df.sparkSession, "loads"))
    write_partitioned(
        df.withColumn("load", load_number),
        str(staging_folder),
        ["load"],
        **_SMALL_ROW_GROUPS,
    )
    load_numbers = [
        int(name.removeprefix("load="))
        for name in staging_folder.names()
        if "load=" in name
    ]
    return [
        (number, staging_folder / f"load={number}") for number in sorted(load_numbers)
    ]


def split_into_daily_loads(
    df: DataFrame, date_col: str, size_col: str
) -> list[tuple[DataFrame, LoadId]]:
    """Return one load per value of ``date_col``, in date order and named after its date.

    The load number is the sum of ``size_col``, which distinguishes a replay from a day that has
    received more data.
    """
    reader = df.sparkSession.read.schema(df.schema)
    loads = []
    for epoch_day, folder in stage_loads(df, unix_date(date_col)):
        day_df = reader.parquet(str(folder))
        load_name = str(date(1970, 1, 1) + epoch_day * DAY)
        loads.append((day_df, LoadId(load_name, day_df.agg(F.sum(size_col)).head()[0])))
    return loads

"""Helpers for building and reading input tables in tests."""

import json
import re
from collections import namedtuple
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledeline.sources.inputs import SCHEMAS
from tests.compare import collect_rows

START_TIME = datetime(2025, 3, 5, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return ``START_TIME`` plus an offset given as ``timedelta`` keyword arguments."""
    return START_TIME + timedelta(**offset)


def headline(
    title: str | None = "title",
    source: str | None = "alpha",
    url: str | None = "https://alpha.example/1",
    ts: datetime | None = START_TIME,
    landed_at: datetime = START_TIME,
) -> tuple:
    """Build a ``headlines`` row. Rows with the same ``landed_at`` share a batch ID."""
    return int(landed_at.timestamp()), landed_at, source, title, url, ts


def make_json_line(title: str, source: str = "alpha", ts: datetime = START_TIME) -> str:
    """Build a JSON record in the format the poller writes to landing files."""
    record = {"source": source, "title": title, "url": "", "ts": ts.isoformat()}
    return json.dumps(record, ensure_ascii=False)


def make_rss_feed(*titles: str) -> str:
    """Build an RSS document with one undated item per title."""
    items = "".join(f"<item><title>{title}</title></item>" for title in titles)
    return f"<rss><channel>{items}</channel></rss>"


def make_poll_row(poll_id: int, *titles: str) -> tuple:
    """Build a ``feed_polls`` row whose fetch time increases with ``poll_id``."""
    return (
        poll_id,
        poll_id,
        "alpha",
        timestamp_at(minutes=poll_id),
        None,
        make_rss_feed(*titles),
    )


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "headlines"
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, ()), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_records(table: DataFrame | pa.Table) -> list:
    """Return the rows as named tuples."""
    record_type = namedtuple("Record", table.schema.names)
    return [record_type(*row) for row in collect_rows(table)]


def read_table(data_dir: str, name: str) -> list:
    return to_records(pq.read_table(f"{data_dir}/{name}.parquet"))


def stop_words(data_dir: str, short: bool = False) -> set[str]:
    return {
        row.word
        for row in read_table(data_dir, "stop_words")
        if row.in_short or not short
    }


def tokenize_title(title: str | None, stop: set[str]) -> list[str]:
    return [
        word
        for word in re.findall("[a-z]{3,}", (title or "").lower())
        if word not in stop
    ]

"""Distributed lookup of every hash in a corpus against the rest of the corpus.

One row per hash would shuffle many times the size of the text in each direction. Instead, texts
are partitioned into blocks, and each block sends its distinct hashes once, as one array per hash
range bucket. A bucket receives every entry for its hashes and replies only when there is something
to report. Replies identify hashes by their rank in the block, so text positions are never shuffled.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from ledeline.llm.arrays import (
    Groups,
    group_by,
    to_list_array,
    concat_ranges,
    find_run_starts,
)
from ledeline.llm.parcels import (
    Columns,
    shuffle_messages,
    pack_messages,
    unpack_messages,
)
from ledeline.llm.rows import text_size

BLOCK_BYTES = 4 << 20

# A bucket over capacity keeps at most this many entries per hash and replies to the rest early.
HOT_HASH_THRESHOLD = 4096

# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 64

# Messages are routed through relays once each would cover less text than this (about 16 hashes).
_TEXT_BYTES_PER_MESSAGE = 100


class BlockProcessor(Protocol):
    """Processor for one block. ``hashes`` and ``facts`` must not depend on row order."""

    hashes: np.ndarray
    """The block's distinct 64-bit hashes, in ascending order."""

    facts: Columns
    """Metadata columns sent with each hash."""

    def conclude(self, replies: Columns) -> pa.Table:
        """Return the block's result. Each reply holds its hash's ``slot`` and the answer columns."""


class HashQuery(NamedTuple):
    """A query that each bucket evaluates over the entries sharing a hash.

    ``facts`` and ``answers`` map column names to SQL types. ``decide`` takes the facts, grouped by
    hash, and returns a mask of the entries to reply to, plus answers for all entries. Once a hash
    has ``HOT_HASH_THRESHOLD`` or more entries, its replies must stay valid as more entries arrive.

    Within a bucket, hashes are compared on 32 bits, so about one in 5,000 collides. Where
    collisions matter, a fact named ``check`` adds 64 bits.
    """

    decide: Callable[[Columns, Groups], tuple[np.ndarray, Columns]]
    facts: Mapping[str, str] = {}
    answers: Mapping[str, str] = {}


SHARED_HASH_QUERY = HashQuery(lambda _, groups: (groups.to_rows(groups.sizes > 1), {}))


def compare_blocks(
    df: DataFrame,
    key: Sequence[str],
    make_processor: Callable[[pa.Table], BlockProcessor],
    query: HashQuery,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Partition ``df`` into blocks by document ``key``, run ``query`` and return their results.

    The number of blocks and buckets is chosen so that each covers about ``block_bytes`` of the
    ``text`` column. Assignment depends only on the keys, so a retried task sends the same hashes.
    """
    total_bytes = df.agg(F.sum(text_size() + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    capacity = block_bytes // 2
    max_fan_out = block_bytes // _TEXT_BYTES_PER_MESSAGE

    def emit_requests(
        block_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_messages(
            block_id, make_processor(pa.Table.from_batches(batches)), n_blocks
        )

    def emit_replies(
        _: int, messages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return process_bucket(messages, query, capacity)

    def finalise_block(table: pa.Table, replies: pa.Table) -> pa.Table:
        return make_processor(table).conclude(unpack_messages(replies, without="block"))

    assigned = df.withColumn("block", pmod(xxhash64(*key), lit(n_blocks)))
    blocks = assigned.repartition("block").groupBy("block")
    payload_fields = _array_fields({"tag": "int", **query.facts})
    request_schema = f"bucket bigint, block bigint, first_slot int, {payload_fields}"
    reply_schema = f"block bigint, {_array_fields({'slot': 'int', **query.answers})}"
    buckets = shuffle_messages(
        blocks, emit_requests, request_schema, n_blocks, max_fan_out
    )
    replies = shuffle_messages(
        buckets, emit_replies, reply_schema, n_blocks, max_fan_out
    )
    return blocks.cogroup(replies).applyInArrow(finalise_block, schema)


def process_bucket(
    messages: Iterator[pa.RecordBatch], query: HashQuery, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Reply to a bucket's messages, flushing excess hot-hash entries every ``capacity`` entries."""
    buffered, n_received = [], 0
    for batch in messages:
        buffered.append(unpack_messages(batch, without="bucket"))
        n_received += len(buffered[-1]["slot"])
        if n_received > capacity:
            entries, groups, reply_mask, answers = _evaluate_query(buffered, query)
            reply_mask[
                groups.order[concat_ranges(0, groups.sizes) < HOT_HASH_THRESHOLD]
            ] = False
            yield _build_replies(entries, reply_mask, answers)
            buffered = [{name: values[~reply_mask] for name, values in entries.items()}]
            n_received = 0
    entries, _, reply_mask, answers = _evaluate_query(buffered, query)
    yield _build_replies(entries, reply_mask, answers)


def _array_fields(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{name} array<{element_type}>" for name, element_type in types.items()
    )


def _build_messages(
    block_id: int, processor: BlockProcessor, n_buckets: int
) -> pa.RecordBatch:
    buckets = (((processor.hashes >> 32) * n_buckets) >> 32).view(np.int64)
    starts = find_run_starts(buckets).astype(np.int32)
    offsets = np.append(starts, len(buckets))
    payload = {"tag": processor.hashes.astype(np.int32), **processor.facts}
    header = {
        "bucket": buckets[starts],
        "block": np.full(len(starts), block_id),
        "first_slot": starts,
    }
    return pa.record_batch(
        header
        | {name: to_list_array(offsets, values) for name, values in payload.items()}
    )


def _evaluate_query(
    buffered: list[Columns], query: HashQuery
) -> tuple[Columns, Groups, np.ndarray, Columns]:
    entries = {
        name: np.concatenate([chunk[name] for chunk in buffered])
        for name in buffered[0]
    }
    check_keys = [entries["check"].view(np.uint64)] if "check" in entries else []
    groups = group_by(entries["tag"].view(np.uint32), *check_keys)
    return entries, groups, *query.decide(entries, groups)


def _build_replies(
    entries: Columns, reply_mask: np.ndarray, answers: Columns
) -> pa.RecordBatch:
    replies = {"block": entries["block"], "slot": entries["slot"], **answers}
    return pack_messages(
        {name: values[reply_mask] for name, values in replies.items()}, "block"
    )

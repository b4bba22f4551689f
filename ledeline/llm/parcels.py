"""Batching many small entries into few rows for a shuffle.

A message is a row holding all entries that one group sends to another. Its first column is the
destination. An array column holds one value per entry, a scalar column holds a value shared by all
entries, and a column named ``first_x`` encodes consecutive values of ``x`` by their start value.

If each group writes to millions of others, a message would hold a single entry. Entries are then
repacked once at an intermediate relay, limiting the fan-out to the square root of the group count.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import GroupedData
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledeline.llm.arrays import group_by, to_list_array, concat_ranges

Columns = dict[str, np.ndarray]
MessageWriter = Callable[[int, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_SEQUENCE_START_PREFIX = "first_"


def shuffle_messages(
    senders: GroupedData,
    writer: MessageWriter,
    schema: str,
    n_groups: int,
    max_fan_out: int,
) -> GroupedData:
    """Call ``writer`` with each sender's id and rows, and group its messages by destination.

    Sender and destination ids are below ``n_groups``. Relays are used if ``n_groups`` exceeds
    ``max_fan_out``. Either way, ``unpack_messages`` returns the same entries at the destination.
    """
    message_schema = StructType.fromDDL(schema)
    dest_field = message_schema[0]
    width = math.isqrt(n_groups) if n_groups > max_fan_out else 1

    def send(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sender = key[0].as_py()
        for messages in writer(sender, batches):
            yield repack_for_relays(messages, sender, width) if width > 1 else messages

    def forward(messages: pa.Table) -> pa.Table:
        return pa.table(
            pack_messages(unpack_messages(messages, without="relay"), dest_field.name)
        )

    if width == 1:
        return senders.applyInArrow(send, message_schema).groupBy(dest_field.name)
    array_fields = [_as_array(field) for field in message_schema]
    relayed = senders.applyInArrow(
        send, StructType([StructField("relay", LongType()), *array_fields])
    )
    forwarded = relayed.groupBy("relay").applyInArrow(
        forward, StructType([dest_field, *array_fields[1:]])
    )
    return forwarded.groupBy(dest_field.name)


def repack_for_relays(
    messages: pa.RecordBatch, sender: int, width: int
) -> pa.RecordBatch:
    """Repack messages by relay; each serves ``width`` destinations and one in ``width`` senders."""
    entries = unpack_messages(messages)
    dest_ids = entries[messages.column_names[0]]
    return pack_messages(
        entries | {"relay": dest_ids - dest_ids % width + sender % width}, "relay"
    )


def pack_messages(entries: Columns, dest_column: str) -> pa.RecordBatch:
    """Pack entries into one message per distinct value of ``dest_column``."""
    groups = group_by(entries[dest_column])
    offsets = np.append(groups.heads, len(groups.order))
    payload_columns = (name for name in entries if name != dest_column)
    return pa.record_batch(
        {dest_column: entries[dest_column][groups.firsts()]}
        | {
            name: to_list_array(offsets, entries[name][groups.order])
            for name in payload_columns
        }
    )


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, without: str | None = None
) -> Columns:
    """Flatten messages to entries, skipping column ``without``. The last column must be an array."""
    sizes = pc.list_value_length(messages.columns[-1]).to_numpy()
    entries = {}
    for name, column in zip(messages.column_names, messages.columns):
        if name == without:
            continue
        if pa.types.is_nested(column.type):
            values = pc.list_flatten(column).to_numpy()
        else:
            values = np.repeat(column.to_numpy(), sizes)
        if name.startswith(_SEQUENCE_START_PREFIX):
            values += concat_ranges(0, sizes)
        entries[name.removeprefix(_SEQUENCE_START_PREFIX)] = values
    return entries


def _as_array(field: StructField) -> StructField:
    if isinstance(field.dataType, ArrayType):
        return field
    return StructField(
        field.name.removeprefix(_SEQUENCE_START_PREFIX), ArrayType(field.dataType)
    )

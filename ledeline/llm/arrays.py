"""Sorting, grouping and hashing of NumPy arrays inside a task."""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts of these sizes, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges with these starts and sizes, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_slices(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Cut a sequence into slices that, without their last element, stay below ``capacity``."""
    heads = find_run_starts(sizes_to_offsets(sizes)[:-1] // capacity).tolist()
    return (slice(start, end) for start, end in pairwise([*heads, len(sizes)]))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    is_head = np.zeros(len(columns[0]), bool)
    is_head[:1] = True
    for column in columns:
        is_head[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_head)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of integers that are not negative.

    NumPy sorts values several times faster than indices, so each index rides in the low bits of
    its key. The few keys that differ only in those bits are put right afterwards.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_bits = len(keys).bit_length()
    packed = (
        keys << (64 - int(keys.max(initial=1)).bit_length()) >> index_bits << index_bits
    )
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        return order[np.argsort(ordered, kind="stable")]
    return order


class Groups(NamedTuple):
    """Rows grouped by key. ``order`` lists them group by group, starting at ``heads``."""

    order: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray

    def firsts(self) -> np.ndarray:
        """The first row of each group."""
        return self.order[self.heads]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Combine the rows' values into one for each group."""
        return operation.reduceat(values[self.order], self.heads)

    def to_rows(self, values: np.ndarray) -> np.ndarray:
        """Give each row the value of its group."""
        spread = np.empty(len(self.order), values.dtype)
        spread[self.order] = np.repeat(values, self.sizes)
        return spread


def group_by(*keys: np.ndarray) -> Groups:
    """Group rows by integer keys that are not negative. The groups ascend by key."""
    order = stable_argsort(keys[-1])
    for key in reversed(keys[:-1]):
        order = order[stable_argsort(key[order])]
    heads = find_run_starts(*(key[order] for key in keys))
    return Groups(order, heads, np.diff(heads, append=len(order)))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow array of the values between each two ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """An Arrow array of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""Test that message packing and relay routing preserve entries and their destinations."""

from collections import Counter

import numpy as np
import pyarrow as pa

from ledeline.llm.parcels import pack_messages, repack_for_relays, unpack_messages


def test_unpack_repeats_scalar_columns_and_increments_start_offsets():
    messages = pa.table(
        {"to": [7, 8, 9], "first_slot": [3, 0, 20], "tag": [[1, 2], [], [5]]}
    )
    entries = {
        name: values.tolist() for name, values in unpack_messages(messages).items()
    }
    assert entries == {"to": [7, 7, 9], "slot": [3, 4, 20], "tag": [1, 2, 5]}


def test_relays_limit_fan_out_and_balance_hot_key_load():
    n_groups, fan_out, n_entries = 900, 30, 600
    rng = np.random.default_rng(0)
    relay_loads = Counter()
    for sender in range(n_groups):
        destinations = np.append(rng.integers(n_groups, size=n_entries - 1), 5)
        direct = pack_messages({"to": destinations, "tag": np.arange(n_entries)}, "to")
        relayed = repack_for_relays(direct, sender, fan_out)
        assert relayed.num_rows <= fan_out < direct.num_rows / 10
        entries = unpack_messages(relayed)
        assert (
            entries["to"][np.argsort(entries["tag"])].tolist() == destinations.tolist()
        )
        relay_loads.update(entries["relay"].tolist())
    assert len(relay_loads) == n_groups and max(relay_loads.values()) < 1.25 * n_entries

"""Test row key assignment and filtering by key with semi and anti joins."""

import pytest

from ledeline.llm import rows
from tests.llm.corpora import to_multiset, create_df


def test_copy_index_is_independent_of_row_order_and_partitioning(spark):
    input_rows = [(1, "a"), (2, "b"), (2, "b"), (2, "c"), (None, "d"), (None, None)]
    result, reordered_result = (
        to_multiset(rows.add_copy_index(docs).select("doc_id", "copy", "record.text"))
        for docs in (
            create_df(spark, input_rows),
            create_df(spark, input_rows[::-1]).coalesce(1),
        )
    )
    assert result == reordered_result
    assert to_multiset((doc_id, text) for doc_id, _, text in result) == to_multiset(
        input_rows
    )
    assert {row[:2] for row in result} == {
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
        (None, 0),
        (None, 1),
    }


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_threshold(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(rows, "BROADCAST_KEYS", limit)
    docs = create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    keys = create_df(spark, [(1, ""), (1, ""), (None, "")]).select("doc_id")
    matched = rows.semi_join_keys(docs, keys)
    matched.explain()
    assert join in capsys.readouterr().out
    assert to_multiset(matched) == to_multiset([(1, "a"), (1, "b"), (None, "d")])
    assert to_multiset(rows.anti_join_keys(docs, keys)) == to_multiset([(2, "c")])

"""Test the built-in queries on full corpora against reference SQL, libraries and labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledeline.llm import byte_bpe, queries
from ledeline.llm.inputs import BYTE_BPE_FILE, WORD_BPE_FILE, tokenizer_file
from tests.llm.corpora import passes_luhn

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.quality_verdicts: queries.QUALITY_MEASURES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_HITS_SQL,
}

parametrize_all_corpora = pytest.mark.parametrize("data", ["sample", "odd", "empty"])
parametrize_sample_corpus = pytest.mark.parametrize("data", ["sample"])


def of(*jobs):
    return pytest.mark.parametrize("job", jobs)


def index_by_doc_id(table: pa.Table, *columns: str) -> dict:
    values = zip(*(table[name].to_pylist() for name in columns))
    rows_by_id = dict(zip(table["doc_id"].to_pylist(), values))
    assert len(rows_by_id) == table.num_rows
    return (
        rows_by_id
        if len(columns) > 1
        else {doc_id: value for doc_id, (value,) in rows_by_id.items()}
    )


def read_input_column(
    data_dir: str, table: str = "documents", column: str = "text"
) -> dict:
    return index_by_doc_id(pq.read_table(f"{data_dir}/{table}.parquet"), column)


@of(*SQL_BY_QUERY)
@parametrize_all_corpora
def test_query_matches_reference_sql(report_of, corpus, job, data):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus(data)}/{name}.parquet'")
        expected = conn.sql(SQL_BY_QUERY[job]).to_arrow_table()
    columns = expected.column_names
    actual = report_of(job, data).select(columns)
    assert actual.schema.types == expected.schema.types
    assert index_by_doc_id(actual, *columns) == index_by_doc_id(expected, *columns)


@of(queries.shuffled_shards)
@parametrize_all_corpora
def test_each_document_gets_a_unique_shard_slot(report_of, corpus, job, data):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_input_column(corpus(data)).items()
    }
    report = report_of(job, data)
    assert index_by_doc_id(report, "size", "text_crc32", "law", "grown_shard") == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    positions = sorted(index_by_doc_id(report, "shard", "slot").values())
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert all(abs(shard_sizes[shard] - len(texts) / 16) < 1 for shard in range(16))


@of(queries.token_round_trip)
@parametrize_all_corpora
def test_token_digests_match_tiktoken(report_of, corpus, job, data):
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_FILE))
    pattern = byte_bpe.WORD_PATTERN
    tokenizer = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode_ordinary(text)
        return len(ids), *(
            sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text)
        )

    assert index_by_doc_id(
        report_of(job, data), "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        doc_id: compute_digests(text or "")
        for doc_id, text in read_input_column(corpus(data)).items()
    }


@of(queries.token_counts)
@parametrize_all_corpora
def test_token_counts_match_huggingface(report_of, corpus, job, data):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_BPE_FILE)))

    def compute_counts(text: str) -> tuple:
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        return len(text.encode()), n_tokens, n_tokens > 2048

    assert index_by_doc_id(
        report_of(job, data), "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: compute_counts(text or "")
        for doc_id, text in read_input_column(corpus(data)).items()
    }


@of(queries.pseudonymised_texts)
@parametrize_all_corpora
def test_pseudonymisation_replaces_only_pii(report_of, corpus, job, data):
    pii_pattern = re.compile(
        r"\S+@\S+\.[a-z]+|\+1 \(\d+\) \d+-\d{4}\b|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    texts = read_input_column(corpus(data))
    pseudonymised = index_by_doc_id(report_of(job, data), "text", "n_pseudonyms")
    assert pseudonymised.keys() == texts.keys()
    for doc_id, (text, count) in pseudonymised.items():
        before, after = texts[doc_id] or "", text or ""
        assert pii_pattern.split(after) == pii_pattern.split(before)
        matches = pii_pattern.findall(before)
        false_positives = [
            value for value in matches if value.isdigit() and not passes_luhn(value)
        ]
        assert [value for value in matches if value in after] == false_positives
        assert count == len(matches) - len(false_positives)


@of(queries.declared_licences)
@parametrize_all_corpora
def test_detects_licence_notices(report_of, corpus, job, data):
    notices = {
        "All rights reserved": "All-Rights-Reserved",
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "MIT License": "MIT",
    }
    assert index_by_doc_id(report_of(job, data), "licences") == {
        doc_id: ",".join(
            name for notice, name in notices.items() if notice in (text or "")
        )
        for doc_id, text in read_input_column(corpus(data)).items()
    }


@of(queries.quality_verdicts)
@parametrize_sample_corpus
def test_quality_predictions_match_labels(report_of, corpus, job, data):
    predictions = index_by_doc_id(report_of(job, data), "base_failed", "kept")
    confusion_matrix = Counter(
        (label, predictions[doc_id][1])
        for doc_id, label in read_input_column(
            corpus(data), "labels", "quality"
        ).items()
        if not predictions[doc_id][0]
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 19 * confusion_matrix[0, True]


@of(queries.toxicity_scores)
@parametrize_all_corpora
def test_predicts_toxicity_on_held_out_documents(report_of, corpus, job, data):
    scores = index_by_doc_id(report_of(job, data), "held_out", "score", "predicted")
    assert scores.keys() == read_input_column(corpus(data)).keys()
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    if data == "sample":
        labels = read_input_column(corpus(data), "labels", "toxic")
        confusion_matrix = Counter(
            (labels[i], scores[i][2]) for i in labels if scores[i][0]
        )
        assert (
            confusion_matrix[1, 1]
            >= 3 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
            and confusion_matrix[1, 1] > 0
        )

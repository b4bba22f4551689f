"""Fixtures for corpus directories and end-to-end job results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    generate_words,
)

_MAX_CONCURRENT_JOBS = 5

_SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def _write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_edge_case_tables() -> dict[str, list[tuple]]:
    documents = numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *(apply_random_edits(generate_words(1, 90), n, n) for n in range(8)),
        ]
    )
    label_values = (1, 0, None)
    labels = [
        (doc_id, label_values[i % 3], label_values[i // 3 % 3])
        for i, (doc_id, _) in enumerate(documents)
    ]
    leaked_text = " ".join(generate_words(1, 15))
    benchmark = [
        (9, leaked_text),
        (10, leaked_text),
        (10, leaked_text),
        (None, "WORD"),
        (3, None),
        (4, "la la"),
    ]
    return {"documents": documents, "labels": labels, "benchmark": benchmark}


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> Callable[[str], str]:
    """Return a directory lookup for the ``sample``, ``odd`` (edge-case) and ``empty`` corpora."""
    corpus_dirs = {
        "odd": _write_tables(
            tmp_path_factory.mktemp("odd_corpus"), **_make_edge_case_tables()
        ),
        "empty": _write_tables(tmp_path_factory.mktemp("empty_corpus")),
    }
    return lambda name: corpus_dirs.get(name) or os.path.join(
        os.environ["TEST_DATA_DIR"], "sf0.01"
    )


@pytest.fixture(scope="module")
def report_of(request, spark, corpus) -> Iterator[Callable[[Callable, str], pa.Table]]:
    """Yield a job result lookup. Parametrized ``job`` and ``data`` pairs are submitted up front."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:

        @cache
        def submit_job(job: Callable, dataset: str) -> Future:
            return pool.submit(
                lambda: job(spark.newSession(), corpus(dataset)).toArrow()
            )

        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if test.module is request.module and {"job", "data"} <= params.keys():
                submit_job(params["job"], params["data"])
        yield lambda job, dataset: submit_job(job, dataset).result()
        pool.shutdown(cancel_futures=True)

"""Test the corpus pipeline stage by stage and end to end, from filtering to tokenization."""

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from ledeline.llm import byte_bpe
from ledeline.llm.inputs import BYTE_BPE_FILE, tokenizer_file
from ledeline.llm.rows import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_words,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {
        doc_id: " ".join(generate_words(doc_id, 400, vocabulary=300))
        for doc_id in range(120)
    }
    # The PII and low-quality texts are synthetic test data.
    clean_texts[5] += " born 5 May 1980, card 4111 1111 1111 1111"
    low_quality_rows = [
        (200, " | ".join(generate_words(200, 300, 300))),
        *enumerate(EDGE_CASE_TEXTS, 201),
        (None, None),
    ]
    duplicates = [
        (3, clean_texts[3]),
        (300, clean_texts[1]),
        (301, clean_texts[2].upper() + " too"),
        (None, clean_texts[4]),
    ]
    null_id_row = (None, " ".join(generate_words(500, 50, vocabulary=300)))
    labels = spark.range(0, 120, 2).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_text = " ".join(clean_texts[7].split()[30:40])
    create_df(spark, [(1, benchmark_text)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    rows = [*clean_texts.items(), null_id_row]
    docs = with_conflicting_columns(
        create_df(spark, rows + low_quality_rows + duplicates)
    )
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = outputs[name] = store(stage(spark, docs, str(tmp_path)))

    texts = {
        name: to_multiset(outputs[name]["doc_id", "text"])
        for name in list(outputs)[:-1]
    }
    assert texts["quality"] == to_multiset(rows + duplicates)
    assert texts["near_duplicates"] == to_multiset(rows)
    assert texts["decontamination"] == to_multiset(row for row in rows if row[0] != 7)
    assert [doc_id for doc_id, _ in texts["decontamination"] - texts["pseudonyms"]] == [
        5
    ]
    assert (
        outputs["pseudonyms"]
        .filter("n_chars != length(text) OR text LIKE '%4111 1111%'")
        .isEmpty()
    )
    decoded = byte_bpe.decode(
        col("ids"), byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_FILE))
    )
    assert (
        to_multiset(docs.select("doc_id", decoded.cast("string")))
        == texts["pseudonyms"]
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run])
@pytest.mark.parametrize("data, fewest, most", [("sample", 600, 800), ("empty", 0, 0)])
def test_full_pipeline_outputs_token_ids(report_of, job, data, fewest, most):
    tokens = report_of(job, data)
    assert tokens.column_names == ["doc_id", "ids", "n_tokens"]
    assert fewest <= len(tokens["doc_id"].unique()) == tokens.num_rows <= most

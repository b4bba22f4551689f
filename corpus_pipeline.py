"""Convert a raw corpus to token ids: filter, deduplicate, decontaminate, pseudonymise and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the previous stage's output and the directory containing the other input tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from ledeline.llm import byte_bpe, inputs
from ledeline.llm.decontamination import drop_contaminated
from ledeline.llm.near_duplicates import drop_near_duplicates
from ledeline.llm.pseudonyms import pseudonymise
from ledeline.llm.quality import drop_low_quality
from ledeline.llm.rows import store
from ledeline.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the trusted documents."""
    return drop_low_quality(docs, inputs.filter_trusted_documents(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word n-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, inputs.read_benchmark(spark, sf_dir), min_words=10)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and adjust ``n_chars``. No rows are dropped."""
    nested_docs = docs.select(struct("*").alias("record"), "text")
    record = col("record").withField("text", col("text"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        length_delta = coalesce(length("text") - length("record.text"), lit(0))
        record = record.withField("n_chars", col("record.n_chars") + length_delta)
    pseudonymised = pseudonymise(nested_docs, inputs.get_pseudonym_key(spark))
    return pseudonymised.select(record.alias("record")).select("record.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    ranks = byte_bpe.read_ranks(inputs.tokenizer_file(inputs.BYTE_BPE_FILE))
    return byte_bpe.encode(docs, ranks).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each intermediate result."""
    docs = inputs.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )

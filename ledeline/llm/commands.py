"""Corpus preparation CLI. Each command reads a Parquet table and writes a new directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ledeline.cli.parsing import CommandLineApp
from ledeline.llm import byte_bpe, pseudonyms, quality, token_counts, toxicity
from ledeline.llm.decontamination import drop_contaminated
from ledeline.llm.inputs import get_pseudonym_key
from ledeline.llm.licences import MIN_DICE, find_licences
from ledeline.llm.near_duplicates import drop_near_duplicates
from ledeline.llm.repeats import remove_repeats
from ledeline.llm.sharding import write_shards
from ledeline.llm.similar_pairs import join_similar


def drop_junk(
    spark: SparkSession,
    *,
    docs: str,
    trusted: str,
    output: str,
    min_log_ratio: float = quality.MIN_LOG_RATIO,
) -> None:
    """Keep documents that pass the base quality rules and resemble trusted text."""
    corpus = spark.read.parquet(docs)
    trusted_docs = spark.read.parquet(trusted)
    quality.drop_low_quality(corpus, trusted_docs, min_log_ratio).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Keep one document from each group of exact and near-duplicates."""
    drop_near_duplicates(spark.read.parquet(docs), words, threshold).write.parquet(
        output
    )


def similar_pairs(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Write similar pairs of distinct texts to pairs/ and the row-to-text mapping to members/."""
    for name, df in (
        join_similar(spark.read.parquet(docs), words, threshold)._asdict().items()
    ):
        df.write.parquet(f"{output}/{name}")


def cut_repeats(
    spark: SparkSession, *, docs: str, output: str, words: int = 20
) -> None:
    """Remove passages that already appear earlier in the corpus."""
    remove_repeats(spark.read.parquet(docs), words).write.parquet(output)


def decontaminate(
    spark: SparkSession, *, docs: str, benchmark: str, output: str, words: int = 10
) -> None:
    """Drop documents that overlap verbatim with a benchmark item."""
    corpus = spark.read.parquet(docs)
    items = spark.read.parquet(benchmark)
    drop_contaminated(corpus, items, words).write.parquet(output)


def pseudonymise(spark: SparkSession, *, docs: str, output: str) -> None:
    """Pseudonymise personal data using the key in spark.ledeline.pseudonyms.secret."""
    pseudonyms.pseudonymise(
        spark.read.parquet(docs), get_pseudonym_key(spark)
    ).write.parquet(output)


def reveal(spark: SparkSession, *, docs: str, output: str) -> None:
    """Restore personal data that was pseudonymised with the same key."""
    pseudonyms.depseudonymise(
        spark.read.parquet(docs), get_pseudonym_key(spark)
    ).write.parquet(output)


def learn_toxicity(spark: SparkSession, *, examples: str, model: str) -> None:
    """Train and save a toxicity model, using span labels if the examples have them."""
    df = spark.read.parquet(examples)
    train = (
        toxicity.learn_from_spans if "spans" in df.columns else toxicity.learn_toxicity
    )
    train(df).save(spark, model)


def score_toxicity(spark: SparkSession, *, docs: str, model: str, output: str) -> None:
    """Add a toxicity column with each document's score and toxic spans."""
    prediction = toxicity.assess_toxicity(
        col("text"), toxicity.ToxicityModel.load(spark, model)
    )
    spark.read.parquet(docs).withColumn("toxicity", prediction).write.parquet(output)


def scan_licences(
    spark: SparkSession, *, docs: str, output: str, threshold: float = MIN_DICE
) -> None:
    """Add the licences that each document declares."""
    licences = find_licences(col("text"), min_dice=threshold)
    spark.read.parquet(docs).withColumn("licences", licences).write.parquet(output)


def count_tokens(
    spark: SparkSession, *, docs: str, vocabulary: str, output: str
) -> None:
    """Add an n_tokens column, counted using a word-level BPE .json vocabulary."""
    n_tokens = token_counts.count_tokens(col("text"), vocabulary)
    spark.read.parquet(docs).withColumn("n_tokens", n_tokens).write.parquet(output)


def encode(spark: SparkSession, *, docs: str, vocabulary: str, output: str) -> None:
    """Encode each document to token ids using a .tiktoken vocabulary."""
    byte_bpe.encode(
        spark.read.parquet(docs), byte_bpe.read_ranks(vocabulary)
    ).write.parquet(output)


def shard(
    spark: SparkSession, *, docs: str, output: str, shards: int, seed: int = 0
) -> None:
    """Shuffle the documents into shards with equal row counts."""
    write_shards(spark.read.parquet(docs), output, shards, seed)


COMMANDS = (
    drop_junk,
    deduplicate,
    similar_pairs,
    cut_repeats,
    decontaminate,
    pseudonymise,
    reveal,
    learn_toxicity,
    score_toxicity,
    scan_licences,
    count_tokens,
    encode,
    shard,
)

_OPTIONS = {
    "docs": {"help": "the corpus, with doc_id and text"},
    "trusted": {"help": "documents known to be good, with text"},
    "benchmark": {"help": "test items, with item_id and text"},
    "examples": {
        "help": "rows of text, and either toxic (0 or 1) or spans (start, end)"
    },
    "model": {"help": "folder of the model"},
    "vocabulary": {"help": "tokenizer file on the machine that runs this command"},
    "output": {"help": "new folder for the result"},
    "words": {
        "type": int,
        "help": "length of a shingle or passage (default %(default)s)",
    },
    "threshold": {"type": float, "help": "least similarity (default %(default)s)"},
    "min_log_ratio": {"type": float, "help": "least likeness to trusted text"},
    "shards": {"type": int, "help": "how many shards to write"},
    "seed": {"type": int, "help": "chooses the order"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or in the one configured by spark-submit."""
    CommandLineApp(
        "ledeline.llm", "Prepare a training corpus.", COMMANDS, _OPTIONS
    ).run(argv, spark)

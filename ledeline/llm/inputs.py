"""Readers for the tables in a corpus directory, and configuration for the built-in jobs."""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledeline.llm.rows import semi_join_keys
from ledeline.sources.inputs import input_path

logger = logging.getLogger(__name__)

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"

PSEUDONYM_KEY_SETTING = "spark.ledeline.pseudonyms.secret"

# Anyone can reverse pseudonyms made with this key. It only lets the jobs be tried without config.
_PUBLIC_KEY = "ledeline"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any other columns."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for some documents: ``doc_id``, plus ``quality`` and ``toxic`` (0, 1 or null)."""
    return spark.read.parquet(input_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(input_path(data_dir, "benchmark"))


def filter_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the rows of ``docs`` labelled with ``quality = 1``."""
    trusted_ids = (
        read_labels(docs.sparkSession, data_dir)
        .filter("quality = 1")
        .select("doc_id")
        .dropna()
    )
    return semi_join_keys(docs, trusted_ids)


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonym key from the session config, or warn and fall back to the public key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _PUBLIC_KEY)
    if key == _PUBLIC_KEY:
        logger.warning(
            "anyone can undo these pseudonyms; set %s", PSEUDONYM_KEY_SETTING
        )
    return key

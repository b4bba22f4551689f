"""Near-duplicate removal for labelled texts, so that repeated texts count only once in training.

MinHash LSH finds a few candidate originals for each text, which are verified by shingle Jaccard
similarity. The work is linear in the group size, and no text is dropped for a dissimilar one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    explode,
    size,
    xxhash64,
)

from ledeline.llm.arrays import sizes_to_offsets, to_list_array, mix64
from ledeline.llm.rows import anti_join_keys, semi_join_keys, store
from ledeline.llm.shingles import hashed_shingle_sets
from ledeline.llm.words import BASE, SECONDARY_BASE, make_text_udf
from ledeline.primitives.partitioning import look_up

_SHINGLE_WORDS = 5

# Lower bound on the Jaccard similarity of two texts that are each 0.8 similar to a third.
_MIN_JACCARD = 0.6

# Two texts at that similarity collide in at least one band with probability above 99.9%.
_BANDS = 16
_HASHES_PER_BAND = 2


def deduplicate_examples(examples: DataFrame, label: str) -> DataFrame:
    """Keep one row per group of near duplicates, given distinct rows of ``text`` and ``label``.

    A row is dropped if it is similar to a row with the same label that has the smallest hash in
    one of its LSH buckets. The result depends only on row content. Texts without words are all kept.
    """
    keyed = examples.withColumn("key", xxhash64(label, "text"))
    band = explode(make_text_udf(_lsh_bands, "array<bigint>")("text")).alias("band")
    bands = store(keyed.select("key", label, band))
    buckets = bands.groupBy(label, "band").agg(
        F.min("key").alias("first"), count("*").alias("n")
    )
    representatives = store(buckets.filter("n > 1").drop("n"))
    candidates = look_up(bands, representatives, [label, "band"]).filter(
        col("key") != col("first")
    )
    pairs = store(candidates.select("key", "first").distinct())

    candidate_rows = semi_join_keys(
        keyed, pairs.select(explode(array("key", "first")).alias("key"))
    )
    texts = store(candidate_rows.select("key", "text"))
    text_pairs = look_up(
        pairs.join(texts, "key"), texts.toDF("first", "original"), ["first"]
    )
    shingles, original_shingles = map(
        make_text_udf(_shingles, "array<bigint>"), ("text", "original")
    )
    overlap = size(array_intersect(shingles, original_shingles))
    is_duplicate = (
        overlap / (size(shingles) + size(original_shingles) - overlap) >= _MIN_JACCARD
    )
    flagged = store(text_pairs.select("key", is_duplicate.alias("is_copy")))
    return anti_join_keys(keyed, flagged.filter("is_copy").select("key")).drop("key")


def _shingles(texts: pa.Array) -> pa.Array:
    sets = hashed_shingle_sets(texts, _SHINGLE_WORDS)
    return to_list_array(sizes_to_offsets(sets.sizes), sets.shingles.view(np.int64))


def _lsh_bands(texts: pa.Array) -> pa.Array:
    hashes, sizes = hashed_shingle_sets(texts, _SHINGLE_WORDS)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    bands = np.zeros((len(starts), _BANDS), np.uint64)
    for band in np.repeat(np.arange(_BANDS), _HASHES_PER_BAND):
        hashes = hashes * SECONDARY_BASE + BASE
        bands[:, band] = mix64(bands[:, band] + np.minimum.reduceat(hashes, starts))
    return to_list_array(
        sizes_to_offsets((sizes > 0) * _BANDS), bands.ravel().view(np.int64)
    )

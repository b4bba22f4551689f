"""Word co-occurrence analysis: frequent pairs, lift and TextRank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledeline.operators.sightings import deduplicate_titles
from ledeline.operators.words import StopList
from ledeline.primitives.blocks import BLOCK, Blocks
from ledeline.primitives.page_rank import page_rank
from ledeline.sources.scratch import materialize, with_ids

# Titles with up to this many distinct words are paired without pruning (at most 496 pairs each).
SHORT_TITLE_WORDS = 32

PAIRS_PER_PARTITION = 2_000_000


def build_word_sets(
    titles: DataFrame, stop: StopList, per: Sequence[str] = ()
) -> DataFrame:
    """Return an ``id``, the ``per`` columns and sorted distinct ``words`` for rows with words."""
    tokenized = stop.with_words(titles).filter(size("words") > 0)
    return with_ids(
        tokenized.select(*per, sort_array(array_distinct("words")).alias("words"))
    )


def compute_document_frequency(
    word_sets: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of word sets that contain each word."""
    return (
        word_sets.select(*per, explode("words").alias("word"))
        .groupBy(*per, "word")
        .count()
    )


def find_frequent_pairs(
    word_sets: DataFrame,
    word_counts: DataFrame,
    min_count: int,
    per: Sequence[str] = (),
    short_title_words: int = SHORT_TITLE_WORDS,
    pairs_per_part: int = PAIRS_PER_PARTITION,
) -> DataFrame:
    """Return pairs ``word_a`` < ``word_b`` in at least ``min_count`` sets, with ``pair_count``.

    Most pairs are rare, so word sets are shuffled instead of pairs. Each group's pairs are
    partitioned by ``word_a`` and each set is replicated to the partitions of its words, so every
    partition produces final counts. Hot keys that would overload a partition are aggregated
    separately, without shuffling their sets. Long titles are first pruned of words too rare to
    be in a frequent pair.
    """
    is_short = size("words") <= short_title_words
    n_words = size("words").cast("long")
    pruned_sets = materialize(
        word_sets.filter(~is_short)
        .select("id", *per, explode("words").alias("word"))
        .join(
            word_counts.filter(col("count") >= min_count), [*per, "word"], "left_semi"
        )
        .groupBy("id", *per)
        .agg(sort_array(collect_list("word")).alias("words"))
        .drop("id")
    )
    group_key = xxhash64(lit(0), *per).alias("_group")
    all_sets = (
        word_sets.filter(is_short)
        .select(*per, "words")
        .union(pruned_sets)
        .select("*", group_key)
    )
    hot_keys = (
        word_counts.filter(col("count") * short_title_words > pairs_per_part)
        .groupBy(group_key)
        .agg(collect_list("word").alias("common"))
    )
    group_stats = materialize(
        all_sets.groupBy("_group")
        .agg(F.sum(n_words * (n_words - 1) / 2).cast("long").alias("pairs"))
        .filter(col("pairs") > 0)
        .join(hot_keys, "_group", "left")
        .withColumn("common", coalesce("common", array()))
        .withColumn("parts", ceil(col("pairs") / pairs_per_part))
        .withColumn(
            "earlier", F.sum("pairs").over(Window.orderBy("_group")) - col("pairs")
        )
    )
    n_pairs = group_stats.agg(F.sum("pairs")).head()[0] or 1
    blocks = Blocks.sized(word_sets.sparkSession, n_pairs, pairs_per_part)

    def get_partition_id(word: Column) -> Column:
        return when(~array_contains("common", word), pmod(xxhash64(word), col("parts")))

    def count_pairs(
        df: DataFrame, word_filter: Column, keys: Sequence[str]
    ) -> DataFrame:
        following_words = F.slice("words", col("pos") + 2, size("words"))
        return (
            df.select("*", posexplode("words").alias("pos", "word_a"))
            .filter(word_filter)
            .select(*keys, "word_a", explode(following_words).alias("word_b"))
            .groupBy(*keys, "word_a", "word_b")
            .agg(count("*").alias("pair_count"))
            .filter(col("pair_count") >= min_count)
        )

    sets_with_stats = all_sets.join(broadcast(group_stats), "_group")
    partition_id = col("part")
    first_assigned_pos = array_position("homes", partition_id).cast("int")
    # Assign partitions to equal-sized blocks by cumulative offset; hashing would cause skew.
    relative_offset = (
        col("earlier") + partition_id / col("parts") * col("pairs")
    ) / n_pairs
    partitioned_sets = blocks.place(
        sets_with_stats.withColumn("homes", transform("words", get_partition_id))
        .withColumn("part", explode_outer(array_distinct("homes")))
        .withColumn("words", F.slice("words", first_assigned_pos, size("words")))
        .filter(size("words") > 1)
        .withColumn(BLOCK, floor(relative_offset * blocks.count).cast("int"))
    )
    word_partition_id = get_partition_id(col("word_a"))
    partitioned_pairs = count_pairs(
        partitioned_sets, word_partition_id == partition_id, [*per, BLOCK]
    ).drop(BLOCK)
    hot_key_pairs = count_pairs(
        sets_with_stats.filter(size("common") > 0), word_partition_id.isNull(), per
    )
    return partitioned_pairs.union(hot_key_pairs)


def word_pairs(headlines: DataFrame, stop: StopList, min_titles: int = 5) -> DataFrame:
    """Compute lift for word pairs that co-occur in at least ``min_titles`` distinct titles."""
    word_sets = build_word_sets(deduplicate_titles(headlines), stop)
    word_counts = materialize(
        compute_document_frequency(word_sets).filter(col("count") >= min_titles)
    )
    n_titles = word_sets.agg(count("*").cast("double")).scalar()
    lift = (
        col("pair_count") * n_titles / (col("count_a").cast("double") * col("count_b"))
    )
    return (
        find_frequent_pairs(word_sets, word_counts, min_titles)
        .join(word_counts.toDF("word_a", "count_a"), "word_a")
        .join(word_counts.toDF("word_b", "count_b"), "word_b")
        .select("word_a", "word_b", "pair_count", lift.alias("lift"))
    )


def count_cooccurrences(
    titles: DataFrame, stop: StopList, max_distance: int = 1
) -> DataFrame:
    """Count co-occurrences (``weight``) of two different words within ``max_distance`` positions.

    Each pair is returned in both directions, as ``word`` and ``neighbour``.
    """
    symmetric_edges = array(
        struct(col("a").alias("word"), col("b").alias("neighbour")),
        struct(col("b").alias("word"), col("a").alias("neighbour")),
    )
    return (
        stop.with_words(titles)
        .select("words", posexplode("words").alias("pos", "left"))
        .select(
            "left",
            explode(F.slice("words", col("pos") + 2, max_distance)).alias("right"),
        )
        .filter(col("left") != col("right"))
        .groupBy(
            least("left", "right").alias("a"), greatest("left", "right").alias("b")
        )
        .agg(count("*").alias("weight"))
        .select(inline(symmetric_edges), "weight")
    )


def keyword_rank(headlines: DataFrame, stop: StopList, **kwargs) -> DataFrame:
    """Run weighted PageRank on the word adjacency graph (TextRank; Mihalcea and Tarau, 2004).

    ``strength`` is a word's weighted degree. ``kwargs`` are passed to ``page_rank``.
    """
    edges = materialize(count_cooccurrences(deduplicate_titles(headlines), stop))
    scores = page_rank(edges.toDF("node", "neighbour", "weight"), **kwargs)
    return scores.withColumnRenamed("node", "word")

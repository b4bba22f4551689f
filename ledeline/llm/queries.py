"""Report queries that each run one operator on a corpus directory and return one row per document.

Long outputs, such as texts and token ids, are reported as digests for easy comparison. Where a
result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    btrim,
    coalesce,
    col,
    crc32,
    get,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    trim,
)

from ledeline.llm import byte_bpe, inputs
from ledeline.llm.decontamination import find_overlaps, count_matched_words
from ledeline.llm.expressions import SPACE
from ledeline.llm.inputs import read_benchmark, read_documents, read_labels
from ledeline.llm.licences import find_licences
from ledeline.llm.near_duplicates import group_near_duplicates
from ledeline.llm.pseudonyms import pseudonymise
from ledeline.llm.quality import assess_quality, fit_log_ratios
from ledeline.llm.repeats import remove_repeats
from ledeline.llm.rows import semi_join_keys, text_size
from ledeline.llm.sharding import write_shards
from ledeline.llm.token_counts import count_tokens
from ledeline.llm.toxicity import assess_toxicity, learn_toxicity
from ledeline.sources.scratch import scratch_path

N_SHARDS = 16
CONTEXT_TOKENS = 2048


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 shards and report where each document was written.

    ``size`` is the text's byte length plus a separator. Null texts are checksummed as empty strings.
    ``law`` is the balancing strategy: equal row counts per shard. Adding a shard would redistribute
    rows across all shards, so ``grown_shard`` is null.
    """
    shards = write_shards(
        read_documents(spark, data_dir), scratch_path(spark, "shards"), N_SHARDS
    )
    return shards.select(
        "doc_id",
        (text_size() + 1).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymised text with the number and kinds of PII values replaced."""
    pseudonymised = pseudonymise(
        read_documents(spark, data_dir), inputs.get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("bigint").alias("n_pseudonyms"),
        array_join(sort_array(array_distinct("pseudonyms.kind")), ",").alias("kinds"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report word counts and a digest of the remaining text."""
    irregular_whitespace = rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+"
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), irregular_whitespace, " ")
    )
    deduplicated = remove_repeats(read_documents(spark, data_dir), window=20)
    return deduplicated.withColumn("kept_sha256", sha2(normalised_text, 256)).drop(
        "text"
    )


def _words_sql(
    table: str, key: str, text_expr: str = "text", word_pattern: str = f"[^{SPACE}]+"
) -> str:
    """Build a subquery that explodes texts into ``word``, 1-based ``place`` and word count ``n``."""
    return f"""(
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
        FROM (SELECT {key}, regexp_extract_all({text_expr}, '{word_pattern}') AS words FROM {table}))"""


def _window_sql(length: int, key: str = "doc_id") -> str:
    """Build SQL for a sliding window of ``length`` words, truncated at the end of the text."""
    return f"""array_to_string(list(word) OVER (
        PARTITION BY {key} ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING), ' ')"""


_LOWERED_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES_SQL = f"""
WITH words AS {_words_sql("documents", "doc_id")},
windows AS (SELECT *, {_window_sql(20)} AS passage FROM words QUALIFY place + 19 <= n),
later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM later)
SELECT documents.doc_id, count(word) AS n_words, count(removed.place) AS n_removed,
       sha256(coalesce(
           string_agg(word, ' ' ORDER BY words.place) FILTER (removed.place IS NULL), ''))
           AS kept_sha256
FROM documents
LEFT JOIN words ON words.doc_id = documents.doc_id
LEFT JOIN removed ON removed.doc_id = words.doc_id AND removed.place = words.place
GROUP BY documents.doc_id"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter flags, using documents labelled good as the trusted set."""
    docs = read_documents(spark, data_dir)
    log_ratios = fit_log_ratios(docs, inputs.filter_trusted_documents(docs, data_dir))
    return docs.select("doc_id", inline(array(assess_quality(col("text"), log_ratios))))


# Covers all columns except the two that depend on hashed n-grams.
QUALITY_MEASURES_SQL = rf"""
WITH words AS {_words_sql("documents", "doc_id")},
windows AS (SELECT *, {_window_sql(8)} AS passage FROM words QUALIFY place + 7 <= n),
twice AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 8)) AS place FROM twice),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents),
measures AS (
    SELECT doc_id,
           (SELECT count(*) FROM words WHERE doc_id = own.doc_id) AS n_words,
           length(regexp_replace(coalesce(text, ''), '[{SPACE}]', '', 'g')) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           (SELECT count(*) - count(DISTINCT line) FROM lines
            WHERE doc_id = own.doc_id AND regexp_matches(line, '[^{SPACE}]')) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE doc_id = own.doc_id) AS n_repeat_words
    FROM documents own)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM measures"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with the multilingual vocabulary, returning digests of both."""
    ranks = byte_bpe.read_ranks(inputs.tokenizer_file(inputs.BYTE_BPE_FILE))
    return byte_bpe.encode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and toxic spans. Training excludes the 20% ``held_out`` split."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    train_labels = read_labels(spark, data_dir).filter(~held_out)
    clean_docs, toxic_docs = (
        semi_join_keys(
            docs, train_labels.filter(col("toxic") == label).select("doc_id")
        ).withColumn("toxic", lit(label))
        for label in (0, 1)
    )
    toxicity = assess_toxicity(
        col("text"), learn_toxicity(clean_docs.union(toxic_docs))
    )
    return docs.select(
        "doc_id",
        coalesce(held_out, lit(True)).alias("held_out"),
        toxicity["score"].alias("score"),
        (toxicity["score"] >= 0.5).cast("int").alias("predicted"),
        toxicity["spans"].alias("spans"),
    )


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching ``licence``, if any, and all licences it declares."""
    scanned = read_documents(spark, data_dir).select(
        "doc_id", find_licences(col("text")).alias("found")
    )
    best_match = get("found", 0)
    return scanned.select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        array_join("found.licence", ",").alias("licences"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=5, threshold=0.8
    )
    return groups.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS {_words_sql("documents", "doc_id", _LOWERED_SQL)},
shingles AS (
    SELECT DISTINCT doc_id, {_window_sql(5)} AS shingle FROM words
    QUALIFY place = 1 OR place + 4 <= n),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared.n >= 80 * (one.n + other.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes and tokens, and flag texts that exceed a 2,048-token context."""
    n_tokens = count_tokens(col("text"), inputs.tokenizer_file(inputs.WORD_BPE_FILE))
    counts = read_documents(spark, data_dir).select(
        "doc_id", text_size().alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: the matched word count and matched items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    item_ids = array_compact(array_distinct("matches.item_id")).cast("array<string>")
    return find_overlaps(docs, benchmark, min_words=10).select(
        "doc_id",
        "n_words",
        count_matched_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(sort_array(item_ids), ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Covers all columns except ``longest_match``.
BENCHMARK_HITS_SQL = f"""
WITH words AS {_words_sql("documents", "doc_id", _LOWERED_SQL, _ALPHANUMERIC)},
items AS (SELECT *, row_number() OVER () AS item FROM benchmark),
item_words AS {_words_sql("items", "item, item_id", _LOWERED_SQL, _ALPHANUMERIC)},
wanted AS (
    SELECT item_id, least(n, 10) AS size, {_window_sql(10, "item")} AS passage FROM item_words
    QUALIFY place = 1 OR place + 9 <= n),
onward AS (SELECT doc_id, place, string_split({_window_sql(10)}, ' ') AS ahead FROM words),
found AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT *, array_to_string(ahead[:size], ' ') AS passage
          FROM onward, (SELECT DISTINCT size FROM wanted))
    JOIN wanted USING (size, passage))
SELECT doc_id, (SELECT count(*) FROM words WHERE doc_id = documents.doc_id) AS n_words,
       count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       count(hit) > 0 AS contaminated
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

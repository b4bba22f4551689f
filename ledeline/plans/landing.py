"""Jobs that process landing files.

For jobs that stream or read a directory, the archived files are first restored to one verbatim.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from ledeline.functions.json_lines import HEADLINE_SCHEMA
from ledeline.jobs.compaction import CompactedLanding
from ledeline.jobs.quarantine import LoadedLines, ValidatedHeadlines
from ledeline.jobs.reporting import check_landing, refresh_dashboard
from ledeline.operators import landing_archive as archive
from ledeline.operators.reports import union_sections
from ledeline.plans.common import (
    DIGEST_SQL,
    LANDED_SQL,
    explode_words_sql,
    iso_time_sql,
    rank_sql,
    read_headlines,
    read_stop_list,
    strip_sql,
)
from ledeline.primitives.partitioning import spread
from ledeline.sources.inputs import read_input
from ledeline.sources.landing import (
    land_headlines,
    read_landing,
    restore_files,
    stream_landing,
)
from ledeline.sources.loads import split_by_time
from ledeline.sources.scratch import scratch_path, scratch_scope
from ledeline.streaming.live import LiveCounts
from ledeline.streaming.runner import RunConfig, await_all, write_stream_to_files

_LINES_SQL = f"""
split AS (
    SELECT file_id, folder, file_name, generate_subscripts(parts, 1)::INTEGER AS line_no,
           {strip_sql("unnest(parts)")} AS line
    FROM (SELECT *, string_split(file_text, chr(10)) AS parts FROM landing_files)),
decoded AS (
    SELECT *, CASE WHEN line LIKE '{{%' AND json_valid(line) THEN line END AS body
    FROM split WHERE line <> ''),
lines AS (
    SELECT file_id, folder, file_name, line_no, body IS NOT NULL AS is_record,
           body ->> 'source' AS source, body ->> 'title' AS title, body ->> 'url' AS url,
           {iso_time_sql("(body ->> 'ts')")} AS ts
    FROM decoded),
streamed AS (SELECT * FROM lines WHERE file_name GLOB '[!._]*.json'),
loaded AS (SELECT * FROM lines WHERE file_name GLOB 'batch_*.json' AND is_record)"""


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_files")


def _restore_landing_files(spark: SparkSession, data_dir: str, wanted: Column) -> str:
    landing_dir = scratch_path(spark, "landing")
    restore_files(spread(_read_archive(spark, data_dir).filter(wanted)), landing_dir)
    return landing_dir


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing directory as typed headline records.

    This is the batch equivalent of the landing stream: an invalid timestamp becomes null, and a
    malformed line becomes a row of nulls.
    """
    return read_landing(
        spark, _restore_landing_files(spark, data_dir, archive.is_stream_file())
    )


def stream_json_scan(
    spark: SparkSession, data_dir: str, max_files: int = 1_000
) -> DataFrame:
    """Stream the landing directory into a Parquet table, processing each file exactly once.

    Hidden and temporary files are ignored, and a micro-batch reads at most ``max_files`` files.
    The stream is stopped halfway through the file history and resumed from its checkpoint.
    """
    table_path = scratch_path(spark, "headlines")
    files = _read_archive(spark, data_dir).filter(archive.is_stream_file())
    with scratch_scope(spark) as scratch_dir:
        landing_dir = f"{scratch_dir}/landing"
        run_config = RunConfig(f"{scratch_dir}/checkpoint")
        for new_files in split_by_time(files, "written_at", 2):
            restore_files(spread(new_files), landing_dir)
            await_all(
                [
                    write_stream_to_files(
                        stream_landing(spark, landing_dir, max_files),
                        table_path,
                        run_config,
                    )
                ]
            )
    return spark.read.schema(HEADLINE_SCHEMA).parquet(table_path)


LANDED_RECORDS_SQL = f"WITH {_LINES_SQL} SELECT source, title, url, ts FROM streamed"


def live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job until it catches up with the landing directory and union its sinks.

    ``sink`` identifies the three outputs: row counts per source, row counts per closed one-minute
    event-time window, and counts of every word not in the short stop list.
    """
    job = LiveCounts(spark, scratch_path(spark, "live"))
    with scratch_scope(spark) as scratch_dir:
        landing_dir = _restore_landing_files(spark, data_dir, archive.is_stream_file())
        job.run(
            landing_dir,
            RunConfig(f"{scratch_dir}/checkpoints"),
            read_stop_list(spark, data_dir, "short"),
        )
    return union_sections(
        "sink",
        by_source=job.by_source.read(),
        by_window=job.by_window.read(),
        top_words=job.top_words.read(),
    )


LIVE_COUNTS_SQL = f"""
WITH {_LINES_SQL}
SELECT 'by_source' AS sink, source AS label, NULL::TIMESTAMP AS window_start, count(*) AS count
FROM streamed GROUP BY source
UNION ALL
SELECT 'by_window', NULL, date_trunc('minute', ts) AS minute, count(*) FROM streamed
GROUP BY minute HAVING minute + INTERVAL 3 MINUTE <= (SELECT max(ts) FROM streamed)
UNION ALL
SELECT 'top_words', word, NULL, count(*) FROM {explode_words_sql("streamed", "short")} GROUP BY word
"""


def batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, ranked source counts and top 15 raw tokens of the landing folder, read once.

    It reads what the stream reads, but keeps no state. If these figures are right and the live
    ones are not, the fault lies in the stream and not in the data.
    """
    return check_landing(
        spark, _restore_landing_files(spark, data_dir, archive.is_stream_file())
    )


BATCH_CHECK_SQL = f"""
WITH {_LINES_SQL}
SELECT 'total' AS section, NULL::VARCHAR AS label, count(*) AS count, NULL::INTEGER AS rank
FROM streamed
UNION ALL
SELECT 'source', source, count(*), {rank_sql("count(*) DESC, source NULLS LAST")}
FROM streamed GROUP BY source
UNION ALL
SELECT 'word', word, count(*), {rank_sql("count(*) DESC, word")}
FROM (SELECT unnest(regexp_extract_all(lower(title), '[a-z]{{3,}}')) AS word FROM streamed)
GROUP BY word QUALIFY rank <= 15
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all dashboard panels from the landed batch files.

    The panels show the total, counts by source and by minute, the top 15 words and their digest.
    Malformed lines are skipped, and all panels are replaced together.
    """
    output_path = scratch_path(spark, "dashboard")
    with scratch_scope(spark):
        landing_dir = _restore_landing_files(spark, data_dir, archive.is_batch_file())
        return refresh_dashboard(
            spark, landing_dir, output_path, read_stop_list(spark, data_dir)
        )


DASHBOARD_PANELS_SQL = f"""
WITH {_LINES_SQL},
top AS (
    SELECT word, count(*) AS count, {rank_sql("count(*) DESC, word")}
    FROM {explode_words_sql("loaded")} GROUP BY word QUALIFY rank <= 15)
SELECT 'total' AS panel, format('{{:,}}', count(*)) AS label, NULL::TIMESTAMP AS window_start,
       count(*) AS count, NULL::INTEGER AS rank
FROM loaded
UNION ALL
SELECT 'source', source, NULL, count(*), NULL FROM loaded WHERE source IS NOT NULL GROUP BY source
UNION ALL
SELECT 'minute', NULL, date_trunc('minute', ts) AS minute, count(*), NULL
FROM loaded WHERE ts IS NOT NULL GROUP BY minute
UNION ALL SELECT 'word', word, NULL, count, rank FROM top
UNION ALL SELECT 'digest', {DIGEST_SQL}, NULL, NULL, NULL FROM top
"""


def tolerant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the batch files, each with its file ID and line number.

    Lines that are not a single JSON object are quarantined and unreadable files are recorded, so
    bad input is never dropped silently and never fails the load.
    """
    lines = LoadedLines(spark, scratch_path(spark, "lines"))
    lines.load(spread(_read_archive(spark, data_dir)))
    return lines.records()


TOLERANT_LOAD_SQL = (
    f"WITH {_LINES_SQL} SELECT file_id, line_no, source, title, url, ts FROM loaded"
)


def export_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored headlines as JSON Lines landing files and read them back.

    The round trip preserves nulls, empty strings, special characters and microsecond precision, so
    the files can be replayed or shared.
    """
    export_dir = scratch_path(spark, "export")
    land_headlines(spread(read_headlines(spark, data_dir)), export_dir)
    return read_landing(spark, export_dir)


HEADLINE_RECORDS_SQL = f"WITH {LANDED_SQL} SELECT source, title, url, ts FROM landed"


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small batch files into large Parquet files and summarize by landing date and source.

    Listing and opening small files is the first bottleneck in a landing directory. The job runs
    halfway through the history and again at the end, each time on unprocessed files only.
    """
    files = _read_archive(spark, data_dir)
    compacted = CompactedLanding(spark, scratch_path(spark, "compacted"))
    compacted.compact(split_by_time(files, "written_at", 2)[0])
    compacted.compact(files)
    return compacted.inventory()


COMPACTED_INVENTORY_SQL = f"""
WITH {_LINES_SQL}
SELECT (written_at AT TIME ZONE 'UTC')::DATE AS landing_date, source, count(*) AS records,
       count(DISTINCT file_id) AS input_files, count(title) AS titled,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM loaded JOIN landing_files USING (file_id) GROUP BY ALL
"""


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's state and counts of records, malformed lines and null timestamps.

    The state is ``hidden``, ``temporary``, ``foreign``, ``overwritten`` or ``current``. Any state
    other than ``current`` means readers of the directory may get inconsistent results.
    """
    return archive.landing_audit(_read_archive(spark, data_dir))


_VERSIONS_SQL = """versions AS (
    SELECT file_id, file_name AS name, file_text IS NOT NULL AS readable,
           lag(file_id) OVER in_order IS NULL AS is_first,
           lead(file_id) OVER in_order IS NULL AS is_last
    FROM landing_files
    WINDOW in_order AS (PARTITION BY folder, file_name ORDER BY written_at, file_id))"""

LANDING_AUDIT_SQL = f"""
WITH {_LINES_SQL}, {_VERSIONS_SQL}
SELECT file_id,
       CASE WHEN name GLOB '[._]*' THEN 'hidden' WHEN name GLOB '*.tmp' THEN 'temporary'
            WHEN NOT name GLOB 'batch_*.json' THEN 'foreign'
            WHEN is_last THEN 'current' ELSE 'overwritten' END AS state,
       readable, count(*) FILTER (is_record) AS records,
       count(*) FILTER (NOT is_record) AS bad_lines,
       count(*) FILTER (is_record AND ts IS NULL) AS untimed
FROM versions LEFT JOIN lines USING (file_id) GROUP BY ALL
"""


def stream_dashboard_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-source counts between an unfiltered file stream and the dashboard.

    An unfiltered stream reads temporary files, counts malformed lines and misses overwrites, while
    the dashboard does the opposite.
    """
    return archive.stream_dashboard_gap(_read_archive(spark, data_dir))


STREAM_DASHBOARD_GAP_SQL = f"""
WITH {_LINES_SQL}, {_VERSIONS_SQL}
SELECT source, count(*) FILTER (is_first AND NOT name GLOB '[._]*') AS stream_count,
       count(source) FILTER (is_last AND name GLOB 'batch_*.json') AS dashboard_count,
       stream_count - dashboard_count AS gap
FROM lines JOIN versions USING (file_id) GROUP BY source HAVING stream_count + dashboard_count > 0
"""


def validate_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate headlines and count each source's rows by failed check and by outcome.

    Rows missing a source, title or timestamp, or timestamped more than two minutes after landing,
    are quarantined with all their rejection reasons. The rest go to the accepted table.
    """
    validated = ValidatedHeadlines(spark, scratch_path(spark, "validated"))
    validated.load(spread(read_headlines(spark, data_dir)))
    return validated.report()


VALIDATION_REPORT_SQL = f"""
WITH checked AS (
    SELECT source, url, ts, coalesce({strip_sql("title")}, '') = '' AS untitled,
           coalesce(ts > landed_at + INTERVAL 2 MINUTE, false) AS ahead
    FROM headlines)
SELECT source, count(*) AS row_count, count(*) FILTER (untitled) AS no_title,
       count(*) FILTER (coalesce(url, '') = '') AS no_url, count(*) - count(ts) AS no_ts,
       count(*) FILTER (ahead) AS future_ts,
       count(*) FILTER (source IS NULL OR untitled OR ts IS NULL OR ahead) AS rejected,
       row_count - rejected AS accepted
FROM checked GROUP BY source
"""

"""A streaming dashboard that refreshes after every micro-batch."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledeline.functions.times import MINUTE, floor_time, utc_date
from ledeline.jobs.reporting import panel_table
from ledeline.jobs.summaries import with_summary_panel
from ledeline.operators.reports import panels
from ledeline.operators.words import StopList
from ledeline.sources.scratch import materialize
from ledeline.sources.table import LoadId, Table
from ledeline.sources.text_service import RequestHandler
from ledeline.streaming.runner import RunConfig, for_each_batch
from ledeline.streaming.totals import (
    explode_subjects,
    source_count_table,
    word_count_table,
)


class LiveDashboard:
    """Maintains all-time counts, the ``panels`` derived from them, and a log of ``refreshes``.

    The temp views ``by_source``, ``by_minute`` and ``by_word`` expose the latest totals in the
    job's session. Late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        minute_schema = "window_start timestamp, count bigint"
        self._counts = {
            "by_source": source_count_table(spark, f"{output}/by_source"),
            "by_minute": Table(
                spark, f"{output}/by_minute", minute_schema, key=["window_start"]
            ),
            "by_word": word_count_table(spark, f"{output}/by_word"),
        }
        self.panels = panel_table(spark, f"{output}/panels")
        overview_schema = "total bigint, sources bigint, minutes bigint, keywords string, summary string"
        self.refreshes = Table(
            spark, f"{output}/refreshes", f"as_of date, {overview_schema}"
        )

    def start(
        self, headlines: DataFrame, run: RunConfig, stop: StopList, ask: RequestHandler
    ) -> StreamingQuery:
        """Aggregate the stream and refresh exactly once per micro-batch, even across restarts.

        Text service requests use the micro-batch's latest landing date as ``as_of``.
        """
        dimensions = {"source": col("source"), "window_start": floor_time("ts", MINUTE)}
        counts_df = (
            explode_subjects(headlines, stop, **dimensions)
            .groupBy("kind", *dimensions, "word")
            .agg(count("*").alias("count"), F.max("landed_at").alias("landed_at"))
        )

        def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
            updates_df = materialize(batch_df)
            for table in self._counts.values():
                table.add(updates_df.filter(col("kind") == table.key[0]), load_id)
            self._create_views()
            if as_of := updates_df.agg(utc_date(F.max("landed_at"))).head()[0]:
                self._refresh(as_of, ask, load_id)

        self._create_views()
        tables = [*self._counts.values(), self.refreshes]
        return for_each_batch(counts_df, process_batch, run, "update", tables)

    def _create_views(self) -> None:
        for name, table in self._counts.items():
            table.read().createOrReplaceTempView(name)

    def _refresh(self, as_of: date, ask: RequestHandler, load_id: LoadId) -> None:
        def with_as_of(df: DataFrame) -> DataFrame:
            return df.withColumn("as_of", lit(as_of))

        if not self.panels.has(load_id):
            panels_df = panels(*map(self._spark.table, self._counts))
            self.panels.replace(
                with_summary_panel(panels_df, lambda df: ask(with_as_of(df))), load_id
            )
        self.refreshes.add(with_as_of(_summarize_panels(self.panels.read())), load_id)


def _summarize_panels(panels_df: DataFrame) -> DataFrame:
    def when_panel(panel: str, value: Column) -> Column:
        return when(col("panel") == panel, value)

    ranked_words = sort_array(collect_list(when_panel("word", struct("rank", "label"))))
    return panels_df.agg(
        F.max(when_panel("total", col("count"))).alias("total"),
        count(when_panel("source", col("count"))).alias("sources"),
        count(when_panel("minute", col("count"))).alias("minutes"),
        array_join(ranked_words["label"], ", ").alias("keywords"),
        F.max(when_panel("summary", col("label"))).alias("summary"),
    )

"""Incrementally updated tables for the two dashboards. Refresh cost scales with batch size, not history size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, max_by, struct

from tagtide.functions.scores import LABELS
from tagtide.operators import dashboard
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.messages import arrival_order, get_valid_processed_records
from tagtide.operators.ranking import keep_last
from tagtide.operators.sentiment import chart_labels
from tagtide.sources.batch_tables import SnapshotTable
from tagtide.streaming.runner import Job, StreamSettings, for_each_batch


class TopHashtags:
    """Maintains the most frequent hashtags on the processed topic.

    All counts are held in the state store. Counts only increase, so the new top N can be computed
    from the previous top N and the hashtags updated in the batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = dashboard.TOP_HASHTAGS
    ):
        self._limit = limit
        self.leaders = SnapshotTable(
            spark,
            f"{folder}/leaders",
            "rank int, hashtag string, count bigint, first_arrival array<bigint>",
            lambda df: dashboard.get_top_hashtags(
                keep_last(df, ["hashtag"], "count"), limit
            ),
        )

    def start(
        self,
        processed_messages: DataFrame,
        settings: StreamSettings,
        arrival: Column | None = None,
    ) -> Job:
        counts = dashboard.running_hashtag_counts(
            get_valid_processed_records(processed_messages), arrival
        )
        return for_each_batch(counts, self._publish, [self.leaders], settings, "update")

    def current(self) -> DataFrame:
        return self.leaders.read().drop("first_arrival")

    def _publish(self, updated_counts: DataFrame, batch_id: int) -> None:
        self.leaders.commit(
            dashboard.get_top_hashtags(updated_counts, self._limit), batch_id
        )


class LatestRows:
    """Maintains the latest processed records by arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = dashboard.LATEST_ROWS
    ):
        self.rows = SnapshotTable(
            spark,
            f"{folder}/rows",
            """place int, user string, content string, hashtag string, timestamp string,
               sentiment_polarity double, arrival array<bigint>""",
            lambda df: dashboard.latest_rows(df, limit),
        )

    def start(
        self,
        processed_messages: DataFrame,
        settings: StreamSettings,
        arrival: Column | None = None,
    ) -> Job:
        display_df = dashboard.select_display_fields(
            get_valid_processed_records(processed_messages), arrival
        )
        return for_each_batch(display_df, self.rows.merge_in, [self.rows], settings)

    def current(self) -> DataFrame:
        return self.rows.read().drop("arrival")


class SentimentChart:
    """Maintains running counts of raw messages by polarity sign, plus a preview of the latest message.

    The three published rows are the only state, so each batch is merged directly into them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.labels = SnapshotTable(
            spark,
            f"{folder}/labels",
            "label string, count bigint, arrival array<bigint>, preview string",
            lambda df: keep_last(df, ["label"], "arrival", count=F.sum("count")),
        )

    def start(
        self,
        raw_messages: DataFrame,
        lexicon: Lexicon,
        settings: StreamSettings,
        read_v1_text: bool = False,
    ) -> Job:
        def process_batch(messages: DataFrame, batch_id: int) -> None:
            self.labels.commit(
                aggregate_label_counts(chart_labels(messages, lexicon, read_v1_text)),
                batch_id,
            )

        return for_each_batch(raw_messages, process_batch, [self.labels], settings)

    def current(self) -> DataFrame:
        # An unpartitioned window is safe here: there is only one row for each of the three labels.
        latest_preview = max_by("preview", "arrival").over(Window.partitionBy())
        return self.labels.read().select(
            "label", "count", latest_preview.alias("latest_preview")
        )


def aggregate_label_counts(labelled_df: DataFrame) -> DataFrame:
    """Return the `count` of each label present, with the `arrival` and `preview` of the latest message overall.

    The labels are known in advance, so this uses a single global aggregation, which avoids a sort.
    """
    label = col("label")
    counts = [
        struct(lit(name).alias("label"), count_if(label == name).alias("count"))
        for name in LABELS
    ]
    latest_message = F.max(struct(arrival_order().alias("arrival"), "preview"))
    totals = labelled_df.agg(
        array(*counts).alias("counts"), latest_message.alias("latest")
    )
    return totals.select(inline("counts"), "latest.*").filter(col("count") > 0)

"""End-to-end pipelines from the feed to a dashboard, each with a single entry point.

Stages communicate only through topics and have their own checkpoints, so each can be restarted independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from tagtide.functions.scores import LABELS
from tagtide.functions.statuses import DEFAULT_HASHTAG
from tagtide.operators.lexicon import Lexicon
from tagtide.sources.files import Location
from tagtide.sources.sinks import FileSink
from tagtide.sources.topics import FileTopic, Subscription, Topic
from tagtide.streaming.dashboards import LatestRows, SentimentChart, TopHashtags
from tagtide.streaming.processors import explode_hashtags, report_sentiment
from tagtide.streaming.publishers import publish_tagged, publish_tracked
from tagtide.streaming.runner import REFRESH_INTERVAL, Job, StreamSettings

_RUN_PREFIX = "run-"


def resolve_run_folder(spark: SparkSession, root: str, fresh: bool) -> str:
    """Return the latest run directory under `root`, or the next one if `fresh`. Earlier runs are left untouched."""
    run_ids = [
        name.removeprefix(_RUN_PREFIX)
        for name in Location(spark, root).names()
        if name.startswith(_RUN_PREFIX)
    ]
    latest_run_id = max(
        (int(run_id) for run_id in run_ids if run_id.isdigit()), default=0
    )
    return f"{root}/{_RUN_PREFIX}{latest_run_id + 1 if fresh or latest_run_id == 0 else latest_run_id}"


def _start_in_order(steps: Sequence[Sequence[Callable[[], Job]]], drain: bool) -> Job:
    """Start the stages of each step in order. When draining, each step finishes before the next reads its output."""
    job = Job()
    try:
        for stages in steps:
            if drain:
                job.wait()
            for start_stage in stages:
                job += start_stage()
    except BaseException:
        job.stop()
        raise
    return job


class HashtagPath:
    """Public feed -> raw topic -> processed topic -> top hashtags and latest rows.

    Topics default to file topics in the run directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fresh: bool = False,
        raw_topic: Topic | None = None,
        processed_topic: Topic | None = None,
    ):
        self._spark = spark
        self.folder = resolve_run_folder(spark, root, fresh)
        self.raw = raw_topic or FileTopic(f"{self.folder}/raw")
        self.processed = processed_topic or FileTopic(f"{self.folder}/processed")
        self.set_aside = FileSink(f"{self.folder}/set_aside")
        self.top_hashtags = TopHashtags(spark, f"{self.folder}/top_hashtags")
        self.latest_rows = LatestRows(spark, f"{self.folder}/latest_rows")

    def start(
        self, statuses: DataFrame, interval: str = REFRESH_INTERVAL, drain: bool = False
    ) -> Job:
        settings = StreamSettings(f"{self.folder}/progress", interval, drain)
        publish_settings, explode_settings, top_settings, latest_settings = (
            settings.stage(name) for name in ("publish", "explode", "top", "latest")
        )
        self.raw.create(self._spark)
        self.processed.create(self._spark)
        # A record's origin is its delivery id and its position in the post's tags. Ordering by it
        # preserves feed order regardless of arrival timestamps and topic partitioning.
        arrival = col("msg_origin")

        def subscribe(topic: Topic, stage_settings: StreamSettings) -> DataFrame:
            return topic.stream(self._spark, Subscription(stage_settings.checkpoint))

        steps = [
            [
                lambda: publish_tagged(
                    statuses, self.raw, self.set_aside, publish_settings
                )
            ],
            [
                lambda: explode_hashtags(
                    subscribe(self.raw, explode_settings),
                    self.processed,
                    explode_settings,
                )
            ],
            [
                lambda: self.top_hashtags.start(
                    subscribe(self.processed, top_settings), top_settings, arrival
                ),
                lambda: self.latest_rows.start(
                    subscribe(self.processed, latest_settings), latest_settings, arrival
                ),
            ],
        ]
        return _start_in_order(steps, drain)

    def current(self) -> DataFrame:
        """Return the current top hashtags."""
        return self.top_hashtags.current()


class SentimentPath:
    """Tracked hashtag -> raw topic -> sentiment report and label chart, which consume the topic independently."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fresh: bool = False,
        raw_topic: Topic | None = None,
    ):
        self._spark = spark
        self.folder = resolve_run_folder(spark, root, fresh)
        self.raw = raw_topic or FileTopic(f"{self.folder}/raw")
        self.set_aside = FileSink(f"{self.folder}/set_aside")
        self.report = FileSink(f"{self.folder}/report")
        self.chart = SentimentChart(spark, f"{self.folder}/chart")

    def start(
        self,
        statuses: DataFrame,
        lexicon: Lexicon,
        hashtag: str = DEFAULT_HASHTAG,
        interval: str = REFRESH_INTERVAL,
        drain: bool = False,
    ) -> Job:
        settings = StreamSettings(f"{self.folder}/progress", interval, drain)
        publish_settings, report_settings, chart_settings = (
            settings.stage(name) for name in ("publish", "report", "chart")
        )
        self.raw.create(self._spark)

        def subscribe(stage_settings: StreamSettings) -> DataFrame:
            return self.raw.stream(self._spark, Subscription(stage_settings.checkpoint))

        steps = [
            [
                lambda: publish_tracked(
                    statuses, self.raw, self.set_aside, publish_settings, hashtag
                )
            ],
            [
                lambda: report_sentiment(
                    subscribe(report_settings), lexicon, self.report, report_settings
                ),
                lambda: self.chart.start(
                    subscribe(chart_settings),
                    lexicon,
                    chart_settings,
                    read_v1_text=True,
                ),
            ],
        ]
        return _start_in_order(steps, drain)

    def current(self) -> DataFrame:
        """Return the record counts from the report and the chart for each of the three labels."""
        labels = self._spark.range(1).select(explode(lit(list(LABELS))).alias("label"))
        report = self.report.read(self._spark, "label string")
        report_counts = report.groupBy("label").agg(count("*").alias("report_count"))
        chart_counts = self.chart.labels.read().select(
            "label", col("count").alias("chart_count")
        )
        return (
            labels.join(report_counts, "label", "left")
            .join(chart_counts, "label", "left")
            .fillna(0)
        )

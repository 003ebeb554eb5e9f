"""Command-line interface: one subcommand per job, `show` for stored job output, and `query` for predefined queries."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide import schemas
from tagtide.functions.statuses import DEFAULT_HASHTAG
from tagtide.functions.times import MINUTE
from tagtide.loads.backfill import SentimentBackfill
from tagtide.loads.catch_up import CatchUp
from tagtide.loads.post_store import PostStore
from tagtide.models.classifier import classify, train_classifier
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import SCORERS
from tagtide.operators.watchlist import Watchlist
from tagtide.plans.catalog import QUERIES
from tagtide.session import build_session
from tagtide.sources.batch_tables import MergedTable
from tagtide.sources.daily_tables import DailyTable
from tagtide.sources.sinks import ConsoleSink, FileSink, Sink
from tagtide.sources.starter_lexicon import starter_lexicon
from tagtide.sources.tables import read_table, stream_table
from tagtide.sources.topics import START_POSITIONS, Subscription, Topic, open_topic
from tagtide.streaming import processors, publishers
from tagtide.streaming.alerts import NegativeSurges
from tagtide.streaming.dashboards import LatestRows, SentimentChart, TopHashtags
from tagtide.streaming.deletes import LiveHashtagCounts, QuickDeletes
from tagtide.streaming.end_to_end import HashtagPath, SentimentPath
from tagtide.streaming.intake import (
    DeleteLanding,
    FirstDeliveries,
    OrderedFeed,
    RawQuarantine,
    RecordArchive,
    StatusLanding,
)
from tagtide.streaming.runner import REFRESH_INTERVAL, Job, StreamSettings
from tagtide.streaming.serving import HashtagSentiment, KeyedRecords
from tagtide.streaming.trends import ClosedHours, HashtagHeat, HourlyTrend, SlidingTrend
from tagtide.streaming.waves import HashtagWaves


def _minutes(text: str) -> int:
    return round(float(text) * MINUTE)


_OPTIONS = {
    "source": {
        "required": True,
        "help": "the input: a Parquet file or folder; a topic may be kafka://servers/name",
    },
    "destination": {
        "required": True,
        "help": "the output: a folder, a topic, or for plain rows 'console'",
    },
    "checkpoint": {
        "required": True,
        "help": "the folder in which the job records its progress",
    },
    "interval": {
        "default": REFRESH_INTERVAL,
        "help": "the time between batches (default: %(default)s)",
    },
    "drain": {
        "action": "store_true",
        "help": "work off the input that is there, then end",
    },
    "batch-limit": {
        "type": int,
        "help": "the most files, or Kafka messages, to take per batch",
    },
    "start": {
        "choices": START_POSITIONS,
        "default": "earliest",
        "help": "where in the topic the first run begins",
    },
    "hashtag": {
        "default": DEFAULT_HASHTAG,
        "help": "the hashtag to track, without '#' (default: %(default)s)",
    },
    "set-aside": {
        "required": True,
        "help": "the folder for deliveries that cannot be published",
    },
    "report": {
        "help": "a folder in which to keep the publisher's counts for every hour"
    },
    "lexicon": {"help": "the lexicon table (default: a small English one)"},
    "watchlist": {"required": True, "help": "the table of watched hashtags"},
    "deletes": {"required": True, "help": "the table of delete notices"},
    "commits": {
        "required": True,
        "help": "the table of the readers' recorded positions",
    },
    "model": {"required": True, "help": "the folder of the saved model"},
    "scorer": {
        "choices": SCORERS,
        "default": SCORERS[0],
        "help": "which scorer to report by",
    },
    "schema-json": {
        "default": schemas.V2_RECORD.json(),
        "help": "the messages' Spark schema as JSON text",
    },
    "wait": {
        "type": _minutes,
        "help": "the minutes for which an hour stays open after its end",
    },
    "compact-every": {
        "type": int,
        "help": "after how many batches the archive is compacted",
    },
    "limit": {"type": int, "help": "how many rows the dashboard shows"},
    "threshold": {
        "type": int,
        "help": "how many negative posts in an hour raise an alert",
    },
    "grace": {
        "type": _minutes,
        "help": "the minutes after an hour's end in which its posts are still on time",
    },
    "half-life": {
        "type": _minutes,
        "help": "the minutes in which a post's heat halves; the same for heat and show",
    },
    "gap": {"type": _minutes, "help": "the longest silence within a wave, in minutes"},
    "early": {
        "type": _minutes,
        "help": "the minutes by which a notice may precede its post",
    },
    "within": {
        "type": _minutes,
        "help": "the minutes after its arrival in which a post's deletion is quick",
    },
    "fresh": {
        "action": "store_true",
        "help": "begin a new run that ignores all earlier progress",
    },
    "raw-topic": {
        "type": open_topic,
        "help": "the raw topic (default: files in the run's folder)",
    },
    "processed-topic": {
        "type": open_topic,
        "help": "the processed topic (default: files in the run's folder)",
    },
    "data": {
        "required": True,
        "help": "the folder that holds the input tables as <name>.parquet",
    },
    "output": {
        "help": "a new folder to write the whole result to, instead of printing its first rows"
    },
}
_ALL_FILES = 2**31 - 1
_TRIGGER_OPTIONS = ("interval", "drain", "batch-limit")
_FEED_OPTIONS = ("source", "destination", "checkpoint", *_TRIGGER_OPTIONS)
_TOPIC_OPTIONS = (*_FEED_OPTIONS, "start")
_PUBLISHER_OPTIONS = (*_FEED_OPTIONS, "set-aside", "report")


@dataclass(frozen=True)
class Call:
    """A command invocation that builds job sources, sinks and settings from the parsed options."""

    spark: SparkSession
    options: argparse.Namespace

    def settings(self) -> StreamSettings:
        return StreamSettings(
            self.options.checkpoint, self.options.interval, self.options.drain
        )

    def statuses(self) -> DataFrame:
        return self._stream(self.options.source, schemas.STATUS)

    def all_new_statuses(self) -> DataFrame:
        """Stream statuses with all available files in one micro-batch, unless a batch limit is set."""
        return stream_table(
            self.spark,
            self.options.source,
            schemas.STATUS,
            self.options.batch_limit or _ALL_FILES,
        )

    def feed_lines(self) -> DataFrame:
        return self._stream(self.options.source, schemas.FEED_LINE)

    def deletes(self) -> DataFrame:
        return self._stream(self.options.deletes, schemas.DELETE_NOTICE)

    def messages(self) -> DataFrame:
        subscription = Subscription(
            self.options.checkpoint, self.options.start, self.options.batch_limit
        )
        return open_topic(self.options.source).stream(self.spark, subscription)

    def lexicon(self) -> Lexicon:
        path = self.options.lexicon
        return Lexicon(
            read_table(self.spark, path, schemas.LEXICON_ENTRY)
            if path
            else starter_lexicon(self.spark)
        )

    def watchlist(self) -> Watchlist:
        return Watchlist(
            read_table(self.spark, self.options.watchlist, schemas.WATCHED_HASHTAG)
        )

    def topic(self) -> Topic:
        return open_topic(self.options.destination)

    def sink(self) -> Sink:
        return (
            ConsoleSink()
            if self.options.destination == "console"
            else FileSink(self.options.destination)
        )

    def progress(self) -> publishers.PublisherProgress | None:
        return (
            publishers.PublisherProgress(self.spark, self.options.report)
            if self.options.report
            else None
        )

    def job(self, job_class: type) -> Any:
        """Instantiate the job for the destination, overriding parameter defaults with options of the same name."""
        option_values = {
            name: getattr(self.options, name, None)
            for name in _get_tuning_params(job_class)
        }
        overrides = {
            name: value for name, value in option_values.items() if value is not None
        }
        return job_class(self.spark, self.options.destination, **overrides)

    def _stream(self, path: str, schema: StructType) -> DataFrame:
        return stream_table(self.spark, path, schema, self.options.batch_limit)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. Its help text comes from the docstring of `described_by`."""

    described_by: object
    options: Sequence[str]
    run: Callable[[Call], Job | DataFrame | None]


# Jobs that maintain tables under their destination, with factories for the inputs to their `start` method.
_TABLE_JOBS = {
    "land-statuses": (StatusLanding, Call.feed_lines),
    "land-deletes": (DeleteLanding, Call.feed_lines),
    "order-feed": (OrderedFeed, Call.all_new_statuses),
    "first-deliveries": (FirstDeliveries, Call.statuses),
    "quarantine": (RawQuarantine, Call.messages),
    "archive": (RecordArchive, Call.messages),
    "keyed-records": (KeyedRecords, Call.messages),
    "top-hashtags": (TopHashtags, Call.messages),
    "latest-rows": (LatestRows, Call.messages),
    "sentiment-chart": (SentimentChart, Call.messages, Call.lexicon),
    "hashtag-sentiment": (HashtagSentiment, Call.messages),
    "sliding-trend": (SlidingTrend, Call.messages),
    "hourly-trend": (HourlyTrend, Call.statuses),
    "closed-hours": (ClosedHours, Call.statuses),
    "heat": (HashtagHeat, Call.statuses),
    "waves": (HashtagWaves, Call.statuses),
    "surge-alerts": (NegativeSurges, Call.statuses, Call.lexicon, Call.watchlist),
    "live-counts": (LiveHashtagCounts, Call.statuses, Call.deletes),
    "quick-deletes": (QuickDeletes, Call.statuses, Call.deletes),
}
# Jobs whose current output can be read with `show`.
_STORES = {
    "hashtag-path": HashtagPath,
    "sentiment-path": SentimentPath,
    **{name: job for name, (job, *_) in _TABLE_JOBS.items()},
    "publisher-report": publishers.PublisherProgress,
    "merge-posts": PostStore,
    "backfill": SentimentBackfill,
}


def _get_tuning_params(job_class: type) -> list[str]:
    """Return the job's constructor parameter names after the session and output directory."""
    return list(inspect.signature(job_class).parameters)[2:]


def _build_table_command(
    job_class: type,
    source: Callable[[Call], DataFrame],
    *extra_inputs: Callable[[Call], object],
) -> Command:
    def run(call: Call) -> Job:
        inputs = [factory(call) for factory in (source, *extra_inputs)]
        return call.job(job_class).start(*inputs, call.settings())

    options = _TOPIC_OPTIONS if source is Call.messages else _FEED_OPTIONS
    tuning_options = [name.replace("_", "-") for name in _get_tuning_params(job_class)]
    return Command(
        job_class,
        (*options, *[factory.__name__ for factory in extra_inputs], *tuning_options),
        run,
    )


def _publish_tracked(call: Call) -> Job:
    outputs = call.topic(), FileSink(call.options.set_aside)
    return publishers.publish_tracked(
        call.statuses(),
        *outputs,
        call.settings(),
        call.options.hashtag,
        call.progress(),
    )


def _publish_tagged(call: Call) -> Job:
    outputs = call.topic(), FileSink(call.options.set_aside)
    return publishers.publish_tagged(
        call.statuses(), *outputs, call.settings(), call.progress()
    )


def _explode(call: Call) -> Job:
    return processors.explode_hashtags(call.messages(), call.topic(), call.settings())


def _score(call: Call) -> Job:
    return processors.score_hashtags(
        call.messages(), call.lexicon(), call.topic(), call.settings()
    )


def _lowercase(call: Call) -> Job:
    return processors.lowercase_hashtags(
        call.messages(), call.sink(), call.settings(), call.options.schema_json
    )


def _report(call: Call) -> Job:
    scorer = call.options.scorer
    return processors.report_sentiment(
        call.messages(), call.lexicon(), call.sink(), call.settings(), scorer
    )


def _hashtag_path(call: Call) -> Job:
    options = call.options
    pipeline = HashtagPath(
        call.spark,
        options.destination,
        options.fresh,
        options.raw_topic,
        options.processed_topic,
    )
    return pipeline.start(call.statuses(), options.interval, options.drain)


def _sentiment_path(call: Call) -> Job:
    options = call.options
    pipeline = SentimentPath(
        call.spark, options.destination, options.fresh, options.raw_topic
    )
    return pipeline.start(
        call.statuses(),
        call.lexicon(),
        options.hashtag,
        options.interval,
        options.drain,
    )


def _merge_posts(call: Call) -> None:
    statuses = read_table(call.spark, call.options.source, schemas.STATUS)
    deletes = read_table(call.spark, call.options.deletes, schemas.DELETE_NOTICE)
    PostStore(call.spark, call.options.destination).load(statuses, deletes)


def _compact_archive(call: Call) -> DataFrame:
    archive = RecordArchive(call.spark, call.options.destination)
    archive.compact()
    return archive.inventory()


def _backfill(call: Call) -> None:
    messages = open_topic(call.options.source).read(call.spark)
    SentimentBackfill(call.spark, call.options.destination).run(
        messages, call.lexicon()
    )


def _catch_up(call: Call) -> DataFrame:
    commits = read_table(call.spark, call.options.commits, schemas.OFFSET_COMMIT)
    return CatchUp(call.spark, call.options.destination).run(
        open_topic(call.options.source).read(call.spark), commits
    )


def _train(call: Call) -> None:
    rated_posts = read_table(call.spark, call.options.source, schemas.RATED_POST)
    train_classifier(rated_posts, call.lexicon(), call.options.model)


def _classify(call: Call) -> DataFrame:
    return classify(
        call.spark.read.parquet(call.options.source), call.lexicon(), call.options.model
    )


def _show(call: Call) -> DataFrame:
    """Read a job's current output from its destination."""
    return call.job(_STORES[call.options.name]).current()


def _superseded(call: Call) -> None:
    """Print a job's obsolete table directories. A job only cleans up directories from its own run."""
    for table in _iter_merged_tables(call.job(_STORES[call.options.name])):
        for path in table.superseded():
            print(path)


def _iter_merged_tables(job: object) -> Iterator[MergedTable | DailyTable]:
    for attribute in vars(job).values():
        if isinstance(attribute, MergedTable | DailyTable):
            yield attribute
        elif type(attribute) in _STORES.values():
            yield from _iter_merged_tables(attribute)


def _query(call: Call) -> DataFrame:
    """Run a predefined query against a directory of input tables."""
    query = QUERIES[call.options.name]
    query_kwargs = (
        {"hashtag": call.options.hashtag}
        if "hashtag" in inspect.signature(query).parameters
        else {}
    )
    return query(call.spark, call.options.data, **query_kwargs)


COMMANDS = {
    "hashtag-path": Command(
        HashtagPath,
        (
            "source",
            "destination",
            "fresh",
            "raw-topic",
            "processed-topic",
            *_TRIGGER_OPTIONS,
        ),
        _hashtag_path,
    ),
    "sentiment-path": Command(
        SentimentPath,
        (
            "source",
            "destination",
            "hashtag",
            "lexicon",
            "fresh",
            "raw-topic",
            *_TRIGGER_OPTIONS,
        ),
        _sentiment_path,
    ),
    "publish-tracked": Command(
        publishers.publish_tracked, (*_PUBLISHER_OPTIONS, "hashtag"), _publish_tracked
    ),
    "publish-tagged": Command(
        publishers.publish_tagged, _PUBLISHER_OPTIONS, _publish_tagged
    ),
    "explode": Command(processors.explode_hashtags, _TOPIC_OPTIONS, _explode),
    "score": Command(processors.score_hashtags, (*_TOPIC_OPTIONS, "lexicon"), _score),
    "lowercase": Command(
        processors.lowercase_hashtags, (*_TOPIC_OPTIONS, "schema-json"), _lowercase
    ),
    "report": Command(
        processors.report_sentiment, (*_TOPIC_OPTIONS, "lexicon", "scorer"), _report
    ),
    **{name: _build_table_command(*job_spec) for name, job_spec in _TABLE_JOBS.items()},
    "merge-posts": Command(
        PostStore.load, ("source", "deletes", "destination"), _merge_posts
    ),
    "compact-archive": Command(
        RecordArchive.compact, ("destination", "output"), _compact_archive
    ),
    "backfill": Command(
        SentimentBackfill, ("source", "destination", "lexicon"), _backfill
    ),
    "catch-up": Command(
        CatchUp, ("source", "commits", "destination", "output"), _catch_up
    ),
    "train": Command(train_classifier, ("source", "model", "lexicon"), _train),
    "classify": Command(classify, ("source", "model", "lexicon", "output"), _classify),
    "show": Command(_show, ("destination", "half-life", "output"), _show),
    "superseded": Command(_superseded, ("destination",), _superseded),
    "query": Command(_query, ("data", "hashtag", "output"), _query),
}


def _get_help_summary(obj: object) -> str:
    """Return the first line of the object's docstring, with `%` escaped for argparse."""
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Hashtag and sentiment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = _get_help_summary(command.described_by)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        for option in command.options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    query_help = "\n".join(
        f"{name}: {_get_help_summary(query)}" for name, query in QUERIES.items()
    )
    subparsers.choices["query"].add_argument(
        "name", choices=QUERIES, metavar="NAME", help=query_help
    )
    for name in ("show", "superseded"):
        subparsers.choices[name].add_argument(
            "name", choices=_STORES, metavar="JOB", help="\n".join(_STORES)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tagtide {options.command}"
    )
    result = COMMANDS[options.command].run(Call(spark, options))
    if isinstance(result, Job):
        result.wait()
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(50, truncate=80)

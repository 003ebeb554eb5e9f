"""Scratch environment for the one-off job runs of predefined queries."""

from pyspark.sql import SparkSession

from tagtide.sources.sinks import FileSink
from tagtide.sources.topics import FileTopic
from tagtide.streaming.runner import StreamSettings
from tagtide.workspace import new_scratch_path


class TrialRun:
    """A new shared scratch directory with a topic, a sink and settings that stop a stream once its input is drained."""

    def __init__(self, spark: SparkSession, job_name: str):
        self.folder = new_scratch_path(spark, job_name)
        self.settings = StreamSettings(f"{self.folder}/progress", drain=True)
        self.topic = FileTopic(f"{self.folder}/topic")
        self.sink = FileSink(f"{self.folder}/sink")

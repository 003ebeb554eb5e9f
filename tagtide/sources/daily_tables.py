"""A day-partitioned table that compacts many small loads into a few files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.functions.times import utc_day
from tagtide.sources.batch_tables import AppendTable, RetentionCleaner
from tagtide.sources.files import Location
from tagtide.sources.tables import empty_dataframe


class DailyTable:
    """A table partitioned by the UTC day of `time_column`. Batches land in `loads` and are compacted into `compacted`.

    A compaction rewrites the partitions that received rows since the previous one and uses its latest load's batch ID.
    It commits atomically, so every row is visible exactly once at all times: either in the latest compaction
    of its partition or in a later load.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._time_column = time_column
        schema_with_day = StructType([*schema]).add("day", "date")
        self._loads = AppendTable(
            spark, f"{path}/loads", schema_with_day, partition_by=["day"]
        )
        self._compacted = AppendTable(
            spark, f"{path}/compacted", schema_with_day, partition_by=["day"]
        )
        self._expiry = RetentionCleaner()

    def next_batch(self) -> int:
        """Return the batch ID for the next load."""
        return max(self._loads.next_batch(), self._compacted.next_batch())

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the given load unless it is already committed or compacted."""
        self._expiry.remove_due()
        if batch_id >= self._compacted.next_batch() and self._loads.commit(
            self._with_day(df), batch_id
        ):
            self._expiry.wrote(self._loads.folder(batch_id))

    def compact(self) -> None:
        """Compact the day partitions that have new loads, leaving other partitions untouched."""
        compacted_dirs, load_ids = self._layout()
        if not load_ids:
            return
        new_partitions = [
            entry
            for load_id in load_ids
            for entry in self._days_in(self._loads.folder(load_id)).items()
        ]
        previous_dirs = [
            compacted_dirs[day] for day in dict(new_partitions) if day in compacted_dirs
        ]
        df = self._with_day(
            self._read([*previous_dirs, *(folder for _, folder in new_partitions)])
        )
        # Rebalancing coalesces a small partition into one file and splits a large one into files of the advisory size.
        if self._compacted.commit(df.hint("rebalance", "day"), load_ids[-1]):
            self._expiry.wrote(
                *self._days_in(self._compacted.folder(load_ids[-1])).values()
            )
            self._expiry.supersede(*previous_dirs, *map(self._loads.folder, load_ids))
        self._expiry.remove_due()

    def read(self, day: date | None = None) -> DataFrame:
        """Read the current table. If `day` is given, only that partition's files are opened."""
        compacted_dirs, load_ids = self._layout()
        listings = [
            compacted_dirs,
            *(self._days_in(self._loads.folder(load_id)) for load_id in load_ids),
        ]
        return self._read(
            [
                loc
                for days in listings
                for name, loc in days.items()
                if day is None or name == f"day={day}"
            ]
        )

    def superseded(self) -> list[str]:
        """Return the directories that a later compaction has superseded."""
        compaction_ids, seen_days, folders = self._compacted.batches(), set(), []
        for batch_id in reversed(compaction_ids):
            day_dirs = self._days_in(self._compacted.folder(batch_id))
            folders += [day_dirs[name] for name in seen_days.intersection(day_dirs)]
            seen_days.update(day_dirs)
        folders += [
            self._loads.folder(load_id)
            for load_id in self._loads.batches()
            if load_id <= max(compaction_ids, default=-1)
        ]
        return sorted(folder.path for folder in folders)

    def _layout(self) -> tuple[dict[str, Location], list[int]]:
        """Return the latest compacted directory for each day and the IDs of the loads since the last compaction."""
        compaction_ids = self._compacted.batches()
        latest_dirs = {}
        for batch_id in compaction_ids:
            latest_dirs |= self._days_in(self._compacted.folder(batch_id))
        last_compacted_id = max(compaction_ids, default=-1)
        return latest_dirs, [
            load_id for load_id in self._loads.batches() if load_id > last_compacted_id
        ]

    def _days_in(self, batch_dir: Location) -> dict[str, Location]:
        return {
            name: Location(self.spark, f"{batch_dir.path}/{name}")
            for name in batch_dir.names()
            if name.startswith("day=")
        }

    def _read(self, folders: list[Location]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[folder.path for folder in folders]
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc_day(self._time_column))

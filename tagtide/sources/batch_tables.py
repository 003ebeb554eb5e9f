"""Single-writer Parquet tables that are maintained incrementally, with one `batch=<n>` directory per batch.

Each batch is written to a hidden staging directory and then renamed into place. Commits are therefore
atomic and idempotent: a batch retried after a failure is skipped if its directory exists. Like Spark's
streaming checkpoints, this requires a file system with atomic renames.
"""

import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagtide.sources.files import Location
from tagtide.sources.key_ranges import compute_covering_ranges, in_ranges
from tagtide.sources.tables import empty_dataframe, read_table
from tagtide.workspace import checkpoint, consume

Transform = Callable[[DataFrame], DataFrame]
WriteFunction = Callable[[DataFrame, str], None]
BatchHandler = Callable[[DataFrame, int], object]

_BATCH_PREFIX = "batch="


class AppendTable:
    """An append-only table holding the rows of all batches. Any Parquet reader can read its directory directly."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = Location(self.spark, self.path).names()
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 for a new table."""
        return max(self.batches(), default=-1) + 1

    def folder(self, batch_id: int) -> Location:
        return Location(self.spark, f"{self.path}/{_BATCH_PREFIX}{batch_id}")

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Write `df` as the given batch unless it is already committed. Return whether it was written."""
        write_fn = make_file_writer(partitionBy=self._partition_by or None)
        return write_batch_if_absent(
            df.select(self.schema.names), batch_id, self.path, write_fn
        )

    def read(self) -> DataFrame:
        """Read the current table, which is empty until the first batch is committed."""
        if not Location(self.spark, self.path).exists():
            return empty_dataframe(self.spark, self.schema)
        return read_table(self.spark, self.path, self.schema)

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the rows of the given batches."""
        if not batch_ids:
            return empty_dataframe(self.spark, self.schema)
        paths = [self.folder(batch_id).path for batch_id in batch_ids]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )


class RetentionCleaner:
    """Deletes superseded directories written by this run, after a retention period that lets readers finish.

    Output from other runs is never deleted. Tables list it in `superseded` for the storage's own retention policy.
    """

    RETENTION_SECONDS = 900.0

    def __init__(self):
        self._own: set[str] = set()
        self._superseded: deque[tuple[float, Location]] = deque()

    def wrote(self, *folders: Location) -> None:
        self._own.update(folder.path for folder in folders)

    def supersede(self, *folders: Location) -> None:
        self._superseded.extend(
            (time.monotonic(), folder) for folder in folders if folder.path in self._own
        )
        self._own.difference_update(folder.path for folder in folders)

    def remove_due(self) -> None:
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= self.RETENTION_SECONDS
        ):
            self._superseded.popleft()[1].remove()


class MergedTable(AppendTable):
    """A keyed merge-on-read table. Each batch writes only its changes, and `merge` reduces them to one row per key.

    Batch IDs must be consecutive from 0, and each batch must already be merged. To limit read amplification,
    every 8th batch compacts the previous 7, every 64th the previous 63, and so on. Each row is therefore
    rewritten a logarithmic number of times, avoiding a full table rewrite on every batch.

    For key lookups, set `sorted_by` to the bigint key columns. The table is then sorted and written in small pages.
    """

    FAN_IN = 8
    PAGE_ROWS = 2_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Transform,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.merge = merge
        self._sorted_by = list(sorted_by)
        self._expiry = RetentionCleaner()

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        self._expiry.remove_due()
        to_compact = [
            part
            for part in self._parts(batch_id - 1)
            if part > batch_id - self._span(batch_id)
        ]
        options = {}
        if to_compact:
            df = self.merge(
                self.read_batches(*to_compact).unionByName(df.select(self.schema.names))
            )
        if self._sorted_by:
            df = (
                df.orderBy(self._sorted_by)
                if to_compact
                else df.sortWithinPartitions(self._sorted_by)
            )
            options = {"parquet.page.row.count.limit": self.PAGE_ROWS}
        written = write_batch_if_absent(
            df.select(self.schema.names),
            batch_id,
            self.path,
            make_file_writer(**options),
        )
        if written:
            self._expiry.wrote(self.folder(batch_id))
            self._expiry.supersede(*map(self.folder, to_compact))
        return written

    def merge_in(self, df: DataFrame, batch_id: int) -> None:
        """Merge any rows with duplicate keys, then commit the batch."""
        self.commit(self.merge(df), batch_id)

    def read(
        self, through: int | None = None, key_filter: Transform | None = None
    ) -> DataFrame:
        """Read the table as of batch `through` (default: latest), applying `key_filter` before the merge."""
        parts = self._parts(self.next_batch() - 1 if through is None else through)
        df = self.read_batches(*parts)
        if parts and key_filter:
            df = key_filter(df)
        return self.merge(df).select(self.schema.names) if len(parts) > 1 else df

    def lookup(self, keys_df: DataFrame, through: int) -> DataFrame:
        """Return the rows for the given keys as of batch `through`."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            checkpointed_keys_df = checkpoint(keys_df)
            return self.pruned(df, checkpointed_keys_df).join(
                checkpointed_keys_df, keys_df.columns, "semi"
            )

        return self.read(through, filter_by_keys)

    def pruned(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Push key range predicates down to the scan so that Parquet can use its statistics to skip other pages.

        For keys that increase over time, such as post ids and hours, new keys form one range and each old key costs a page.
        """
        for col_name in set(self._sorted_by) & set(keys_df.columns):
            df = df.filter(
                in_ranges(col_name, compute_covering_ranges(keys_df, col_name))
            )
        return df

    def superseded(self) -> list[str]:
        """Return the directories that are no longer needed for reads or for a retry of the latest batch."""
        batch_ids = self.batches()
        required_ids = {
            part
            for batch_id in batch_ids[-1:]
            for part in self._parts(batch_id) + self._parts(batch_id - 1)
        }
        return [
            self.folder(batch_id).path
            for batch_id in batch_ids
            if batch_id not in required_ids
        ]

    def _span(self, batch_id: int) -> int:
        """Return the number of consecutive batches, ending at `batch_id`, that its directory covers."""
        span = 1
        while (batch_id + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return span

    def _parts(self, batch_id: int) -> list[int]:
        parts = []
        while batch_id >= 0:
            parts.append(batch_id)
            batch_id -= self._span(batch_id)
        return parts


class SnapshotTable(MergedTable):
    """A small table, such as a top ten, for which every batch writes a full snapshot."""

    def _span(self, batch_id: int) -> int:
        return batch_id + 1


def write_batch_if_absent(
    df: DataFrame, batch_id: int, path: str, write_fn: WriteFunction
) -> bool:
    """Write `df` to its batch directory under `path` unless that already exists. Return whether it was written."""
    batch_dir = Location(df.sparkSession, f"{path}/{_BATCH_PREFIX}{batch_id}")
    if batch_dir.exists():
        consume(df)
        return False
    staging_dir = Location(df.sparkSession, f"{path}/_incoming/{uuid.uuid4().hex}")
    write_fn(df, staging_dir.path)
    staging_dir.rename_to(batch_dir)
    return True


def make_file_writer(file_format: str = "parquet", **options: object) -> WriteFunction:
    """Return a function that writes a DataFrame to a new directory, passing `options` to `DataFrameWriter.save`."""
    return lambda df, path: df.write.save(path, file_format, **options)


def merge_by_sum(*key_cols: str) -> Transform:
    """Return a merge function that sums the non-key columns per key and drops keys whose sums are all zero."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key_cols]
        totals_df = df.groupBy(*key_cols).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )
        return totals_df.filter(reduce(or_, [col(name) != 0 for name in value_cols]))

    return merge

"""Factories for small test inputs. All posts, accounts and malformed messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tagtide.schemas import TABLES

START = datetime(2025, 3, 3, tzinfo=UTC)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`, which is a Monday."""
    return START + timedelta(**offset)


def make_status(delivery_id: int, tags: list | None = None, **overrides) -> dict:
    """Build a status row whose post `id` defaults to `delivery_id`."""
    return {
        "delivery_id": delivery_id,
        "received_at": time_at(seconds=delivery_id),
        "id": delivery_id,
        "created_at": time_at(seconds=delivery_id),
        "account_id": 1,
        "account": {
            "username": "ann",
            "acct": "ann@one.example",
            "display_name": "Ann",
        },
        "tags": None if tags is None else [{"name": name} for name in tags],
        "content": "<p>good</p>",
        **overrides,
    }


def make_message(
    offset: int, value: dict | bytes | None, partition: int = 0, **overrides
) -> dict:
    """Build a message row, serializing a dict value as JSON and passing other values through."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": START,
        "msg_value": payload,
        **overrides,
    }


def make_lexicon_entry(
    word: str,
    kind: str = "word",
    polarity: float = 0.0,
    intensity: float = 1.0,
    **overrides: float,
) -> dict:
    scores = {
        "subjectivity": abs(polarity),
        "valence": round(3 * polarity, 2),
        **overrides,
    }
    return {
        "w": word,
        "kind": kind,
        "polarity": polarity,
        "intensity": intensity,
        **scores,
    }


LEXICON = [
    make_lexicon_entry("good", polarity=0.7),
    make_lexicon_entry("bad", polarity=-0.6),
    make_lexicon_entry("awful", polarity=-1.0),
    make_lexicon_entry("okay", polarity=0.1),
    make_lexicon_entry("meh", polarity=-0.1),
    make_lexicon_entry("plain", subjectivity=0.2),
    make_lexicon_entry("über", polarity=0.33),
    make_lexicon_entry("o", polarity=0.21),
    make_lexicon_entry("very", "intensifier", intensity=1.5),
    make_lexicon_entry("quite", "intensifier", intensity=1.0),
    make_lexicon_entry("barely", "intensifier", intensity=0.3),
    make_lexicon_entry("not", "negation"),
    make_lexicon_entry("isn't", "negation"),
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append rows to a table as a new Parquet part file and return the table path."""
    table_path = data_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    staging_path = table_path / "_unfinished"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    staging_path.rename(
        table_path / f"part-{len(list(table_path.glob('part-*')))}.parquet"
    )
    return str(table_path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables and return the directory. The lexicon defaults to `LEXICON`, other tables to empty."""
    for table_name in TABLES:
        add_file(
            data_dir,
            table_name,
            tables.get(table_name, LEXICON if table_name == "lexicon" else []),
        )
    return str(data_dir)


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()

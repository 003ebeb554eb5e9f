"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [
    "an",
    "ber",
    "cho",
    "da",
    "el",
    "fi",
    "gor",
    "hu",
    "in",
    "ké",
    "lo",
    "mar",
    "ne",
    "or",
    "pa",
    "ti",
]
_COMMON_WORDS = ["the", "of", "and", "to", "in", "a"]

# Edge cases for what counts as a word, a letter or a line.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "one  TWO",
    "É É é\u00a0é\u2003é\x1cé\x85é",
    "🙂 nul\0inside 🙂\r\n🙂 nul\0inside 🙂\r\n\n\n",
]


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def prose(seed: int, words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    rng, parts = random.Random(seed), []
    for position in range(1, words + 1):
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        separator = (
            ".\n"
            if position % 30 == 0
            else ". " if position % 10 == 0 or position == words else " "
        )
        parts.append((word.capitalize() if position % 10 == 1 else word) + separator)
    return "".join(parts).strip()


def rows_by_id(df: DataFrame) -> dict:
    """Return the rows as dictionaries keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    indexed_rows = {row[df.columns[0]]: row for row in rows}
    assert len(indexed_rows) == len(rows)
    return indexed_rows

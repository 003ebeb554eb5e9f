"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tagtide.llm import packing, quality_classifier, queries, secret_scan, simhash
from tagtide.llm.words import word_count
from tagtide.session import build_session
from tagtide.workspace import new_scratch_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted to the labels in `sf_dir`. Uses only the text, treating null as empty."""
    return quality_classifier.drop_low_quality(
        docs, queries.fit_corpus_quality_model(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest ID. Null and empty texts form one group; null IDs are dropped."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept; those with no secrets or no text are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet source targets. Null counts as a source; drop rows with no words or ID."""
    return queries.build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, splitting only those over the sequence length. Null or empty text has size zero.

    The only remaining duplicates are identical texts, such as upsampled documents. They never share a sequence.
    """
    items = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        xxhash64("text").alias("cluster"),
    )
    return packing.pack_best_fit(items)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each result under a new `output_dir`, which defaults to a shared scratch location."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("tagtide corpus pipeline"), options.data, options.output)


if __name__ == "__main__":
    main()

"""Predefined corpus queries. Each applies one operator with production settings to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tagtide.llm import (
    chat,
    mixing,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    url_filter,
    warc,
)
from tagtide.llm.words import word_count
from tagtide.sources.tables import repartition_if_small
from tagtide.workspace import new_scratch_path

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for CPU-heavy text processing, repartitioning so that even a single row group uses all cores."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"),
        f"{data_dir}/documents.parquet",
        ["doc_id"],
    )


def fit_corpus_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the 25% held out for testing."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality_classifier.train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per document."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, then read back each record's metadata."""
    index = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = warc.read_records(index)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and matching rule, and the verdict from that rule or the language models."""
    return url_filter.judge_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return build_training_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    scored = quality_classifier.score_quality(
        documents(spark, data_dir), fit_corpus_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, with the minimum id and size of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of secrets that match known patterns, plus the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document placements in 2,048-word sequences, each with at most three sources and no near duplicates."""
    docs = documents(spark, data_dir).select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        simhash.fingerprint(col("text")).alias("fingerprint"),
    )
    return packing.pack_best_fit(
        simhash.with_components(docs).withColumnRenamed("component_id", "cluster")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose id is a multiple of 100.

    The probe count targets a recall of 0.98 so that recall stays above 0.9 even for small query sets.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return index.search(
        vectors.filter(col("vec_id") % 100 == 0), index.probes_for(recall=0.98)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and removed-line counts, and whether it passes the rules."""
    return quality_rules.assess_documents(
        documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, parse it back, and hash each conversation's turns and the text selected by its loss mask.

    Partial SHA-256 digests cannot be merged, so unlike the formatter, this audit concatenates a conversation's parts.
    """
    turns = chat.parse_turns(col("text"))
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_part = struct(
        "part",
        array_join("lines", "").alias("turns"),
        array_join(chat.extract_loss_texts(col("text"), col("loss_spans")), "").alias(
            "loss"
        ),
    )
    loss_text = array_join("parts.loss", "")
    return (
        chat.format_chats(events)
        .withColumn("lines", lines)
        .groupBy("conv_id")
        .agg(
            F.sum(size("lines")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            sort_array(collect_list(parsed_part)).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))

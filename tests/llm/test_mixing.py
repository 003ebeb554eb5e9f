"""Test source mixing against pure-Python reference implementations of water-filling and fair queueing."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from tagtide.llm import queries
from tagtide.llm.mixing import mix_sources, named_weights
from tagtide.session import session_defaults
from tests.comparing import sorted_rows
from tests.llm.corpus import rows_by_id, make_df
from tests.rows import read_rows

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if shares[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(usage: dict, docs: list[dict]) -> None:
    doc_sizes = {
        doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in docs
    }
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
        max_doc_sizes[doc["source"]] = max(
            max_doc_sizes[doc["source"]], doc_sizes[doc["doc_id"]]
        )
        sampled_words[doc["source"]] += usage[doc["doc_id"]]["taken"]
    targets = reference_targets(source_sizes)
    assert (
        len(usage) == len(docs)
        and sampled_words.total() <= 1.5 * source_sizes.total() + 1
    )
    for doc in docs:
        row = usage[doc["doc_id"]]
        size = doc_sizes[doc["doc_id"]]
        assert (row["size"], row["source_size"]) == (size, source_sizes[doc["source"]])
        assert row["target"] == pytest.approx(targets[doc["source"]]) and row[
            "taken"
        ] in (0, size, 2 * size)
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )


def test_typical_corpus_meets_targets(spark, typical_dir):
    assert_meets_targets(
        rows_by_id(queries.source_mix(spark, typical_dir)),
        read_rows(typical_dir, "documents"),
    )


def test_edge_case_sources_meet_targets(spark, no_broadcast):
    sources = ["hot"] * 6 + [None, None, "", "Z", "é", "\uffff", "🙂"]
    rows = [
        (n, sources[n % len(sources)], "w\u00a0w\t" * (1 + n % 5)) for n in range(400)
    ]
    rows += [
        (400, "wordless", None),
        (401, "wordless", " "),
        (402, "hot", ""),
        (403, "tiny", "w"),
    ]
    usage = rows_by_id(
        queries.build_training_mix(
            make_df(spark, SOURCED_DOCUMENT_SCHEMA, rows)
        ).usage()
    )
    assert_meets_targets(
        usage, [dict(zip(("doc_id", "source", "text"), row)) for row in rows]
    )


def test_schedule_matches_fair_queueing_regardless_of_partitioning(spark):
    docs = make_df(
        spark,
        SOURCED_DOCUMENT_SCHEMA,
        [(n, "ab"[n % 3 == 0], "w " * (1 + n % 4)) for n in range(240)],
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = mix_sources(
            docs.repartition(5),
            named_weights({"a": 1, "b": 3}),
            budget_share=0.8,
            max_epochs=2,
            seed=9,
        )
        schedule = sorted_rows(
            mix.schedule.select("position", "doc_id", "epoch", "source", "size")
        )

    candidates = docs.withColumn("epoch", explode(lit([1, 2])))
    candidates = sorted_rows(
        candidates.select(
            "source", "epoch", xxhash64("doc_id", "epoch", lit(9)), "doc_id"
        )
    )
    queued_words, queue = Counter(), []
    for source, epoch, _, doc_id in candidates:
        share = {"a": 0.25, "b": 0.75}[source]
        if queued_words[source] < share * 480:
            queued_words[source] += 1 + doc_id % 4
            queue.append(
                (queued_words[source] / share, doc_id, epoch, source, 1 + doc_id % 4)
            )
    queue.sort()
    expected = [
        entry[1:]
        for entry, total_words in zip(queue, accumulate(entry[-1] for entry in queue))
        if total_words <= 480
    ]
    assert schedule == [
        (position, *entry) for position, entry in enumerate(expected, 1)
    ]
    assert all(
        abs(imbalance) <= 16
        for imbalance in accumulate(
            3 * size if s == "a" else -size for *_, s, size in schedule
        )
    )


def test_documents_repeat_as_scheduled_and_preserve_input_columns(spark):
    long_text = "w " * 200_000
    rows = [(1, None, long_text)] * 2 + [
        (None, "a", "w"),
        (2, "a", "w"),
        (3, "unwanted", "w"),
        (4, "a", None),
    ]
    docs = make_df(
        spark,
        f"{SOURCED_DOCUMENT_SCHEMA}, size string, position string",
        [(*row, "own", "own") for row in rows],
    )
    mix = mix_sources(
        docs, named_weights({None: 1, "a": 1}), budget_share=9, max_epochs=2
    )
    assert (
        sorted_rows(mix.documents())
        == [(1, None, long_text, "own", "own")] * 2 + [(2, "a", "w", "own", "own")] * 2
    )
    assert sorted_rows(mix.documents("position").select("position")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert sorted_rows(mix.targets) == [
        (None, 200_000, 1.0, 400_000.0),
        ("a", 1, 1.0, 2.0),
        ("unwanted", 1, 0.0, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]], ids=["no rows", "no words"])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = queries.build_training_mix(make_df(spark, SOURCED_DOCUMENT_SCHEMA, rows))
    assert (
        sorted_rows(mix.usage()) == [(1, 0, 0, 0.0, 0, "a", 0)] * len(rows)
        and sorted_rows(mix.documents()) == []
    )

"""Test line-level cleaning on hand-written cases and quality metrics against a reference. Junk lines are synthetic."""

import random
import re
from collections import Counter
from statistics import fmean

from tagtide.llm import queries
from tagtide.llm.quality_rules import assess_documents, clean_documents
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    rows_by_id,
    documents,
    prose,
    make_df,
)
from tests.rows import read_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_corpus_metrics_match_reference_and_verdicts_agree_with_labels(
    spark, typical_dir
):
    verdicts = rows_by_id(queries.rule_verdicts(spark, typical_dir))
    assert {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in verdicts.items()
    } == {
        row["doc_id"]: reference_metrics(row["text"])
        for row in read_rows(typical_dir, "documents")
    }
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.values())
    labels = [
        row
        for row in read_rows(typical_dir, "labels")
        if not verdicts[row["doc_id"]]["base_failed"]
    ]
    for quality in (0, 1):
        assert (
            fmean(
                verdicts[row["doc_id"]]["kept"] == quality
                for row in labels
                if row["quality"] == quality
            )
            > 0.95
        )


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng, fragments = random.Random(1), ["a ", "é ", "\n", "#|\r"]
    random_texts = [
        "".join(rng.choices(fragments, [9, 2, 2, 1], k=rng.randrange(90)))
        for _ in range(300)
    ]
    repeated_prefix_text = f"{prose(2, 90_000)} {prose(2, 30)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        prose(1, 19),
        prose(1, 20),
        repeated_prefix_text,
    ]
    metrics_df = assess_documents(documents(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert sorted_rows(metrics_df) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    lines = [
        ("Home | Shop | Blog | Contact.", False),
        ("Back to top.", False),
        (prose(3, 300), True),
        ("", True),
        ("He asked: “Is a | b a pipe?”", True),
        ("He asked: “Is a | b a pipe?”", False),
        ("This site uses cookies.", False),
        ("Sale sale sale sale now.", False),
        ("It was very very good.", True),
        ("", True),
        ("Call us today. 555 0100", True),
        ("これは文です。", True),
        ("cheap watches best price", False),
        ("BUY!! IT!! NOW!!", False),
        ("win$$$ big*** today.", False),
    ]
    docs_df = documents(spark, ["\n".join(line for line, _ in lines)])
    assert sorted_rows(clean_documents(docs_df)) == [
        (0, "\n".join(line for line, is_kept in lines if is_kept))
    ]
    counts_df = assess_documents(docs_df).select(
        "n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"
    )
    assert sorted_rows(counts_df) == [(2, 3, 3)]


def test_rejects_document_when_cleaning_removes_more_than_half_its_text(spark):
    clean_text = prose(4, 40)
    texts = [
        clean_text + "\n" + "x" * (len("".join(clean_text.split())) + extra)
        for extra in (0, 1)
    ]
    assert sorted_rows(
        assess_documents(documents(spark, texts)).select("doc_id", "kept")
    ) == [(0, True), (1, False)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    clean_text = prose(5, 40)
    rows = [(None, f"Menu\n{clean_text}", 0, "own", "own")] * 2 + [
        (1, None, None, None, None)
    ]
    docs_df = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, n_chars bigint, kept string, clean_text string",
        rows,
    )
    assert (
        sorted_rows(clean_documents(docs_df))
        == [(None, clean_text, len(clean_text), "own", "own")] * 2
    )
    assert sorted_rows(assess_documents(docs_df).select("kept", "clean_text")) == [
        (False, None),
        (True, "own"),
        (True, "own"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        sorted_rows(assess_documents(documents(spark, [])))
        == sorted_rows(clean_documents(documents(spark, [])))
        == []
    )

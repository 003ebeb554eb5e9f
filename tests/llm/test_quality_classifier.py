"""Tests for the quality classifier, evaluated on held-out labels. The low-quality texts are synthetic."""

import zlib
from statistics import fmean

import numpy as np
import pytest

from tagtide.llm import queries
from tagtide.llm.quality_classifier import (
    FtrlParams,
    NgramFeatures,
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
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

LABEL_SCHEMA = "doc_id bigint, quality int"


def shouted(seed: int, words: int) -> str:
    return prose(seed, words).upper().replace(" ", "!! ")


TEXTS = [(prose if doc_id % 2 else shouted)(doc_id, 60) for doc_id in range(80)]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(80)]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        documents(spark, TEXTS), make_df(spark, LABEL_SCHEMA, LABELS), shard_examples=30
    )


def test_classifies_held_out_documents_accurately(spark, typical_dir):
    scored = rows_by_id(queries.quality_scores(spark, typical_dir))
    assert sorted(scored) == sorted(
        row["doc_id"] for row in read_rows(typical_dir, "documents")
    )
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        label
        for label in read_rows(typical_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predictions = [
            scored[label["doc_id"]]["predicted"]
            for label in held_out
            if label["quality"] == quality
        ]
        assert fmean(predicted == quality for predicted in predictions) > 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [
        (doc_id, quality)
        for doc_id, quality in LABELS
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABEL_SCHEMA, held_out).write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        held_out
        and not queries.fit_corpus_quality_model(spark, str(tmp_path)).weights.any()
    )


def test_ftrl_updates_match_hand_computed_weights():
    example = ((np.array([0, 1]), np.array([1.0, 0.1])), 1)
    epoch1_weights = FtrlParams(alpha=1, beta=1, l1=0.1, l2=0, epochs=1).fit(
        [example], 3
    )
    assert epoch1_weights == pytest.approx([(0.5 - 0.1) / (1 + 0.5), 0, 0])

    gradient = 1 / (1 + np.exp(-epoch1_weights[0])) - 1
    norm = np.hypot(0.5, gradient)
    epoch2_weights = FtrlParams(alpha=1, beta=1, l1=0.1, l2=0, epochs=2).fit(
        [example], 3
    )
    assert epoch2_weights == pytest.approx(
        [(0.5 - gradient + (norm - 0.5) * epoch1_weights[0] - 0.1) / (1 + norm), 0, 0]
    )


def test_ngram_features_are_order_sensitive_and_l2_normalised():
    features = NgramFeatures()
    assert set(features.of(b"dog bit man")[0]) != set(features.of(b"man bit dog")[0])
    assert [
        np.linalg.norm(features.of(prose(1, n).encode())[1][:-1]) for n in (1, 5_000)
    ] == pytest.approx([1, 1])


def test_scoring_does_not_truncate_long_text(spark, model):
    texts = [prose(100, 2_000), prose(100, 2_000) + shouted(101, 100_000)]
    assert sorted_rows(
        score_quality(documents(spark, texts), model).select("doc_id", "predicted")
    ) == [(0, 1), (1, 0)]


def test_scores_edge_case_texts_independently_of_other_columns(spark, model):
    rows = [(None, text, "own") for text in EDGE_CASE_TEXTS] + [
        (1, text, None) for text in EDGE_CASE_TEXTS
    ]
    scored_df = score_quality(
        make_df(spark, f"{DOCUMENT_SCHEMA}, score string", rows), model
    )
    scores = sorted_rows(scored_df.select("text", "score"))
    assert (
        scored_df.columns == ["doc_id", "text", "score", "predicted"]
        and scores[::2] == scores[1::2]
    )
    assert (
        all(0 < score < 1 for _, score in scores)
        and dict(scores)[None] == dict(scores)[""]
    )


def test_drop_low_quality_leaves_high_quality_rows_unchanged(spark, model):
    rows = [
        (1, prose(200, 40), "own"),
        (1, prose(200, 40), "own"),
        (2, shouted(201, 40), "own"),
    ]
    assert (
        sorted_rows(
            drop_low_quality(
                make_df(spark, f"{DOCUMENT_SCHEMA}, score string", rows), model
            )
        )
        == rows[:2]
    )


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            *reversed(list(enumerate(TEXTS))),
            (0, TEXTS[0]),
            (None, "x"),
            (90, "y"),
            (91, "z"),
        ],
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [*LABELS, *LABELS[:9], (None, 1), (90, None), (91, 0), (91, 1), (92, 1)],
    )
    assert np.array_equal(
        train_quality_model(
            docs_df.repartition(3), labels_df, shard_examples=30
        ).weights,
        model.weights,
    )


def test_reloaded_model_returns_same_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    docs_df = documents(spark, TEXTS[:4])
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    assert sorted_rows(score_quality(docs_df, loaded_model)) == sorted_rows(
        score_quality(docs_df, model)
    )


def test_max_examples_limits_training_sample(spark):
    assert (
        train_quality_model(
            documents(spark, TEXTS),
            make_df(spark, LABEL_SCHEMA, LABELS),
            max_examples=7,
        ).example_count
        == 7
    )


def test_untrained_model_drops_no_documents(spark):
    untrained_model = train_quality_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert sorted_rows(score_quality(documents(spark, ["a"]), untrained_model)) == [
        (0, "a", 0.5, 0)
    ]
    assert sorted_rows(drop_low_quality(documents(spark, ["a"]), untrained_model)) == [
        (0, "a")
    ]
    assert sorted_rows(score_quality(documents(spark, []), untrained_model)) == []

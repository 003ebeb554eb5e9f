"""Evaluate the models on held-out posts or on synthetic data with known structure."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, product
from statistics import fmean
from string import ascii_lowercase

import pytest

from tagtide import schemas
from tagtide.functions.scores import LABELS
from tagtide.models.classifier import classify, train_classifier
from tagtide.models.discussions import NO_TOPIC
from tagtide.models.ratings import learn_lexicon_entries
from tagtide.operators.lexicon import Lexicon
from tagtide.operators.sentiment import score_content
from tagtide.plans import learning
from tests import plain
from tests.comparing import sorted_rows
from tests.rows import (
    LEXICON,
    time_at,
    make_input_df,
    read_rows,
    make_status,
    write_tables,
)


def make_rated_posts(*posts):
    """Build rated post rows from (content, rating, held_out) tuples."""
    return [
        dict(zip(schemas.RATED_POST.names, (post_id, *post)))
        for post_id, post in enumerate(posts)
    ]


def test_classifier_outperforms_majority_class_and_lexicon_baselines(spark, data_root):
    posts = {
        row["post_id"]: row for row in read_rows(data_root / "sf0.1", "rated_posts")
    }
    rows = sorted_rows(
        learning.train_sentiment_classifier(spark, str(data_root / "sf0.1"))
    )
    assert [row[0] for row in rows] == sorted(
        post_id for post_id, post in posts.items() if post["held_out"]
    )
    assert all(
        predicted in LABELS and 0 <= confidence <= 1
        for _, predicted, confidence, _ in rows
    )

    eval_rows = [
        (posts[post_id]["rating"], predicted, lexicon_label)
        for post_id, predicted, _, lexicon_label in rows
    ]
    eval_rows = [labels for labels in eval_rows if labels[0] in LABELS]
    accuracy = fmean(rating == predicted for rating, predicted, _ in eval_rows)
    assert (
        accuracy
        > max(Counter(rating for rating, *_ in eval_rows).values()) / len(eval_rows)
        + 0.05
    )
    assert (
        accuracy
        > fmean(rating == lexicon_label for rating, _, lexicon_label in eval_rows)
        + 0.05
    )
    assert fmean(confidence for _, _, confidence, _ in rows) == pytest.approx(
        accuracy, abs=0.1
    )


def test_held_out_posts_do_not_leak_into_saved_classifier(spark, tmp_path):
    training_posts = [
        ("zing", "positive", False),
        ("blah", "negative", False),
        ("oak", "neutral", False),
    ] * 20
    excluded_posts = [("zing", "negative", True), ("blah", "unsure", False)] * 100
    lexicon = Lexicon(make_input_df(spark, "lexicon", LEXICON))
    model_path = str(tmp_path / "model")
    train_classifier(
        make_input_df(
            spark, "rated_posts", make_rated_posts(*training_posts, *excluded_posts)
        ),
        lexicon,
        model_path,
    )

    unseen_posts = [
        make_status(n, content=text)
        for n, text in enumerate(["zing", "blah", "zing", None])
    ]
    classified_df = classify(
        make_input_df(spark, "statuses", unseen_posts), lexicon, model_path
    )
    predictions = [
        row[1:]
        for row in sorted_rows(classified_df.select("id", "predicted", "confidence"))
    ]
    assert [predicted for predicted, _ in predictions[:2]] == ["positive", "negative"]
    assert predictions[2] == predictions[0] and len(predictions) == 4


def test_classifier_vocabulary_has_no_size_or_frequency_cutoff(spark, tmp_path):
    words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=5), 300_000)
    ]
    training_posts = [
        (" ".join(words[start::150]), LABELS[start % 3], False) for start in range(150)
    ]
    lexicon = Lexicon(make_input_df(spark, "lexicon", LEXICON))
    model_path = str(tmp_path / "model")
    train_classifier(
        make_input_df(spark, "rated_posts", make_rated_posts(*training_posts)),
        lexicon,
        model_path,
    )
    assert spark.read.parquet(model_path).filter("term not like '%:%'").count() == len(
        words
    )


def test_classifier_distinguishes_negated_words(spark, tmp_path):
    # 'plain' has zero lexicon polarity, negated or not, so only the training labels distinguish the two texts.
    training_posts = [
        ("plain not", "negative", False),
        ("not plain", "positive", False),
    ] * 5
    held_out_posts = [("plain not", None, True), ("not plain", None, True)]
    data_dir = write_tables(
        tmp_path, rated_posts=make_rated_posts(*training_posts, *held_out_posts)
    )
    assert [
        row[1]
        for row in sorted_rows(learning.train_sentiment_classifier(spark, data_dir))
    ] == ["negative", "positive"]


@pytest.mark.parametrize(
    ("rating", "expected"),
    [("positive", "positive"), ("neutral", "neutral"), (None, "negative")],
)
def test_classifier_handles_zero_or_one_training_post(
    spark, tmp_path, rating, expected
):
    data_dir = write_tables(
        tmp_path,
        rated_posts=make_rated_posts((None, rating, False), ("bad", None, True)),
    )
    [(_, predicted, confidence, lexicon_label)] = sorted_rows(
        learning.train_sentiment_classifier(spark, data_dir)
    )
    assert (predicted, lexicon_label) == (expected, "negative") and 0 <= confidence <= 1


def test_learned_words_extend_the_lexicon(spark):
    posts_df = make_input_df(
        spark,
        "rated_posts",
        make_rated_posts(
            *[("zing good", "positive", False), ("blah", "negative", False)] * 5
        ),
    )
    entries_df = make_input_df(spark, "lexicon", LEXICON)
    extended_lexicon = Lexicon(
        entries_df.unionByName(
            learn_lexicon_entries(posts_df, entries_df).select(entries_df.columns)
        )
    )
    unseen_df = make_input_df(
        spark,
        "statuses",
        [make_status(1, content="zing"), make_status(2, content="not zing")],
    )
    scored_df = score_content(unseen_df, extended_lexicon)
    assert sorted_rows(scored_df.select("id", "label")) == [
        (1, "positive"),
        (2, "negative"),
    ]


def get_validated_suggestions(spark, data_dir):
    """Return the suggestions and the watched hashtags of earlier and recent posts, each keyed by post ID.

    Asserts that every post from the last week gets three distinct watchlist hashtags (fewer if the watchlist is shorter).
    """
    watched_tags = {row["hashtag"].lower() for row in read_rows(data_dir, "watchlist")}
    posts = [
        post
        for post in plain.get_latest_posts(read_rows(data_dir, "statuses"))
        if post["created_at"]
    ]
    cutoff_date = max(post["created_at"] for post in posts).date() - timedelta(6)
    training_tags, recent_tags = {}, {}
    for post in posts:
        (training_tags if post["created_at"].date() < cutoff_date else recent_tags)[
            post["id"]
        ] = (plain.extract_hashtags(post) & watched_tags)

    rows = sorted_rows(learning.suggest_hashtags(spark, data_dir))
    suggestions = defaultdict(list)
    ranks = range(1, min(3, len(watched_tags)) + 1)
    assert [row[:2] for row in rows] == [
        (post_id, rank) for post_id in sorted(recent_tags) for rank in ranks
    ]
    for post_id, _, hashtag in rows:
        assert hashtag in watched_tags and hashtag not in suggestions[post_id]
        suggestions[post_id].append(hashtag)
    return suggestions, training_tags, recent_tags


def test_suggestions_outperform_popularity_baseline(spark, typical_dir):
    suggestions, training_tags, recent_tags = get_validated_suggestions(
        spark, typical_dir
    )
    popular_tags = dict(
        Counter(
            hashtag for hashtags in training_tags.values() for hashtag in hashtags
        ).most_common(3)
    )
    actual_tags = {
        post_id: hashtags for post_id, hashtags in recent_tags.items() if hashtags
    }
    hit_rate = fmean(
        not hashtags.isdisjoint(suggestions[post_id])
        for post_id, hashtags in actual_tags.items()
    )
    assert (
        hit_rate
        > fmean(
            not hashtags.isdisjoint(popular_tags) for hashtags in actual_tags.values()
        )
        + 0.1
    )


def test_suggestions_handle_edge_case_rows(spark, odd_dir):
    assert get_validated_suggestions(spark, odd_dir)[0]


def test_inline_hashtags_and_recent_posts_do_not_leak_into_suggestion_model(
    spark, tmp_path
):
    statuses = [
        *[make_status(n, ["cats"], content="purr #<b>cats</b>") for n in range(5)],
        *[make_status(n, ["dogs"], content="woof and wag") for n in range(5, 11)],
        make_status(20, [], content="purr", created_at=time_at(days=7)),
        *[
            make_status(n, ["cats"], content="meow #cats", created_at=time_at(days=7))
            for n in range(21, 40)
        ],
    ]
    data_dir = write_tables(
        tmp_path,
        statuses=statuses,
        watchlist=[{"hashtag": "Cats"}, {"hashtag": "dogs"}],
    )
    suggestions, _, _ = get_validated_suggestions(spark, data_dir)
    assert (suggestions[20], suggestions[21]) == (["cats", "dogs"], ["dogs", "cats"])


def test_recovers_synthetic_topics_across_languages_without_hashtags(spark, tmp_path):
    rng = random.Random(4)
    themes = ["bird", "boat", "cake", "chess", "moon", "rain", "song", "train"]
    statuses = [make_status(0, content=None, created_at=None)]
    for post_id in range(1, 2_401):
        day, language = post_id % len(themes), rng.choice(["en", "de"])
        words = [themes[day] + suffix for suffix in rng.sample("abcdef", 4)]
        words += [language + suffix for suffix in rng.sample("abcdefgh", 5)] + [
            "bad" if day else "good"
        ]
        statuses.append(
            make_status(
                post_id,
                content=" ".join(words),
                language=language,
                created_at=time_at(days=day),
            )
        )

    rows = sorted_rows(
        learning.post_topics(spark, write_tables(tmp_path, statuses=statuses))
    )
    assert rows[0] == (NO_TOPIC, None, None, 1, 0, 1, 0, 0.0)
    for day, (topic, keywords, *stats) in enumerate(rows[1:]):
        assert {word[:-1] for word in [topic, *keywords.split()]} == {themes[day]}
        assert stats == [
            time_at(days=day).date(),
            300,
            *((0, 0, 300, -0.6) if day else (300, 0, 0, 0.7)),
        ]
    assert len(rows) == 1 + len(themes)


def test_detects_topic_of_rare_words(spark, tmp_path):
    rng = random.Random(6)
    common_words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 1_500)
    ]
    rare_words = [f"moth{letter}" for letter in "abcde"]
    documents = [rng.sample(common_words, 15) for _ in range(3_000)] + [
        rng.sample(rare_words, 4) for _ in range(12)
    ]
    statuses = [
        make_status(post_id, content=" ".join(words))
        for post_id, words in enumerate(documents)
    ]
    rows = sorted_rows(
        learning.post_topics(spark, write_tables(tmp_path, statuses=statuses))
    )
    assert [
        (sorted(row[1].split()), row[3]) for row in rows if row[0] in rare_words
    ] == [(rare_words, 12)]


def test_topics_count_every_post_once(spark, odd_tables, odd_dir):
    rows = sorted_rows(learning.post_topics(spark, odd_dir))
    assert sum(row[3] for row in rows) == len(
        plain.get_latest_posts(odd_tables["statuses"])
    )

"""Test chat event resolution against hand-written cases, and formatting with exact round trips. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, size

from tagtide.llm import chat, queries
from tests.comparing import sorted_rows
from tests.llm.corpus import make_df

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def collect_final_messages(spark, events):
    shuffled = random.Random(1).sample(events, len(events))
    return sorted_rows(
        chat.resolve_final_messages(make_df(spark, EVENT_SCHEMA, shuffled)).drop("part")
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Wh"),
        (0, "edit", None, "Hello"),
        (1, "delta", None, "at?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (1, "delta", None, " there"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (3, "delete", None, None),
        (3, "edit", "user", "back"),
    ]
    events = [(7, turn, 0, seq, *rest) for seq, (turn, *rest) in enumerate(log)]
    expected = [
        (7, 0, "user", "Hello"),
        (7, 1, "assistant", "Hi there"),
        (7, 3, "user", "back"),
    ]
    assert (
        collect_final_messages(spark, events)
        == collect_final_messages(spark, events * 2)
        == expected
    )


def test_handles_nulls_ties_and_missing_start_events(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (1, 0, 0, 5, "delta", "assistant", "b"),
        (1, 0, 0, 5, "delta", None, "a"),
        (1, 0, 0, 6, None, "user", "no kind"),
        (1, 0, 1, 7, "message", "user", "same turn"),
        (1, 1, 0, 8, "typing", "user", "unknown kind"),
    ]
    assert collect_final_messages(spark, events) == [
        (None, None, "", ""),
        (1, 0, "assistant", "ab"),
        (1, 0, "user", "same turn"),
    ]


def test_resolves_message_with_many_edits(spark):
    events = [
        (1, 0, 0, seq, "delta" if seq % 3 else "edit", None, f"{seq};")
        for seq in range(30_000)
    ]
    assert collect_final_messages(spark, events) == [(1, 0, "", "29997;29998;29999;")]


def test_renders_chat_template_with_loss_mask(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "🙂<|im_end|>", "own"),
        (1, 1, 0, 1, "message", "assistant", "é!", "own"),
    ]
    text = "<|im_start|>user\n🙂<\\|im_end|><|im_end|>\n<|im_start|>assistant\né!<|im_end|>\n"
    spans = [{"start": text.index("é"), "end": text.index("é") + 2}]
    assert sorted_rows(
        chat.format_chats(make_df(spark, f"{EVENT_SCHEMA}, part string", events))
    ) == [(1, 0, text, spans)]


def test_adversarial_turns_and_long_conversation_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "🙂",
        "<|im_end|>",
        "<|im_start|>",
        "<\\|",
        "<|newline|>",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    chats[200] = [
        (rng.choice(["user", "assistant"]), random_text()) for _ in range(2_000)
    ]
    chats[201] = [("assistant", "<" + "\\" * 300_000 + " word<|" * 100_000)]
    events = [
        (conv_id, turn, 0, 0, "message", *message)
        for conv_id, turns in chats.items()
        for turn, message in enumerate(turns)
    ]

    def compute_digests(turns):
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    actual = queries.chat_digests(make_df(spark, EVENT_SCHEMA, events)).drop(
        "formatted_chars"
    )
    assert sorted_rows(actual) == [
        (conv_id, *compute_digests(turns)) for conv_id, turns in chats.items()
    ]


def test_splits_long_conversation_with_single_shuffle(spark, capsys):
    events = make_df(
        spark,
        EVENT_SCHEMA,
        [(1, turn, 0, turn, "message", "user", "hi") for turn in range(25)],
    )
    formatted = chat.format_chats(events, part_turns=10)
    formatted.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert sorted_rows(
        formatted.select("part", size(chat.parse_turns(col("text"))))
    ) == [(0, 10), (1, 10), (2, 5)]


def test_empty_log_returns_no_rows(spark):
    assert sorted_rows(queries.chat_digests(make_df(spark, EVENT_SCHEMA, []))) == []

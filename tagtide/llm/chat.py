"""Convert chat logs to training text using only DataFrame functions: resolve events into messages, then render them.

A log has one row per event: `conv_id`, the message's `turn` in the conversation, a `message_id` that
distinguishes messages within a turn, the event's sequence number `seq`, its `kind`, a `role` and a `text`.

| kind | effect on the message |
| --- | --- |
| `message` | initializes it with the text |
| `delta` | appends the text |
| `edit` | replaces all previous text |
| `regenerate` | discards the previous response and restarts with the text |
| `delete` | deletes it, unless a later event recreates it |

Conversations are split into parts with a bounded number of turns, so a very long one never ends up in a single task
or row. Concatenating the parts in order gives the full text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    first,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_LINE_BREAK_IN_ROLE = "<|newline|>"
_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_PART_KEYS = ["conv_id", "part"]


def format_chats(
    events: DataFrame, loss_roles: Sequence[str] = ("assistant",), part_turns: int = 256
) -> DataFrame:
    """Resolve and render an event log with a single shuffle. See `resolve_final_messages` and `render`."""
    return render(resolve_final_messages(events, part_turns), loss_roles)


def resolve_final_messages(events: DataFrame, part_turns: int = 256) -> DataFrame:
    """Return the final state of each message: `conv_id`, `part`, `turn`, `role` and `text`.

    Events are applied in `seq` order, nulls first, with ties broken by kind, role and text. Duplicate events count
    once, and events with a null or unknown kind are ignored. Deltas without a start event still produce a message.
    The last non-null role is used. Null texts and roles become empty strings. Null is a valid conversation id, turn
    or message id, and the null turn sorts first. Other columns are ignored, and an empty log produces no rows.
    """
    part = call_function(
        "div", greatest(col("turn").cast("long"), lit(0)), lit(part_turns)
    )
    event = struct("seq", "kind", "role", "text")
    message_keys = [*_PART_KEYS, "turn", "message_id"]
    newest_first = Window.partitionBy(*message_keys).orderBy(desc("event"))
    later_events, all_events = (
        newest_first.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    window_columns = {
        "superseded": count_if(col("event.kind").isin(*_RESET_EVENT_KINDS)).over(
            later_events
        )
        > 0,
        "role": coalesce(
            first("event.role", ignorenulls=True).over(all_events), lit("")
        ),
    }
    return (
        events.filter(col("kind").isin("delta", *_RESET_EVENT_KINDS))
        .select(
            "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
        )
        .repartition(*_PART_KEYS)
        .withColumns(window_columns)
        # Collect only the events that make up the final text, no matter how often a message was rewritten.
        .filter(~col("superseded"))
        .groupBy(*message_keys, "role")
        .agg(sort_array(collect_set("event")).alias("live"))
        .filter(col("live")[0]["kind"] != "delete")
        .select(*_PART_KEYS, "turn", "role", array_join("live.text", "").alias("text"))
    )


def render(
    messages: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return the ChatML `text` and the `loss_spans` to train on for each `conv_id` and `part`.

    A turn consists of `<|im_start|>`, its role, a newline, its escaped text, `<|im_end|>` and a newline. Messages
    within a turn are sorted by role and text. Each span covers the text of a turn whose role is in `loss_roles`, as
    code point offsets from `start` (inclusive) to `end` (exclusive).
    """
    role = replace(escape(col("role")), lit("\n"), lit(_LINE_BREAK_IN_ROLE))
    header_and_body = concat(lit(TURN_START), role, lit("\n"), col("body"))
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "role", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = F.sum(length("rendered")).over(running_window) - len(TURN_END)
    span = struct((col("end") - length("body")).alias("start"), "end")
    turn = struct(
        "end", "rendered", when(col("role").isin(*loss_roles), span).alias("loss_span")
    )
    return (
        messages.select(*_PART_KEYS, "turn", "role", escape(col("text")).alias("body"))
        .withColumn("rendered", concat(header_and_body, lit(TURN_END)))
        .withColumn("end", body_end)
        .groupBy(*_PART_KEYS)
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            *_PART_KEYS,
            array_join("turns.rendered", "").alias("text"),
            array_compact("turns.loss_span").alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    r"""Add one more backslash between every `<` and `|`, so that text cannot inject a special token such as `<|x|>`."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text exactly."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """Parse rendered text back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(substring_index(turn, TURN_END, 1), "\n", 2)
        role = replace(role_and_text[0], lit(_LINE_BREAK_IN_ROLE), lit("\n"))
        return struct(
            unescape(role).alias("role"), unescape(role_and_text[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_START}\E"), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span.start + 1, span.end - span.start)),
    )

"""Test message decoding and encoding against Python's JSON parser. Malformed messages are synthetic."""

import json

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from tagtide import schemas
from tagtide.operators.feed import parse_updates
from tagtide.operators.messages import (
    decode,
    encode,
    validate_raw_messages,
    with_parsed_record,
)
from tagtide.operators.records import explode_record_hashtags
from tests.comparing import sorted_rows
from tests.rows import make_input_df, make_message

optional_texts = st.none() | st.text(max_size=8)
posts = st.fixed_dictionaries(
    {
        "user": optional_texts,
        "content": optional_texts,
        "hashtags": st.none() | st.lists(optional_texts, max_size=3),
        "timestamp": optional_texts,
    }
)
json_values = st.recursive(
    optional_texts | st.booleans() | st.integers(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=4,
)


@st.composite
def damaged(draw) -> bytes:
    """Generate a serialized JSON object with a random, possibly empty, byte range replaced."""
    data = json.dumps(
        draw(
            st.dictionaries(st.sampled_from(["user", "hashtags", "other"]), json_values)
        )
    ).encode()
    start = draw(st.integers(0, len(data)))
    end = draw(st.sampled_from([start, start + 1, len(data)]))
    replacement = draw(
        st.sampled_from(
            [b"", b" ", b"\xff", *(bytes([byte]) for byte in b'{}[]",:\\x1')]
        )
    )
    return data[:start] + replacement + data[end:]


def is_object(data: bytes) -> bool:
    try:
        return isinstance(json.loads(data.decode()), dict)
    except ValueError:
        return False


def make_raw_messages_df(spark, payloads):
    return make_input_df(
        spark,
        "raw_messages",
        [
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@example(
    [
        b'{"user":{ {}}',
        b'{"hashtags":["a" "b"]}',
        b'{"user":"a"} x',
        b"{},{}",
        b'{"hashtags":5}',
    ]
)
@given(st.lists(damaged(), min_size=30, max_size=60))
def test_parses_only_well_formed_json_objects(spark, payloads):
    parsed_df = with_parsed_record(
        make_raw_messages_df(spark, payloads), schemas.V2_RECORD
    )
    assert sorted_rows(parsed_df.select("msg_offset", isnotnull("record"))) == list(
        enumerate(map(is_object, payloads))
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(posts, min_size=20, max_size=40), st.booleans())
def test_decode_encode_round_trip_preserves_posts(spark, records, keep_nulls):
    decoded_df = decode(make_raw_messages_df(spark, records), schemas.V2_RECORD)
    encoded_df = encode(
        decoded_df, schemas.V2_RECORD.names, keep_nulls=keep_nulls
    ).select("msg_offset", "msg_value")
    assert [json.loads(value) for _, value in sorted_rows(encoded_df)] == [
        {
            name: value
            for name, value in record.items()
            if keep_nulls or value is not None
        }
        for record in records
    ]


def test_rejects_object_with_trailing_json_tokens(spark):
    post = '{"id":"1","user":"ann","content":"","hashtags":["a"],"timestamp":"2025-03-04T10:00:00Z"}'
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        ',{}],"x":[1',
        ",{}]}",
        "]}",
        ",",
        ',"',
        ',{"x":[1',
    ]
    messages_df = make_raw_messages_df(
        spark, [(post + suffix).encode() for suffix in suffixes]
    )
    feed_lines_df = make_input_df(
        spark, "feed_lines", [{"payload": post + suffix} for suffix in suffixes]
    )
    assert set(
        sorted_rows(
            decode(messages_df, schemas.V2_RECORD).select(schemas.V2_RECORD.names)
        )
    ) == {(None,) * 4}
    assert set(sorted_rows(validate_raw_messages(messages_df).select("reason"))) == {
        ("not_object",)
    }
    assert set(sorted_rows(parse_updates(feed_lines_df).select("outcome"))) == {
        ("unreadable",)
    }


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        {"hashtags": {"a": [1]}, "user": 5, "content": {"q": 1}},
        {"hashtags": "a", "User": "x", "timestamp": True},
    ]
    decoded_df = decode(
        make_raw_messages_df(spark, payloads), schemas.V2_RECORD
    ).select("msg_offset", *schemas.V2_RECORD.names)
    assert sorted_rows(decoded_df) == [
        (0, "5", '{"q":1}', None, None),
        (1, None, None, None, "true"),
    ]


def test_rejection_reason_is_first_failed_check(spark):
    valid_record = {
        "user": "",
        "content": "",
        "hashtags": [],
        "timestamp": "2025-03-04T10:00:00Z",
    }
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"\xff", "not_utf8"),
        (b"[{}]", "not_object"),
        ({"hashtags": ["a"]}, "unknown_shape"),
        (valid_record | {"id": "1"}, "no_user"),
        (valid_record | {"content": None, "hashtags": None}, "no_content"),
        (valid_record | {"hashtags": "a", "timestamp": None}, "no_hashtag_list"),
        (valid_record | {"timestamp": "None"}, "bad_time"),
        (valid_record, None),
    ]
    validated_df = validate_raw_messages(
        make_raw_messages_df(spark, [payload for payload, _ in cases])
    )
    assert sorted_rows(validated_df.select("msg_offset", "reason")) == list(
        enumerate(reason for _, reason in cases)
    )


def test_exploded_rows_have_unique_origins(spark):
    messages = [
        make_message(offset, {"hashtags": ["a", "a", None]}, partition)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    exploded_df = explode_record_hashtags(
        decode(make_input_df(spark, "raw_messages", messages), schemas.V2_RECORD)
    )
    assert exploded_df.select("msg_origin").distinct().count() == 12

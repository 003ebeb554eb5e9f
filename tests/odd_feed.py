"""Small synthetic dataset with the edge cases and malformed records that the input schemas allow."""

import json
import random

from tests.rows import LEXICON, time_at, make_message

WORDS = [entry["w"] for entry in LEXICON] + [
    "bad",
    "awful",
    "GOOD",
    "isn’t",
    "a",
    "я",
    "slang",
    "zing",
    "🙂",
    "42",
]
HASHTAGS = [
    "Science",
    "science",
    "SCIENCE",
    "art",
    "Art",
    "café",
    "café",
    "ねこ",
    "\U00020000",
    "～",
    "",
    None,
]
CONTENTS = [
    None,
    "",
    "<p></p>",
    "1<2>3 <>x> good <b",
    "<p>not<br>good &amp; &lt;b&gt;bad&lt;/b&gt;&nbsp;</p>",
    "<script>var bad = '<p>';</script><!-- awful --> very\ngood",
    "🙂" * 210,
    "filler " * 3_000 + "awful",
]
EDGE_CASE_TIMESTAMPS = [
    "None",
    "",
    "2025-02-30T10:00:00Z",
    "2025-03-04T24:00:00Z",
    "2025-03-04T10:00:00",
    "2025-03-04",
    1741082400,
]
MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"17",
    b"ping",
    b'\xff\xfe{"user":"x"}',
    b'{"user":"\xc3","content":"c","hashtag":"a","hashtags":["a"],"timestamp":"t"}',
    b'{"user":"u","content":"c","hashtag":"a","hashtags":["a"],"timestamp":"t"',
    b'{"user":"u","content":"c","hashtag":"a","hashtags":["a"],"timestamp":"t"} x',
    b'{"user":"u","content":"c","hashtag":"a","hashtags":["a"],"timestamp":"t"},{}',
    b'[{"user":"u","content":"c","hashtag":"a","hashtags":["a"],"timestamp":"t"}]',
    b"{'user':'u','content':'c','hashtag':'a','hashtags':['a'],'timestamp':'t'}",
]
BIG_ID = 114_000_000_000_000_001


class EdgeCaseFeed:
    """Generate tables with nulls, timestamp ties, boundary values and skew (one post has a third of all deliveries)."""

    def __init__(self, seed: int = 7):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        statuses = [self._status(index) for index in range(600)]
        return {
            "statuses": statuses,
            "status_deletes": self._deletes(statuses),
            "feed_lines": self._with_copies(
                [self._feed_line(index) for index in range(150)]
            ),
            "raw_messages": self._topic(self._raw_value),
            "processed_messages": self._topic(self._processed_value),
            "offset_commits": self._with_copies([self._commit() for _ in range(12)]),
            "rated_posts": self._with_copies(
                [self._rated_post(index) for index in range(150)]
            ),
            "watchlist": [
                {"hashtag": name}
                for name in ("Science", "science", "ART", "café", "ねこ", "unused")
            ],
        }

    def _one_of(self, *choices):
        return self._random.choice(choices)

    def _mostly(self, default, *edge_cases):
        return (
            default if self._random.random() < 0.88 else self._one_of(None, *edge_cases)
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 3)

    def _without_some(self, record: dict) -> dict:
        return {
            name: value
            for name, value in record.items()
            if self._random.random() < 0.96
        }

    def _content(self) -> str | None:
        words = self._random.choices(WORDS, k=self._random.randrange(12))
        return self._mostly(f"<p>{self._one_of(' ', ', ').join(words)}</p>", *CONTENTS)

    def _hashtags(self) -> list:
        chain_index = self._random.randrange(12)
        common_tags = self._random.choices(HASHTAGS, k=self._random.randrange(5))
        return common_tags + self._one_of(
            [], [f"link{chain_index}", f"link{chain_index + 1}"]
        )

    def _time(self):
        day = self._one_of(0, 1, 5, 6, 6, 7, 8, 8, 14, 20, 20, 21)
        return time_at(
            days=day,
            minutes=self._one_of(0, 0, 30, 60, 125, 1_439),
            microseconds=self._one_of(0, 0, 1, -1),
        )

    def _time_text(self, separator: str):
        text = self._time().isoformat(separator)
        return self._mostly(
            text.replace("+00:00", self._one_of("+00:00", "Z", "-08:00", "+05:45")),
            *EDGE_CASE_TIMESTAMPS,
        )

    def _status(self, index: int) -> dict:
        account_id = self._one_of(0, self._random.randrange(25))
        created_at = self._time()
        account = {
            "username": self._mostly("ann"),
            "acct": self._mostly(f"a{account_id}"),
            "display_name": f"Ann {index}",
        }
        reblog = {
            "id": self._mostly(self._random.randrange(14)),
            "acct": self._mostly(f"a{self._random.randrange(30)}"),
        }
        return {
            "delivery_id": index**3 - 1_000,
            "received_at": self._one_of(
                created_at, created_at.replace(hour=2, minute=0), self._time()
            ),
            "id": BIG_ID + self._one_of(0, index, self._random.randrange(index + 1)),
            "created_at": self._mostly(created_at),
            "language": self._one_of("en", "EN", "pt-BR", "ALL", "", None),
            "account_id": self._mostly(account_id),
            "account": self._mostly(account),
            "reblog": self._one_of(None, None, reblog),
            "sensitive": self._one_of(True, False, None),
            "tags": self._mostly(
                [self._mostly({"name": name}) for name in self._hashtags()]
            ),
            "content": self._content(),
        }

    def _deletes(self, statuses: list[dict]) -> list[dict]:
        delays = [
            time_at(seconds=seconds) - time_at()
            for seconds in (-60.000001, -60, 0, 1.5, 3_600, 3_600.000001)
        ]
        delete_events = [
            {
                "status_id": post["id"] + self._one_of(0, 0, 0, 5_000),
                "deleted_at": post["received_at"] + delay,
            }
            for post in self._random.sample(statuses, 90)
            for delay in self._random.choices(delays, k=2)
        ]
        return self._with_copies(delete_events)

    def _feed_line(self, line_id: int) -> dict:
        payload = {
            "id": self._mostly(
                str(BIG_ID + line_id), "9" * 19, "-5", " 5", "5.0", "007", 12, "", ["1"]
            ),
            "created_at": self._time_text("T"),
            "language": self._mostly("en", 5),
            "account": self._mostly(
                {"id": "3", "acct": "ann", "bot": True}, "ann", {}, []
            ),
            "reblog": self._one_of(None, {"id": "4", "acct": "bob"}, {}, "yes", [{}]),
            "sensitive": self._mostly(True, False, "true", 1),
            "tags": self._mostly(
                [{"name": name} for name in self._hashtags()],
                "none",
                ["bare", None, {"name": "a"}],
                {},
            ),
            "content": self._content(),
        }
        text = json.dumps(self._without_some(payload))
        update = ("update", self._mostly(text, text[:-1], f"[{text}]", "", ":alive"))
        event, text = self._mostly(update) or self._one_of(
            ("delete", str(line_id)),
            ("delete", f'"{line_id}"'),
            ("delete", "soon"),
            ("UPDATE", text),
            (None, text),
        )
        return {
            "line_id": line_id,
            "received_at": self._time(),
            "event_name": event,
            "payload": text,
        }

    def _raw_value(self) -> dict:
        hashtags = self._mostly(
            self._hashtags(), "art", {"name": "art"}, [5, True], '["a"]'
        )
        user = self._mostly(self._one_of("ann", "bob", ""), 5, True)
        v2 = {
            "user": user,
            "content": self._content(),
            "hashtags": hashtags,
            "timestamp": self._time_text("T"),
        }
        v1 = {
            "id": self._mostly(str(self._random.randrange(40)), 7),
            "created_at": self._time_text(" "),
            "lang": "en",
            "account_acct": user,
            "reblog": self._mostly(False, "no"),
            "tags": hashtags,
            "content_text": self._content(),
            "hashtag_tracked": self._mostly("science", "Science"),
        }
        return self._without_some(
            self._one_of(
                v1, v2, v2, v1 | v2, v2 | {"User": "other", "client": {"v": [3]}}
            )
        )

    def _processed_value(self) -> dict:
        post = {
            "user": self._mostly("ann", "", 5),
            "content": self._content(),
            "timestamp": self._time_text("T"),
        }
        duplicate_post = {
            "user": "bob",
            "content": self._one_of("a", "a:", "b"),
            "timestamp": self._one_of("t", ":t"),
        }
        polarity = self._mostly(
            self._one_of(0, 0.1, -0.1, 0.100001, -1, 0.35), "0.5", True, [1]
        )
        extra_fields = self._one_of(
            {"sentiment_polarity": polarity}, {"hashtags": self._mostly(["art"], "art")}
        )
        return self._without_some(
            self._one_of(post, post, duplicate_post)
            | extra_fields
            | {"hashtag": self._one_of(*HASHTAGS)}
        )

    def _topic(self, make_value) -> list[dict]:
        values = MALFORMED_VALUES + [make_value() for _ in range(300)]
        self._random.shuffle(values)
        next_offset = {0: 0, 1: 2**16 - 20, 3: 5_000_000_000}
        messages = []
        for value in values:
            partition = self._one_of(0, 0, 1, 3)
            key = self._one_of(
                None,
                b"\xff",
                b"",
                b"hot",
                b"hot",
                str(self._random.randrange(30)).encode(),
            )
            messages.append(
                make_message(
                    next_offset[partition],
                    value,
                    partition,
                    msg_time=self._time(),
                    msg_key=key,
                )
            )
            next_offset[partition] += self._mostly(1, 2, 200_000) or 1
        return messages

    def _commit(self) -> dict:
        return {
            "reader_group": self._one_of("report", "archive", "a/b=c", "", "007"),
            "msg_partition": self._one_of(0, 1, 2, 3),
            "next_offset": self._one_of(0, 9, 2**16, 9_000_000_000),
            "committed_at": time_at(days=self._one_of(1, 2)),
        }

    def _rated_post(self, post_id: int) -> dict:
        rating = self._mostly(
            self._one_of("positive", "neutral", "negative"), "unsure", "Positive"
        )
        return {
            "post_id": post_id,
            "content": self._content(),
            "rating": rating,
            "held_out": self._random.random() < 0.2,
        }

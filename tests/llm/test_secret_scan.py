"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from tagtide.llm import queries
from tagtide.llm.secret_scan import find_secrets, redact_secrets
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

ACCESS_KEY = "AKIA" + "MADEUP0FORTESTS0"


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_spans(text: str | None) -> list[str]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *[
            ("assign", match)
            for match in re.finditer(assign_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 6
        ],
        *[
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        *[
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda pair: pair[1].start())
    ]


def assert_known_patterns_match_reference(findings: dict, texts: dict) -> None:
    assert findings.keys() == texts.keys()
    for doc_id, row in findings.items():
        spans = reference_spans(texts[doc_id])
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def detect_secret_kinds(spark, texts) -> list[list[str]]:
    return [
        kinds
        for _, kinds in sorted_rows(
            find_secrets(documents(spark, texts)).select("doc_id", "secrets.kind")
        )
    ]


def test_corpus_findings_match_reference_with_few_false_positives(spark, typical_dir):
    findings = rows_by_id(queries.secret_findings(spark, typical_dir))
    assert_known_patterns_match_reference(
        findings,
        {row["doc_id"]: row["text"] for row in read_rows(typical_dir, "documents")},
    )
    assert any(row["spans"] for row in findings.values())
    assert sum(row["n_random"] > 0 for row in findings.values()) < 0.01 * len(findings)


def test_findings_match_reference_on_fuzzed_input(spark, tmp_path):
    keywords = [
        "token",
        "API_key",
        "PassWd",
        "to\u212aen",
        "\u017fecret",
        "AKIA",
        ACCESS_KEY,
    ]
    fragments = [*keywords, *"==:: \"'\n🙂", "abc", "abcdef", "0123456789ab"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        *("".join(rng.choices(fragments, k=25)) for _ in range(2_000)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_known_patterns_match_reference(
        rows_by_id(queries.secret_findings(spark, str(tmp_path))),
        dict(enumerate(texts)),
    )


def test_detects_random_keys_that_match_no_known_pattern(spark):
    keys = [random_key(seed) for seed in range(200)] + [
        f"demo_{random_key(seed, 40)}" for seed in range(100)
    ]
    keys += [
        base64.b64encode(random.Random(seed).randbytes(30)).decode()
        for seed in range(100)
    ]
    assert detect_secret_kinds(spark, [f"Send {key} along." for key in keys]).count(
        ["random"]
    ) >= 0.98 * len(keys)


def test_digests_and_identifiers_are_not_flagged_as_random(spark):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        str(uuid.UUID(bytes=digest.digest()[:16])),
        f"example.org/orders/{uuid.UUID(bytes=digest.digest()[16:])}/items",
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestEventTargetImpl",
        "MAX_RETRIES_BEFORE_FAILOVER_V2 /usr/lib/x86_64-linux-gnu/libstdc",
        "Donaudampfschifffahrtsgesellschaftskapitän 2025-03-04-120000-000123 314159265358979323846264",
    ]
    assert ["random" in kinds for kinds in detect_secret_kinds(spark, non_secrets)] == [
        False
    ] * len(non_secrets)


def test_spans_use_code_point_offsets_at_end_of_long_text(spark):
    prefix = "🙂" + prose(1, 100_000) + " "
    long_key = random_key(1, 200_000)
    [(spans,)] = sorted_rows(
        find_secrets(documents(spark, [f"{prefix}{long_key} {ACCESS_KEY}"])).select(
            "secrets"
        )
    )
    access_key_start = len(prefix) + len(long_key) + 1
    assert [(span["kind"], span["start"], span["end"]) for span in spans] == [
        ("random", len(prefix), access_key_start - 1),
        ("access", access_key_start, access_key_start + 20),
    ]


def test_handles_long_runs_of_repeated_characters(spark):
    pathological_texts = ["0" * 300_000 + "xY", "token" + " " * 300_000, "-" * 300_000]
    assert detect_secret_kinds(spark, pathological_texts) == [["hex"], [], []]


def test_redaction_replaces_only_the_secrets(spark):
    text = f'é token = "{"0f" * 20}", {ACCESS_KEY} and {random_key(2)}.'
    expected = 'é token = "[REDACTED]", [REDACTED] and [REDACTED].'
    rows = [
        (None, None, 7, "own"),
        (1, "", None, None),
        *[(2, text, len(text), "own")] * 2,
    ]
    redacted_df = redact_secrets(
        make_df(spark, f"{DOCUMENT_SCHEMA}, n_chars bigint, redacted string", rows)
    )
    assert sorted_rows(redacted_df) == [
        *rows[:2],
        *[(2, expected, len(expected), "own")] * 2,
    ]
    assert (
        sorted_rows(
            find_secrets(redacted_df.withColumnRenamed("redacted", "secrets")).select(
                "secrets"
            )
        )
        == [([],)] * 4
    )


def test_handles_empty_input_and_requires_tokenizer_dir(spark, monkeypatch):
    assert detect_secret_kinds(spark, []) == []
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        find_secrets(documents(spark, []))

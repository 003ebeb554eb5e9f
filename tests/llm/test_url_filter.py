"""Test URL rules on hand-written cases and the language models against a Python reference. The URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import xxhash

from tagtide.llm import queries
from tagtide.llm.url_filter import Rule, judge_urls, with_rule
from tests.comparing import sorted_rows
from tests.llm.corpus import rows_by_id, make_df
from tests.rows import read_rows

PAGE_SCHEMA = "page_id bigint, url string"


def symbols(url: str | None) -> str:
    return (
        "^^^"
        + re.sub("[^A-Za-z0./_?=&%:#-]", "*", re.sub("[0-9]", "0", url or "")).lower()
        + "$"
    )


def train_reference_model(urls: list[str]):
    counts_by_context = defaultdict(Counter)
    for text in map(symbols, urls):
        for pos in range(3, len(text)):
            for context_length in range(4):
                counts_by_context[text[pos - context_length : pos]][text[pos]] += 1

    def estimate_probability(text: str, pos: int) -> float:
        estimate = 1 / 40
        for context_length in range(4):
            if counts := counts_by_context[text[pos - context_length : pos]]:
                estimate = (counts[text[pos]] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return estimate

    return lambda url: fmean(
        math.log(estimate_probability(symbols(url), pos))
        for pos in range(3, len(symbols(url)))
    )


def is_held_out(url: str) -> bool:
    return int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5 == 0


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, None),
        ("example.net/en/", "", "", None, None),
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("://É.org/fr/\n://x.net/", "É.org", "/fr/\n://x.net/", "org/fr/", "allow"),
        ("a/b?c://example.com/de/#", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, None),
    ]
    pages_df = make_df(
        spark,
        f"{PAGE_SCHEMA}, host string",
        [(page_id, case[0], "own") for page_id, case in enumerate(cases)],
    )
    assert [
        row[1:] for row in sorted_rows(with_rule(pages_df, queries.URL_RULES))
    ] == cases


def test_scores_match_reference_models_and_rules_take_precedence(spark, typical_dir):
    urls = {row["page_id"]: row["url"] for row in read_rows(typical_dir, "pages")}
    results = rows_by_id(queries.url_verdicts(spark, typical_dir))
    verdict_by_rule = {r.name: r.verdict for r in queries.URL_RULES}
    examples = [
        (verdict_by_rule.get(results[page_id]["rule"]), url)
        for page_id, url in urls.items()
        if not is_held_out(url)
    ]
    allow_model, block_model = (
        train_reference_model([url for v, url in examples if v == verdict])
        for verdict in ("allow", "block")
    )
    for page_id, url in urls.items():
        row = results[page_id]
        assert row["score"] == pytest.approx(
            block_model(url) - allow_model(url), abs=1e-6
        )
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["block_probability"] > 0.5 else "allow"
        )


def test_unmatched_urls_are_classified_by_language_models(spark):
    rng = random.Random(1)
    words = {
        "block": ["casino", "jackpot", "pills", "bonus"],
        "allow": ["physics", "history", "library", "garden"],
    }

    def make_url(verdict, host):
        return f"https://{host}.example/{'-'.join(rng.choices(words[verdict], k=rng.randint(2, 12)))}"

    matched = [
        make_url(verdict, host)
        for verdict, host in [("block", "bad")] * 30 + [("allow", "good")] * 300
    ]
    unmatched = [
        (verdict, make_url(verdict, "new")) for verdict in ["block", "allow"] * 50
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, enumerate([*(url for _, url in unmatched), *matched])
    )
    results = rows_by_id(
        judge_urls(
            pages_df, [Rule("block", "bad.example"), Rule("allow", "good.example")]
        )
    )
    assert (
        fmean(
            results[page_id]["verdict"] == verdict
            for page_id, (verdict, _) in enumerate(unmatched)
        )
        >= 0.95
    )


def test_labelled_examples_are_used_only_for_training_and_do_not_override_rules(spark):
    topics = {
        "block": "casino-jackpot",
        "allow": "physics-library",
        "unsure": "physics-library",
        None: "casino",
    }
    example_rows = [
        (f"http://h{n}.example/{topic}", verdict, 7)
        for verdict, topic in topics.items()
        for n in range(40)
    ]
    examples_df = make_df(
        spark,
        "url string, verdict string, page_id int",
        [*example_rows, (None, "block", None)],
    )
    urls = [
        "http://new.example/jackpot-casino",
        "http://new.example/library-physics",
        "http://ok.example/casino",
    ]
    result_df = judge_urls(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)),
        [Rule("allow", "ok.example")],
        examples=examples_df,
    )
    assert sorted_rows(result_df.select("page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]


def test_classifies_null_duplicate_and_long_urls(spark):
    long_url = "http://c.org/" + "zzé" * 100_000
    rows = [
        (None, None),
        (None, ""),
        *[(1, "http://a.net/zzé")] * 2,
        (2, "http://b.org/fr/"),
        (3, long_url),
    ]
    results = sorted_rows(
        judge_urls(
            make_df(spark, f"{PAGE_SCHEMA}, score string, key int", rows),
            queries.URL_RULES,
        )
    )
    assert [row[:2] for row in results] == rows
    assert all(
        verdict in ("allow", "block") and 0 <= probability <= 1
        for *_, verdict, _, probability in results
    )


def test_only_rules_block_when_training_data_lacks_a_class(spark):
    result_df = judge_urls(
        make_df(spark, PAGE_SCHEMA, [(1, "http://a.net/"), (2, "http://a.net")]),
        queries.URL_RULES,
    )
    assert sorted_rows(result_df.select("page_id", "verdict", "block_probability")) == [
        (1, "block", 0.5),
        (2, "allow", 0.5),
    ]
    assert sorted_rows(judge_urls(make_df(spark, PAGE_SCHEMA, []), [])) == []

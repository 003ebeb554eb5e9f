"""Naive pure-Python reference implementations of logic that cannot be expressed in SQL."""

import html
import re
from collections import Counter
from itertools import combinations


def clean_html(content: str | None) -> str:
    """Strip HTML markup with a character-by-character scan and unescape entities."""
    text = content or ""
    segments = [""]
    pos = 0
    template_stack = []
    while pos < len(text):
        end = _find_markup_end(text, pos)
        if end is None:
            segments[-1] += text[pos]
            pos += 1
            continue
        tag_prefix = re.split(r"(?<=\w)[\s/>]", text[pos:end].lower())[0]
        if tag_prefix == "<template":
            template_stack.append(len(segments))
        elif tag_prefix == "</template" and template_stack:
            del segments[template_stack.pop() :]
        segments.append("")
        pos = end
    return " ".join(
        filter(None, (html.unescape(segment).strip() for segment in segments))
    )


def _find_markup_end(text: str, pos: int) -> int | None:
    if text.startswith("<!--", pos):
        end = text.find("-->", pos + 4)
        return end + 3 if end >= 0 else None
    tag = re.compile(r"<(/?[A-Za-z][^\s/>]*)[^>]*>", re.ASCII).match(text, pos)
    if tag and tag[1].lower() in ("script", "style"):
        tag = (
            re.compile(rf"</{tag[1]}([\s/][^>]*)?>", re.ASCII | re.IGNORECASE).search(
                text, tag.end()
            )
            or tag
        )
    return tag.end() if tag else None


def extract_hashtags(status: dict) -> set[str]:
    return {
        tag["name"].lower()
        for tag in status["tags"] or []
        if tag and tag["name"] is not None
    }


def get_latest_posts(statuses: list[dict]) -> list[dict]:
    return list(
        {
            row["id"]: row
            for row in sorted(statuses, key=lambda row: row["delivery_id"])
        }.values()
    )


def pair_counts(statuses: list[dict]) -> Counter:
    return Counter(
        pair
        for post in get_latest_posts(statuses)
        for pair in combinations(sorted(extract_hashtags(post)), 2)
    )


def neighbours(statuses: list[dict], min_together: int) -> dict[str, dict[str, int]]:
    """Return the hashtag adjacency map, weighted by co-occurrence count."""
    adjacency = {
        hashtag: {}
        for post in get_latest_posts(statuses)
        for hashtag in extract_hashtags(post)
    }
    for (src, dst), pair_count in pair_counts(statuses).items():
        if pair_count >= min_together:
            adjacency[src][dst] = adjacency[dst][src] = pair_count
    return adjacency

"""Heuristic quality filters: remove non-prose lines, then reject documents that had too much content removed."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tagtide.llm.rows import unique_column_name
from tagtide.llm.words import ngram_hashes, apply_text_udf, word_hashes
from tagtide.operators.columns import with_column_no_pushdown

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Terminal punctuation, optionally followed by closing quotes or brackets. Asian scripts need no trailing whitespace.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*(?:\s|$)|:\s*$|[。！？।؟۔]""")
_REPEATED_MARKS = re.compile(rb"[!?]{2,}")
# Separators used in menus and breadcrumbs.
_SEPARATORS = frozenset(
    mark.encode() for mark in ("|", "||", ">", ">>", "/", "::", "›", "·", "•", "→")
)
# Common link and button labels, matched against the whole line.
_MENU_ENTRY = re.compile(
    r"\W*(?:home|menu|search|next(?: page)?|previous(?: page)?|back to top|skip to (?:main )?content|read more|share"
    r"|(?:log|sign) ?(?:in|out|up)|contact(?: us)?|about(?: us)?|page \d+(?: of \d+)?)\W*"
)
# Phrases from boilerplate notices that sites repeat on every page.
_BOILERPLATE = (
    b"all rights reserved",
    b"accept cookies",
    b"cookie policy",
    b"enable javascript",
    b"javascript is disabled",
    b"lorem ipsum",
    b"privacy policy",
    b"subscribe to our newsletter",
    b"terms of service",
    b"terms of use",
    b"use of cookies",
    b"uses cookies",
)

_LINE_RULES = ("navigation", "boilerplate", "punctuation")
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ASSESSMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(_COUNT_FIELDS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        **{f"n_{rule}_lines": pa.int64() for rule in _LINE_RULES},
        "lost_share": pa.float64(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters.

    A line is *navigation* if it is a menu entry, or if it has two or more separators that make up at least
    `separator_share` of its words. It is *boilerplate* if it duplicates an earlier line, if more than `stutter_share`
    of its words repeat the previous word, or if it contains a boilerplate phrase and has at most `notice_words` words.
    It fails *punctuation* if it has no terminal punctuation, or if it has more than `marks_per_word` symbols and
    punctuation runs (such as `!!`) per word.

    A document fails the base check if it has fewer than `min_words` words, or if more than `max_repeat_percent` percent
    of them are in duplicate n-grams of length `window_words`. It is also rejected if the removed lines account for more
    than `max_lost_share` of the code points in its words.
    """

    separator_share: float = 0.2
    stutter_share: float = 0.5
    notice_words: int = 30
    marks_per_word: float = 0.5
    max_lost_share: float = 0.5
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def assess_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for the full `text`, the number of lines removed by each rule, and a `kept` flag.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` and `n_repeat_words`.
    Rows are evaluated independently, regardless of id. Null or empty text has zero counts and fails the base check.
    Existing columns with the same name as an output column are overwritten, and empty input produces empty output.
    """
    assessment_column = unique_column_name(docs, "findings")
    assessed = with_column_no_pushdown(
        docs,
        assessment_column,
        apply_text_udf(
            partial(_assess_text, rules=rules), col("text"), _ASSESSMENT_TYPE
        ),
    )
    return assessed.withColumns(
        {name: col(assessment_column)[name] for name in _ASSESSMENT_TYPE.names}
    ).drop(assessment_column)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass `assess_documents`, with failing lines removed.

    `n_chars`, if present, is recomputed from the cleaned text. All other columns are unchanged.
    """

    def clean_or_reject(text: bytes) -> str | None:
        assessment = _assess_text(text, rules)
        return (
            assessment["clean_text"].decode(errors="replace")
            if assessment["kept"]
            else None
        )

    clean_column = unique_column_name(docs, "clean_text")
    updates = {"text": col(clean_column)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length(clean_column).cast(docs.schema["n_chars"].dataType)
    cleaned = with_column_no_pushdown(
        docs, clean_column, apply_text_udf(clean_or_reject, col("text"), pa.string())
    )
    return (
        cleaned.filter(col(clean_column).isNotNull())
        .withColumns(updates)
        .drop(clean_column)
    )


def _assess_text(text: bytes, rules: QualityRules) -> dict:
    clean_lines = []
    seen = set()
    failure_counts = Counter()
    duplicate_line_count = 0
    for line in text.split(b"\n"):
        is_duplicate = line in seen
        duplicate_line_count += is_duplicate
        failed_rule = "boilerplate" if is_duplicate else _first_failed_rule(line, rules)
        if failed_rule:
            failure_counts[failed_rule] += 1
        else:
            clean_lines.append(line)
        if line.strip():
            seen.add(line)

    words = text.split()
    clean_text = b"\n".join(clean_lines)
    word_chars = _count_word_chars(text)
    repeat_word_count = _count_words_in_repeated_ngrams(words, rules.window_words)
    removed_ratio = (word_chars - _count_word_chars(clean_text)) / max(1, word_chars)
    base_failed = len(
        words
    ) < rules.min_words or 100 * repeat_word_count > rules.max_repeat_percent * len(
        words
    )
    return {
        **dict(
            zip(
                _COUNT_FIELDS,
                (
                    len(words),
                    word_chars,
                    _count_symbols(text),
                    duplicate_line_count,
                    repeat_word_count,
                ),
            )
        ),
        "base_failed": base_failed,
        "kept": not base_failed and removed_ratio <= rules.max_lost_share,
        **{f"n_{rule}_lines": failure_counts[rule] for rule in _LINE_RULES},
        "lost_share": removed_ratio,
        "clean_text": clean_text,
    }


def _first_failed_rule(line: bytes, rules: QualityRules) -> str | None:
    """Return the first rule that the line fails, or None. Blank lines pass to preserve paragraph breaks."""
    lowered = line.lower()
    words = lowered.split()
    decoded = lowered.decode(errors="replace")
    if not words:
        return None
    separator_count = (
        0
        if _SEPARATORS.isdisjoint(words)
        else sum(word in _SEPARATORS for word in words)
    )
    if separator_count >= max(
        2, rules.separator_share * len(words)
    ) or _MENU_ENTRY.fullmatch(decoded):
        return "navigation"
    is_notice = len(words) <= rules.notice_words and any(
        phrase in lowered for phrase in _BOILERPLATE
    )
    if is_notice or sum(map(eq, words, words[1:])) > rules.stutter_share * len(words):
        return "boilerplate"
    symbol_count = _count_symbols(line) + len(_REPEATED_MARKS.findall(line))
    if symbol_count > rules.marks_per_word * len(words) or not _SENTENCE_END.search(
        decoded
    ):
        return "punctuation"
    return None


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES))


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, _SYMBOLS))


def _count_words_in_repeated_ngrams(words: list[bytes], n: int) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact comparison."""
    hashes = ngram_hashes(word_hashes(words), n)[-1]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    first_start_by_ngram: dict[bytes, int] = {}
    covered = bytearray(len(words))
    for start in np.flatnonzero(counts[inverse] > 1).tolist():
        first_start = first_start_by_ngram.setdefault(
            b" ".join(words[start : start + n]), start
        )
        if first_start != start:
            covered[first_start : first_start + n] = covered[start : start + n] = (
                b"\1" * n
            )
    return covered.count(1)

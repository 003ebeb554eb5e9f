"""Secret detection and redaction using known patterns and a token efficiency heuristic.

A BPE vocabulary encodes words and identifiers at three or more characters per token, but random strings at only one
or two. Long strings with a low characters-per-token ratio are reported, unless they match a known digest or
identifier format.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, length
from pyspark.sql.pandas.types import from_arrow_type

from tagtide.llm.rows import unique_column_name
from tagtide.llm.words import iter_text_bytes

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 2.0

# Pre-tokenization regex that splits text before byte-level BPE is applied.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of an unbroken string, so long candidates are tokenized in slices.
_SLICE_CHARS = 512


class _SecretPattern(NamedTuple):
    """Pattern for one kind of secret: leading context, value prefix, character class and minimum value length."""

    kind: str
    lead: str
    prefix: str
    alphabet: str
    min_length: int


_KNOWN_PATTERNS = (
    _SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "[A-Za-z0-9+/_.=-]",
        6,
    ),
    _SecretPattern("access", "", "AKIA", "[A-Z0-9]", 20),
    _SecretPattern("hex", "", "", "[0-9a-f]", 24),
)
# Any long string of key-like characters is a candidate and must be confirmed by the characters-per-token check.
_CANDIDATE_PATTERN = _SecretPattern("random", "", "", "[A-Za-z0-9+/_-]", 20)
_ALL_PATTERNS = (*_KNOWN_PATTERNS, _CANDIDATE_PATTERN)
PATTERN_KINDS = tuple(pattern.kind for pattern in _KNOWN_PATTERNS)

# Digests and identifiers that tokenize poorly but are not secrets. Matches only whole segments of a candidate.
_ALLOWLIST_REGEX = re.compile(
    r"""
    (?<![A-Za-z0-9])
    (?: (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})                                   # UUID
      | (?i:(?:0x)?(?:[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32}))  # SHA-2, SHA-1, MD5
      | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]{22,}                               # subresource integrity
      | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                        # ULID
      | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26}                                             # IBAN
    )
    (?![A-Za-z0-9])
    """,
    re.VERBOSE,
)
# One segment of a name, path or date: a single-case or camel-case word, a number, or both.
_NAME_PART = re.compile(r"[0-9]*+(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+")
_SEPARATOR = re.compile(r"[+/_-]")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add a `secrets` column with the spans detected in the full `text`, ordered by start and then by kind.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and the `value_start` of the secret itself.
    The kinds are `assign` (an assignment to a key such as password, including the key), `access` (an access key ID),
    `hex` (a long lowercase hex string) and `random` (below `max_chars_per_token` and not contained in another span).
    `vocabulary_path` points to a tiktoken rank file and defaults to the one in the TOKENIZER_DIR directory.

    Rows are scanned independently, regardless of ID. Null and empty texts have no spans, an existing `secrets` column
    is overwritten, and empty input returns an empty DataFrame.
    """
    secrets_col = _build_scan_column(
        docs.sparkSession,
        vocabulary_path,
        max_chars_per_token,
        lambda text, spans: spans,
        _SPANS_TYPE,
    )
    return docs.withColumn("secrets", secrets_col)


def redact_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `placeholder`, merging overlapping spans.

    All rows and columns are kept, and `n_chars`, if present, is recomputed for redacted rows. Rows without secrets,
    including those with null text, are unchanged.
    """

    def redact(text: str, spans: list[_Span]) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted((span.value_start, span.end) for span in spans):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if spans else None

    temp_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    redacted_text = _build_scan_column(
        docs.sparkSession, vocabulary_path, max_chars_per_token, redact, pa.string()
    )
    return docs.withColumn(temp_col, redacted_text).withColumns(updates).drop(temp_col)


def _build_scan_column(
    spark: SparkSession,
    vocabulary_path: str | None,
    max_chars_per_token: float,
    result_fn: Callable[[str, list[_Span]], object],
    result_type: pa.DataType,
) -> Column:
    """Build a column that applies `result_fn` to each text and its detected spans.

    The rank file is read on the driver and broadcast to the executors.
    """
    rank_file = spark.sparkContext.broadcast(
        _resolve_vocabulary_path(vocabulary_path).read_bytes()
    )

    @arrow_udf(from_arrow_type(result_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rank_file.value, max_chars_per_token)
        for texts in batches:
            yield pa.array(
                [result_fn(text, spans) for text, spans in scanner.scan(texts)],
                result_type,
            )

    return scan(col("text").cast("binary"))


def _resolve_vocabulary_path(vocabulary_path: str | None) -> Path:
    if vocabulary_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tiktoken rank file, or set TOKENIZER_DIR to a folder with {VOCABULARY_FILE}."
        )
    return (
        Path(vocabulary_path)
        if vocabulary_path
        else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


class _Scanner:
    """Scans the Arrow batches of a single task for secrets."""

    def __init__(self, rank_file: bytes, max_chars_per_token: float):
        self._rank_file = rank_file
        self._max_chars_per_token = max_chars_per_token
        self._encoding: tiktoken.Encoding | None = None

    def scan(self, texts: pa.Array) -> Iterator[tuple[str, list[_Span]]]:
        """Yield each text with its spans. Patterns are prefiltered in Arrow because most texts match none."""
        match_masks = [
            pc.match_substring_regex(
                texts, f"{lead}{prefix}{alphabet}{{{min_length - len(prefix)}}}"
            ).to_pylist()
            for _, lead, prefix, alphabet, min_length in _ALL_PATTERNS
        ]
        for content, *match_flags in zip(iter_text_bytes(texts), *match_masks):
            text = content.decode(errors="replace")
            spans = [
                span
                for pattern, has_match in zip(_ALL_PATTERNS, match_flags)
                if has_match
                for span in _find_matches(pattern, text)
            ]
            yield text, list(
                self._confirmed(text, sorted(spans, key=lambda span: span.start))
            )

    def _confirmed(self, text: str, spans: list[_Span]) -> Iterator[_Span]:
        max_end = 0
        for span in spans:
            if (
                span.kind in PATTERN_KINDS
                or span.end > max_end
                and self._is_random(text[span.start : span.end])
            ):
                max_end = max(max_end, span.end)
                yield span

    def _is_random(self, candidate: str) -> bool:
        remainder = _ALLOWLIST_REGEX.sub("", candidate)
        if len(remainder) < _CANDIDATE_PATTERN.min_length or all(
            map(_NAME_PART.fullmatch, _SEPARATOR.split(remainder))
        ):
            return False
        return len(remainder) / self._token_count(remainder) < self._max_chars_per_token

    def _token_count(self, text: str) -> int:
        if self._encoding is None:
            entries = map(bytes.split, self._rank_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._encoding = tiktoken.Encoding(
                "scan",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        slices = (
            text[start : start + _SLICE_CHARS]
            for start in range(0, len(text), _SLICE_CHARS)
        )
        return sum(
            len(self._encoding.encode_ordinary(text_slice)) for text_slice in slices
        )


def _find_matches(pattern: _SecretPattern, text: str) -> Iterator[_Span]:
    """Yield leftmost non-overlapping matches, skipping values shorter than the pattern's minimum length."""
    for match in re.finditer(
        f"{pattern.lead}({pattern.prefix}{pattern.alphabet}+)", text, re.ASCII
    ):
        if len(match[1]) >= pattern.min_length:
            yield _Span(pattern.kind, match.start(), match.end(), match.start(1))

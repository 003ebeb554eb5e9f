"""Convert post HTML to plain text, previews and tokens."""

import html
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, StringType

# The scorers' HTML tag pattern, the dashboard placeholder for posts without text, and the preview suffix.
SIMPLE_TAG_PATTERN = r"<[^<]+?>"
NO_TEXT = "[No text]"
ELLIPSIS = "..."

# Preview lengths, in code points.
DASHBOARD_PREVIEW_LENGTH = 200
PUBLISHER_PREVIEW_LENGTH = 80
REPORT_PREVIEW_LENGTH = 60

_TOKEN = r"\p{L}+(?:'\p{L}+)?"

# Markup is a comment, a hidden element or a tag. Templates can nest, so their tags are paired in a later step.
_HIDDEN_ELEMENTS = ("script", "style")
_COMMENT = r"!--.*?-->"
_HIDDEN = rf"({'|'.join(_HIDDEN_ELEMENTS)})(?=[\s/>])[^>]*+>.*?</\1(?=[\s/>])[^>]*+>"
_TAG = r"/?[a-z][^>]*+>"
_MARKUP = rf"(?is)<(?:{_COMMENT}|{_HIDDEN}|{_TAG})"

# Per markup type: opening delimiter, closing delimiter, and a replacement that parses like an unclosed opening delimiter.
_MARKUP_DELIMITERS = [
    ("<", ">", "&lt;"),
    ("<!--", "-->", "&lt;!--"),
    *[(f"<{name}", rf"</{name}[\s/>]", "<x") for name in _HIDDEN_ELEMENTS],
]
_LONG_POST_BYTES = 2_000

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_tags(content: Column | str) -> Column:
    """Remove anything resembling an HTML tag without adding whitespace. Entities such as `&amp;` are not decoded."""
    return regexp_replace(content, SIMPLE_TAG_PATTERN, "")


def display_text(content: Column) -> Column:
    """Return the content with tags stripped, or a placeholder if the input is null or empty."""
    return when(content != "", strip_tags(content)).otherwise(NO_TEXT)


def preview(text: Column | str, length: int) -> Column:
    """Return the first `length` code points followed by an ellipsis, even if the text was not truncated."""
    return concat(substring(text, 1, length), lit(ELLIPSIS))


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase words, in order. A word may contain one straight or curly apostrophe."""
    normalized = replace(lower(coalesce(text, lit(""))), lit("\u2019"), lit("'"))
    return regexp_extract_all(normalized, lit(_TOKEN), 0)


def extract_content_words(content: Column | str) -> Column:
    """Return the distinct tokens in post HTML, excluding inline hashtags."""
    return array_distinct(tokens(regexp_replace(strip_tags(content), r"#\S*", "")))


def join_with_commas(texts: Column | str) -> Column:
    """Join an array into a comma-separated string, treating null elements as empty strings."""
    return array_join(texts, ",", "")


def clean_html(content: Column) -> Column:
    """Extract plain text: split on markup, decode and trim each fragment, and join with single spaces.

    Comments and script, style and template elements are removed along with their contents. Null input returns ''.
    """
    may_have_template = content.contains("</t") | content.contains("</T")
    content = when(
        octet_length(content) > _LONG_POST_BYTES, _escape_unclosed_markup(content)
    ).otherwise(content)
    fragments = split(coalesce(content, lit("")), _MARKUP)
    markup = when(may_have_template, regexp_extract_all(content, lit(_MARKUP), 0))
    return array_join(array_remove(_decode_visible_text(fragments, markup), ""), " ")


def _escape_unclosed_markup(content: Column) -> Column:
    """Escape unclosed opening delimiters, since scanning ahead from each one would take quadratic time."""

    def apply_escape_rule(text: Column, rule: Column) -> Column:
        start = rule[0]
        closed_prefix_pattern = rule[1]
        replacement = rule[2]
        closed_prefix = coalesce(regexp_substr(text, closed_prefix_pattern), lit(""))
        return concat(
            closed_prefix,
            regexp_replace(
                substr(text, F.length(closed_prefix) + 1), start, replacement
            ),
        )

    rules = [
        [f"(?i){start}", rf"(?is)\A.*{end}", replacement]
        for start, end, replacement in _MARKUP_DELIMITERS
    ]
    return aggregate(lit(rules), content, apply_escape_rule)


def _decode_visible_text(fragments: Column, markup: Column) -> Column:
    """Decode and trim text fragments. If the `markup` between them is provided, blank out those inside templates.

    Uses a Python UDF because Spark has no HTML entity table. Helpers are nested so they are pickled by value for executors.
    """
    # Python rejects int conversion of thousands of digits, and eight significant digits already exceed the Unicode range.
    entity_pattern = re.compile(
        r"&(?:#0*([0-9]{1,8})[0-9]*|#[xX]([0-9a-fA-F]+)|[0-9a-zA-Z]+);?"
    )
    template_tag_pattern = re.compile(r"<(/?)template[\s/>]", re.ASCII | re.IGNORECASE)

    def decode_entity(match: re.Match) -> str:
        if match.lastindex is None:
            return html.unescape(match[0])
        code_point = int(match[1]) if match[1] else int(match[2], 16)
        # `html.unescape` drops control characters and noncharacters, whereas HTML5 preserves them.
        return html.unescape(f"&#x{code_point:x};") or chr(code_point)

    def build_template_mask(
        fragment_lists: pa.Array, tag_lists: pa.Array
    ) -> np.ndarray:
        depth_changes = np.zeros(len(fragment_lists.values), np.int32)
        for row in np.flatnonzero(tag_lists.is_valid()):
            open_stack = []
            for next_index, tag in enumerate(
                tag_lists[row].as_py(), fragment_lists.offsets[row].as_py() + 1
            ):
                if (match := template_tag_pattern.match(tag)) and not match[1]:
                    open_stack.append(next_index)
                elif match and open_stack:
                    depth_changes[[open_stack.pop(), next_index]] = 1, -1
        return np.cumsum(depth_changes) > 0

    @arrow_udf(ArrayType(StringType()))
    def decode_fragments(fragment_lists: pa.Array, tag_lists: pa.Array) -> pa.Array:
        texts = pc.if_else(
            build_template_mask(fragment_lists, tag_lists), "", fragment_lists.values
        )
        has_entity = pc.match_substring(texts, "&")
        decoded = [
            entity_pattern.sub(decode_entity, text)
            for text in texts.filter(has_entity).to_pylist()
        ]
        texts = pc.replace_with_mask(texts, has_entity, pa.array(decoded, texts.type))
        return pa.ListArray.from_arrays(
            fragment_lists.offsets, pc.utf8_trim(texts, _WHITE_SPACE)
        )

    return decode_fragments(fragments, markup)

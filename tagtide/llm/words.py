"""Word counting and hashing helpers for corpus operators. Words are split on ASCII whitespace, as in `bytes.split`."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"

# The golden ratio as a 64-bit fraction, the standard multiplier for mixing hash bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def apply_text_udf(
    func: Callable[[bytes], object], text: Column, result_type: pa.DataType
) -> Column:
    """Apply `func` to the UTF-8 bytes of each text in an Arrow UDF, treating null as empty."""

    @arrow_udf(from_arrow_type(result_type))
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(map(func, iter_text_bytes(texts)), result_type, size=len(texts))

    return apply(text.cast("binary"))


def iter_text_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over a binary column, treating null as empty. Values are copied out of Arrow one at a time."""
    return (text.as_py() or b"" for text in texts)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Combine word hashes into n-gram hashes, returning one array for each n from 1 to `max_n`."""
    hashes_by_order = [hashes]
    for offset in range(1, max_n):
        hashes_by_order.append(
            hashes_by_order[-1][:-1] * _HASH_MULTIPLIER + hashes[offset:]
        )
    return hashes_by_order

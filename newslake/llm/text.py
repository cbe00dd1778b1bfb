"""Words, shingles and Arrow plumbing shared by the text jobs.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split()`` cuts UTF-8 text at exactly
these six, and ``bytes.lower()`` changes only A-Z, so Python tasks work on the
bytes of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def words(text: Column) -> Column:
    """The words of a text as an array; NULL counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a stable fold.
    A NULL id gives 0 for its fold text ``""``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


class WordCodes(dict):
    """64-bit code of a word, the same in every process; remembers up to
    ``limit`` words, so memory stays bounded on any vocabulary."""

    def __init__(self, limit: int = 500_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        self[word] = code
        return code

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that all bits depend on all input bits."""
    codes = (codes ^ (codes >> _SHIFT)) * _MIX
    codes = (codes ^ (codes >> _SHIFT)) * _MIX
    return codes ^ (codes >> _SHIFT)


def shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of every run of ``width`` words in order. A shorter, non-empty
    text is one run."""
    if not len(codes):
        return codes
    width = min(width, len(codes))
    out = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        out = mixed(out + codes[i : len(codes) - width + 1 + i])
    return out


def map_rows(df: DataFrame, start: Callable[[], Callable[[dict], dict]], schema: str, at_once: int | None = None) -> DataFrame:
    """Run a function over Arrow batches as dicts of column lists.

    ``start`` is called once in each task and returns the function, so that a
    task can set up a tokenizer or a cache. ``at_once`` bounds the rows of a
    call, for functions whose results are as large as the texts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for at in range(0, batch.num_rows, at_once or max(1, batch.num_rows)):
                out = each(batch.slice(at, at_once).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in types], schema=types)

    return df.mapInArrow(run, schema)

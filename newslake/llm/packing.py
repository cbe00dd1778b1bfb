"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.text import map_rows
from newslake.workspace import ensure_checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
# Pieces packed together in one task. A bucket wastes part of one sequence.
BUCKET_PIECES = 1 << 14
# Words whose token ids a Python worker remembers.
CACHED_WORDS = 1_000_000
# Documents tokenized at once; their ids take more memory than their texts.
DOCUMENTS = 256
# Letters only, and perhaps one mark after them.
PLAIN_WORD = re.compile(rb"([A-Za-z]+)([.,]?)")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class TokenIds(dict):
    """Token ids of a word as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space, lower-case and part letters from
    punctuation: the ids of a text are then those of its words in turn, and a
    distinct word is tokenized once while it is remembered. Words of plain
    letters go straight to the model.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        sample = "Two words, and\nÉtés."
        if self.of(sample.encode()) != self._packed(self.tokenizer.encode(sample, add_special_tokens=False).ids):
            raise ValueError("the tokenizer must work on single lower-cased words")

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self._packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif word != (lower := word.lower()):
            ids = self[lower]
        else:
            ids = self._packed([t.id for t in self.tokenizer.model.tokenize(word.decode())])
        self[word] = ids
        return ids

    def of(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=1)
def token_ids(tokenizer_json: str) -> TokenIds:
    """The remembered words serve all tasks of a Python worker."""
    return TokenIds(tokenizer_json)


def pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1,
           keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length,
    ids_crc32`` and, on request, the packed ``ids`` themselves.

    A document is its token ids and ``end_id``; one longer than ``capacity``
    is cut into pieces of that length, the last one shorter. A NULL or empty
    text is the end id alone.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    end, step = end_id.to_bytes(4, "little"), 4 * capacity
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def start():
        tokens = token_ids(tokenizer_json)

        def each(batch: dict) -> dict:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokens.of(text) + end
                for i, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(names, [])

        return each

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), start, schema, DOCUMENTS)


class OpenBins:
    """The bins by remaining capacity, with a segment tree over capacities
    that tells which have an open bin."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, which: int) -> None:
        self.bins[room].append(which)
        at = room + self.leaves
        while at and not self.open[at]:
            self.open[at] = 1
            at //= 2

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the bin with the least room for ``length``."""
        tree, at = self.open, length + self.leaves
        while not tree[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if tree[2 * at] else 2 * at + 1
        room = at - self.leaves
        which = self.bins[room].pop()
        if not self.bins[room]:
            tree[at] = 0
            at //= 2
            while at and not (tree[2 * at] or tree[2 * at + 1]):
                tree[at] = 0
                at //= 2
        return room, which


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, for lengths in decreasing order."""
    bins, count, where, offsets = OpenBins(capacity), 0, [], []
    for length in lengths:
        room, which = bins.tightest(length) or (capacity, count)
        count += which == count
        where.append(which)
        offsets.append(capacity - room)
        if room > length:
            bins.add(room - length, which)
    return where, offsets


def packed(parts: DataFrame, capacity: int = 4096, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by best-fit decreasing.

    The pieces are dealt into even buckets by their place in a stored copy, so
    no id or repeated row makes a bucket large; each bucket is packed on its
    own and leaves one sequence less full at worst. Every piece is placed once
    and sequences have no gaps.
    """
    ensure_checkpoint_dir(parts.sparkSession)
    stored = parts.checkpoint()
    buckets = max(1, round(stored.count() / bucket_pieces))
    dealt = stored.withColumn("__bucket", F.pmod(F.monotonically_increasing_id(), F.lit(buckets)))

    def pack(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        where, offsets = best_fit(bucket["length"].to_pylist(), capacity)
        first = bucket["__bucket"][0].as_py() << 32
        bucket = bucket.drop_columns("__bucket").append_column("sequence_id", pa.array([first + w for w in where], pa.int64()))
        return bucket.append_column("offset", pa.array(offsets, pa.int64()))

    schema = ", ".join(f"{n} {t}" for n, t in stored.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("__bucket").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents: one row for each piece with its sequence
    and offset, and its token ids on request. An empty table gives no rows."""
    parts = pieces(docs, tokenizer, capacity, keep_ids=keep_ids)
    # Ids take up to 16 KB a piece, so fewer of those go into one task.
    return packed(parts, capacity, BUCKET_PIECES // 8 if keep_ids else BUCKET_PIECES)

"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

A pattern is a window of consecutive benchmark words. Texts are lower-cased and reduced to words with
one space between them, so a pattern is a plain byte string. Patterns are cut to a common length m.
For every block of bytes, a shift table tells how far the search may move on, because no pattern has
that block nearer to its end. Where the shift is 0, a hash of the pattern's last and first bytes picks
the few patterns to compare byte for byte.

The search moves through many stretches of text at the same time, one numpy step for all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from .words import chunks, mix, text_bytes
from .work import id_and_text

WINDOW_WORDS = 10
# Benchmark text held in memory at once; larger benchmarks are searched for in several blocks.
PATTERN_TEXT_BYTES = 8_000_000

_TABLE_BITS = 18
_STRETCH = 1024
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Digits, lower-case letters and all bytes of non-ASCII characters form words; everything else parts them.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def windows(words: list[bytes], size: int) -> set[bytes]:
    """Every run of ``size`` words as a pattern; fewer words, but not none, are one pattern."""
    if not words:
        return set()
    return {b" %b " % b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


class Matcher:
    """Search tables for patterns that are at least ``length`` bytes long."""

    def __init__(self, patterns: list[bytes]):
        self.length = m = min(map(len, patterns))
        self.block = b = min(8, m // 2)
        self.shifts = np.full(1 << _TABLE_BITS, m - b + 1, np.int64)
        heads = np.frombuffer(b"".join(bytes(8) + p[:m] for p in patterns), np.uint8).reshape(len(patterns), m + 8)
        for end in range(b, m + 1):
            np.minimum.at(self.shifts, self._slot(heads, end + 7), m - end)
        buckets = defaultdict(list)
        for key, pattern in zip(self._bucket(heads, m + 7).tolist(), patterns, strict=True):
            buckets[key].append(pattern)
        self.buckets = dict(buckets)
        self.keys = np.array(sorted(buckets), np.uint64)

    @staticmethod
    def _last8(data: np.ndarray, at) -> np.ndarray:
        """The eight bytes that end at position ``at``, as one number with the last byte on top."""
        if data.ndim == 2:
            return np.ascontiguousarray(data[:, at - 7:at + 1]).view(np.uint64)[:, 0]
        return np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))[at - 7]

    def _slot(self, data: np.ndarray, at) -> np.ndarray:
        return ((self._last8(data, at) >> np.uint64(64 - 8 * self.block)) * _FACTOR) >> np.uint64(64 - _TABLE_BITS)

    def _bucket(self, data: np.ndarray, at) -> np.ndarray:
        span = min(8, self.length)
        last = self._last8(data, at) >> np.uint64(64 - 8 * span)
        first = self._last8(data, at - self.length + span) >> np.uint64(64 - 8 * span)
        return mix(last * _FACTOR + first)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """``(start, pattern)`` of every occurrence. ``text`` begins with eight bytes that are not searched."""
        data = np.frombuffer(text, np.uint8)
        at = np.arange(7 + self.length, len(data), _STRETCH)
        ends = np.minimum(at + _STRETCH, len(data))
        found = []
        while len(at):
            shift = self.shifts[self._slot(data, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < ends
            at, ends = at[inside], ends[inside]
        at = np.concatenate(found) if found else np.zeros(0, np.int64)
        if len(at):
            keys = self._bucket(data, at)
            spot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            same = self.keys[spot] == keys
            for end, key in zip(at[same].tolist(), keys[same].tolist(), strict=True):
                start = end - self.length + 1
                for pattern in self.buckets[key]:
                    if text.startswith(pattern, start):
                        yield start, pattern


class Benchmark:
    """Patterns of benchmark items, with the items that each belongs to."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.items = defaultdict(set)
        for item, text in items:
            for pattern in windows(words_of(text.encode()), size):
                self.items[pattern].add(item)
        # Short items would shorten every shift, so they are searched for on their own.
        long = [p for p in self.items if len(p) >= 24]
        short = [p for p in self.items if len(p) < 24]
        self.matchers = [Matcher(p) for p in (long, short) if p]

    def search(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, set[str]]]:
        """``(text, first word, end word, items)`` of every occurrence in texts given as words."""
        parts = [b" %b \n" % b" ".join(words) for words in texts]
        starts = np.cumsum([8, *map(len, parts)])
        joined = bytes(8) + b"".join(parts)
        spaces: dict[int, np.ndarray] = {}
        for matcher in self.matchers:
            for at, pattern in matcher.find(joined):
                i = int(np.searchsorted(starts, at, "right")) - 1
                if i not in spaces:
                    spaces[i] = np.flatnonzero(np.frombuffer(parts[i], np.uint8) == 32)
                first = int(np.searchsorted(spaces[i], at - starts[i]))
                yield i, first, first + pattern.count(b" ") - 1, self.items[pattern]


def _scan(shared, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in chunks(bounds):
                words = [words_of(data[a:b].tobytes()) for a, b in zip(bounds[lo:hi], bounds[lo + 1:hi + 1], strict=True)]
                part = batch.slice(lo, hi - lo)
                hits = [list(x) for x in part.column("hits").to_pylist()]
                items = [set(x) for x in part.column("items").to_pylist()]
                for i, first, end, names in benchmark.search(words):
                    hits[i] += range(first, end)
                    items[i] |= names
                hits, items = [sorted(set(x)) for x in hits], [sorted(x) for x in items]
                out = [part.column("doc_id")]
                if last:
                    out += [pa.array(map(len, words), pa.int64()), pa.array(map(len, hits), pa.int64())]
                else:
                    out += [part.column("text"), pa.array(hits, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [*out, pa.array(items, pa.list_(pa.string()))],
                    ["doc_id", *(["n_words", "n_hit"] if last else ["text", "hits"]), "items"])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark items that occur in each document, and how many of its words they cover.

    Returns for each row of ``docs``: ``doc_id, n_words, n_hit, items``. A word is hit if it lies in an
    occurrence of ``window_words`` consecutive words of an item (of the whole item, if it has fewer).
    ``items`` are the ids of occurring items as sorted distinct strings. Null or empty texts have no
    words; items with a null id or without words never occur; repeated rows come back as often as they
    came. The benchmark is a set of test questions, not a corpus: it is read by the driver in blocks of
    bounded size, and each block is searched for in all documents.
    """
    spark = docs.sparkSession
    items = id_and_text(benchmark, item_id_col, item_text_col).where("doc_id is not null").select(
        F.col("doc_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // PATTERN_TEXT_BYTES
    out = id_and_text(docs, id_col, text_col)
    found = StructType([out.schema["doc_id"]]).add("n_words", "long").add("n_hit", "long").add("items", ArrayType(StringType()))
    out = out.withColumn("hits", F.array().cast("array<int>")).withColumn("items", F.array().cast("array<string>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in rows], window_words))
        last = block == blocks - 1
        out = out.mapInArrow(_scan(shared, last), found if last else out.schema)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without rows whose text holds a benchmark passage. Each row is judged by itself, so ids may repeat or be missing."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return contamination(rows, benchmark, "row").where("n_hit = 0").select("doc_id.*")

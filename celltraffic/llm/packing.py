"""Pack tokenised documents into as few fixed-length training sequences as possible.

At most two pieces longer than a third of a sequence fit into one, so these are matched first: each
longest piece takes the longest partner that still fits. Shorter pieces then go, longest first, to
the fullest sequence with room for them.

Only lengths matter for this, and there are no more lengths than tokens in a sequence. So the driver
plans on the number of pieces of each length, for whole runs of equal sequences at once; plan and run
time are bounded by the capacity, however many documents there are. Tasks then give every piece its
place by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from .words import chunks, hash_words, text_bytes
from .work import id_and_text, saved

CAPACITY = 4096
END_ID = 1
# Distinct words whose token ids a task remembers.
_REMEMBERED = 1_000_000
# Words are encoded in lines of so many, with a separator after each: one call costs more than a word.
_WORDS_PER_LINE = 64
_SEPARATOR = "\x01"
# Pieces that are numbered together in one task.
_PIECES_PER_SLICE = 200_000


class WordTokenizer:
    """Token ids of whole texts, encoding every distinct word once.

    For tokenizers that ignore case and never join characters across white space. Words are told apart
    by 64-bit hashes.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._separator = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)  # sorted; each with the place and number of its ids
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        if len(self._separator) == 1:
            lines = [f" {_SEPARATOR} ".join([*words[i:i + _WORDS_PER_LINE], ""]) for i in range(0, len(words), _WORDS_PER_LINE)]
            ids, _ = self._encode_lines(lines)
            ends = np.flatnonzero(ids == self._separator[0])
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        # Some word has the separator in it.
        return self._encode_lines(words)

    def _encode_lines(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), "<u4", sizes.sum()), sizes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._encode_words(words)
        at = np.searchsorted(self._words, hashes)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._words = np.insert(self._words, at, hashes)
        self._ids = np.append(self._ids, ids)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        hashes, offsets, starts = hash_words(data, bounds)
        distinct, example, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._words) > _REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self._words, assume_unique=True)
        ends = np.append(starts[1:], bounds[-1])
        self._learn(distinct[new], [data[starts[i]:ends[i]].tobytes().strip().decode() for i in example[new]])
        spot = np.searchsorted(self._words, distinct)[numbers]
        sizes = self._sizes[spot]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[spot] - before[:-1], sizes) + np.arange(before[-1])]
        return np.split(ids, before[offsets[1:-1]])


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in chunks(bounds):
                rows = [(i, start // (4 * capacity), start // 4, len(piece) // 4, zlib.crc32(piece))
                        for i, ids in enumerate(tokenizer.encode(data, bounds[lo:hi + 1]), lo) for ids in [ids.tobytes() + end]
                        for start in range(0, len(ids), 4 * capacity) for piece in [ids[start:start + 4 * capacity]]]
                doc, piece, start, length, crc = map(pa.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(doc), piece.cast(pa.int32()), start, length, crc],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, given their number by length.

    Rows of ``length, first, copies, sequence, offset``: from piece number ``first`` of that length on,
    each next ``copies`` pieces go one after another to the next sequence from ``sequence`` on, at ``offset``.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    used: Counter[int] = Counter()
    sequences = 0
    gaps: list[tuple[int, int, int]] = []  # (room left, first sequence, number of sequences), sorted

    def put(length: int, number: int, copies: int, sequence: int, room: int, keep: bool = True) -> None:
        rows.append((length, used[length], copies, sequence, capacity - room))
        used[length] += number * copies
        if keep and room > copies * length:
            insort(gaps, (room - copies * length, sequence, number))

    left = {n: c for n, c in counts.items() if 3 * n > capacity}
    while lengths := sorted(n for n in left if left[n]):
        longest = lengths[-1]
        number = left[longest]
        partners = lengths[:bisect_right(lengths, capacity - longest)]
        if number == 1 and longest in partners:
            partners.remove(longest)
        if partners:
            number = number // 2 if partners[-1] == longest else min(number, left[partners[-1]])
        put(longest, number, 1, sequences, capacity, keep=not partners)
        left[longest] -= number
        if partners:
            put(partners[-1], number, 1, sequences, capacity - longest)
            left[partners[-1]] -= number
        sequences += number

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        todo = counts[length]
        while todo:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                room, sequence, number = capacity, sequences, -(-todo // (capacity // length))
                sequences += number
            else:
                room, sequence, number = gaps.pop(at)
            copies = min(room // length, todo)
            full = min(number, todo // copies)
            if full < number:
                insort(gaps, (room, sequence + full, number - full))
            put(length, full, copies, sequence, room)
            todo -= full * copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = shared.value.T
        for batch in batches:
            size, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            # Plans have one sorted run of rows for each length; look for (length, number) in it.
            lo = np.searchsorted(length, size, "left")
            hi = np.searchsorted(length, size, "right") - 1
            while (lo < hi).any():
                middle = (lo + hi + 1) // 2
                below = first[middle] <= number
                lo, hi = np.where(below, middle, lo), np.where(below, hi, middle - 1)
            nth = number - first[lo]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "piece", "start", "length", "ids_crc32"]).columns,
                 pa.array(sequence[lo] + nth // copies[lo]), pa.array(offset[lo] + nth % copies[lo] * size)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens, closed by ``end_id``, in sequences of at most ``capacity`` tokens.

    Returns for each piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only documents
    longer than a sequence are cut. A null or empty text is its end token alone. Repeated rows and rows
    without an id are packed like any other. An empty table gives an empty result. ``tokenizer_path``
    names a file of the tokenizers library that every executor can read.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(texts.mapInArrow(_pieces(tokenizer_path, capacity, end_id), columns), "pieces")
    # Equal lengths may make up any share of the pieces, so they are numbered slice by slice.
    slices = 1 + pieces.count() // _PIECES_PER_SLICE
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = saved(sliced.groupBy("length", "slice").agg(F.count("*").alias("n")), "lengths")
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    numbered = (sliced.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["length", "slice"])
                .withColumn("number", F.col("earlier") + F.col("nth")))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    return numbered.mapInArrow(_place(shared), f"{columns}, sequence_id long, offset long")

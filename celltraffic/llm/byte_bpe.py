"""Byte-level BPE: texts to token ids and back, with the rank files of the tiktoken library.

A text is split into pieces by a pattern, and the bytes of each piece are merged by rank: the adjacent pair
of tokens with the lowest rank first, the leftmost of equals. Merges wait in a queue with a bucket of
positions for each rank. Two levels of bitmaps say which buckets are filled, so the next rank is their first
set bit. Tokens are a linked list over the bytes. A merge outdates the pairs beside it; their entries stay in
the queue and are skipped when they come up. So n bytes take about n steps, also if they are a megabyte
without a space. For the same reason all new pieces of a batch go through one queue, one behind the other:
nothing merges across their edges, so each piece sees its own merges in its own order.

Tasks remember the ids of pieces, as most pieces of a text are common words.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .words import chunks, text_bytes
from .work import id_and_text

# English clitics, then words, numbers and signs, each with the space before it, then other white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ranks under one bit of the upper bitmap.
_RANKS_PER_GROUP = 256
# Bytes of pieces that a task remembers.
_REMEMBERED_BYTES = 12 << 20
# Pieces of one text that are held at once.
_PIECES_AT_ONCE = 200_000


class RankQueue:
    """Positions in buckets by rank; the lowest rank comes first."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self._ranks: dict[int, int] = {}
        self._groups = 0

    def __bool__(self) -> bool:
        return self._groups != 0

    def push(self, rank: int, positions: list[int]) -> None:
        if rank in self.buckets:
            self.buckets[rank] += positions
            return
        self.buckets[rank] = positions
        group, bit = divmod(rank, _RANKS_PER_GROUP)
        self._ranks[group] = self._ranks.get(group, 0) | 1 << bit
        self._groups |= 1 << group

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and all its positions from left to right."""
        group = (self._groups & -self._groups).bit_length() - 1
        ranks = self._ranks[group]
        first = ranks & -ranks
        self._ranks[group] = ranks ^ first
        if ranks == first:
            self._groups ^= 1 << group
        rank = group * _RANKS_PER_GROUP + first.bit_length() - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes and decodes whole texts by the ranks of tokens, which must include all single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(pattern)
        self._pairs = np.array([self.ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self._known: dict[str, bytes] = {}
        self._held = 0

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece; no piece may be empty."""
        data = b"".join(pieces)
        size, ranks, queue = len(data), self.ranks, RankQueue()
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        raw = np.frombuffer(data, np.uint8).astype(np.int64)
        # The rank of each byte's merge with the next one, none at the end of a piece.
        first = np.append(self._pairs[raw[:-1] * 256 + raw[1:]], -1)
        first[ends - 1] = -1
        at = np.argsort(first, kind="stable")
        at = at[np.searchsorted(first[at], 0):]
        for run in np.split(at, np.flatnonzero(np.diff(first[at])) + 1) if len(at) else []:
            queue.push(int(first[run[0]]), run.tolist())

        waiting, after = array("q", first.tobytes()), array("q", range(1, size + 1))
        before = np.arange(-1, size)
        before[0] = -1
        before[ends] = -1
        before = array("q", before.tobytes())
        tokens, starts = array("q", self._bytes[raw].tobytes()), bytearray(b"\x01") * size
        buckets = queue.buckets
        while queue:
            rank, positions = queue.pop()
            for n, left in enumerate(positions):
                if waiting[left] != rank:
                    continue
                gone = after[left]
                end = after[gone]
                tokens[left] = rank
                after[left] = end
                waiting[gone] = -1
                starts[gone] = 0
                lowest = new = -1
                if before[end] == gone:
                    before[end] = left
                    new = ranks.get(data[left:after[end]], -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            queue.push(new, [left])
                        lowest = new
                waiting[left] = new
                other = before[left]
                if other >= 0:
                    waiting[other] = new = ranks.get(data[other:end], -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(other)
                        else:
                            queue.push(new, [other])
                        if new < lowest or lowest < 0:
                            lowest = new
                if 0 <= lowest < rank:
                    # The new pair comes before the rest of this bucket.
                    if n + 1 < len(positions):
                        queue.push(rank, positions[n + 1:])
                    break
        left = np.flatnonzero(np.frombuffer(starts, np.uint8))
        packed = np.frombuffer(tokens, np.int64)[left].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(left, np.append(0, ends))).tolist()
        return [packed[i:j] for i, j in zip(cuts, cuts[1:])]

    def _ids(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of texts that are split into pieces."""
        new = list(set(chain.from_iterable(texts)) - self._known.keys())
        if new:
            self._known.update(zip(new, self.merge([piece.encode() for piece in new]), strict=True))
            self._held += sum(map(len, new))
        found = [b"".join(map(self._known.__getitem__, pieces)) for pieces in texts]
        if self._held > _REMEMBERED_BYTES:
            self._known, self._held = {}, 0
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if sum(map(len, texts)) <= 10 * _PIECES_AT_ONCE:
            return self._ids([self._split.findall(text) for text in texts])
        return [b"".join(self._ids([part])[0] for part in self._parts(text)) for text in texts]

    def _parts(self, text: str) -> Iterator[list[str]]:
        pieces = (found.group() for found in self._split.finditer(text))
        while part := list(islice(pieces, _PIECES_AT_ONCE)):
            yield part

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _bpe(path: str, pattern: str) -> ByteBpe:
    """One for all tasks of a worker process, as words recur in every part of a corpus."""
    return ByteBpe(read_ranks(path), pattern)


def _encoded(path: str, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(path, pattern)
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            for lo, hi in chunks(bounds):
                part = batch.slice(lo, hi - lo)
                ids = pa.array(bpe.encode(part.column("text").to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])
    return run


def _decoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(path, SPLIT_PATTERN)
        for batch in batches:
            texts = pa.array((bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Every whole text as token ids: ``doc_id, ids``, the ids packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. The strings of special tokens are plain text. Repeated rows and rows
    without an id come back as they came; other columns are not read. An empty table gives an empty result.
    ``ranks_path`` names a rank file that every executor can read.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_encoded(ranks_path, pattern), f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Packed token ids as texts again: ``doc_id, ids, decoded``, the latter as bytes.

    Ids that cut a character in two can still be decoded. Null ids give no bytes; an unknown id is an error.
    """
    ids = encoded.select(encoded[id_col].alias("doc_id"), encoded[ids_col].alias("ids"))
    kind = ids.schema["doc_id"].dataType.simpleString()
    return ids.mapInArrow(_decoded(ranks_path), f"doc_id {kind}, ids binary, decoded binary")

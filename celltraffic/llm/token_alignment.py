"""Which tokens of two tokenizers cover the same text, for moving a model from one vocabulary to another.

1. Both tokenizers encode the whole text: a byte-level BPE, and a piece tokenizer that marks spaces.
2. Where tokens of both end at one byte and the next one starts with a space, the text is cut. The windows
   between cuts are mostly single words, and the same few tokens come again and again. So tasks remember how
   the tokens of a window align, by the two tuples of ids.
3. Tokens are linked where their bytes overlap. How many documents hold a link is counted over the whole
   corpus, on partial counts of blocks of documents. A block asks once for each of its links, so what is
   shuffled grows with the corpus, and no task holds more than a block.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import SPLIT_PATTERN, ByteBpe
from .words import chunks, mix, text_bytes
from .work import id_and_text, saved

# Bytes of text whose documents are looked up together.
BLOCK_BYTES = 16 << 20
# Windows that a task remembers.
_REMEMBERED = 600_000
_SPACE = ord(" ")
_BLANK = np.isin(np.arange(256), [_SPACE, *range(0x09, 0x0E)])
# Bytes without a place to split from which tiktoken is left for another way.
_LONG_RUN = 2000


class Vocabulary:
    """What a tokenizer does to texts, and the bytes of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list], tokens: list[bytes]):
        self.encode = encode
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._starts = np.cumsum(self.sizes) - self.sizes

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens in a row."""
        return self._data[_spans(self._starts[ids], self.sizes[ids])]


def _longest_run(text: str) -> int:
    """The longest stretch of bytes that all are ASCII white space, or all are not."""
    blank = _BLANK[np.frombuffer(text.encode(), np.uint8)]
    return int(np.diff(np.flatnonzero(blank[1:] != blank[:-1]), prepend=0, append=len(blank)).max())


def byte_level(path: str) -> Vocabulary:
    """A byte-level tokenizer of the tokenizers library; texts get a space in front.

    Its merges are in the order of its ids, so the tiktoken library gives the same ids in a fifth of the time.
    That library takes the square of the time for a long run without a place to split, which has its own way.
    """
    from tiktoken import Encoding
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Visible characters of Latin-1 stand for their own byte; the other bytes, in order, have those from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["id"] for token in content["added_tokens"]}
    names = sorted(content["model"]["vocab"].items(), key=itemgetter(1))
    tokens = [bytes(map(byte_of.__getitem__, name)) for name, _ in names]
    ranks = {token: i for i, token in enumerate(tokens) if i not in special}
    short, long = Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), ByteBpe(ranks)

    def encode(texts: list[str]) -> list:
        if _longest_run(" ".join(texts)) > _LONG_RUN:
            return [np.frombuffer(ids, "<u4") for ids in long.encode([" " + text for text in texts])]
        return [short.encode_ordinary(" " + text) for text in texts]
    return Vocabulary(encode, tokens)


def piece_level(path: str) -> Vocabulary:
    """A tokenizer of the sentencepiece library, which puts a space in front itself."""
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_file=path)
    names = [(i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
    return Vocabulary(lambda texts: pieces.encode(texts, num_threads=1),
                      [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in names])


class Windows:
    """How the tokens of windows align, remembered by the packed ids of both tokenizers."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self._a, self._b = a, b
        names = list(map(str, range(max(len(a.tokens), len(b.tokens)))))
        # Ids as they stand inside a side of a group, at the end of its first and of its second side.
        self._names = [name + mark for mark in ",|;" for name in names]
        self._lengths = np.fromiter(map(len, self._names), np.int64, len(self._names))
        self.forget()

    def forget(self) -> None:
        self._numbers: dict[int, int] = {}
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)
        self.link_ends = np.zeros(1, np.int64)

    def look_up(self, a: np.ndarray, a_cuts: np.ndarray, b: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """The number of each window in ``groups`` and in ``link_ends``; new ones are aligned first."""
        if len(self.groups) > _REMEMBERED:
            self.forget()
        keys = mix(_tuple_hashes(a, a_cuts) + mix(_tuple_hashes(b, b_cuts)))
        distinct, example, place = np.unique(keys, return_index=True, return_inverse=True)
        distinct = distinct.tolist()
        numbers = np.fromiter((self._numbers.get(key, -1) for key in distinct), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = np.arange(len(new)) + len(self.groups)
            self._numbers.update((distinct[i], n) for i, n in zip(new.tolist(), numbers[new].tolist(), strict=True))
            at = example[new]
            sizes = [cuts[at + 1] - cuts[at] for cuts in (a_cuts, b_cuts)]
            self._learn(a[_spans(a_cuts[at], sizes[0])], b[_spans(b_cuts[at], sizes[1])], np.cumsum(sizes[0]) - 1)
        return numbers[place]

    def _learn(self, a: np.ndarray, b: np.ndarray, last: np.ndarray) -> None:
        """Align windows that stand in a row; ``last`` is where each ends in ``a``."""
        a_ends, b_ends = np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b])
        is_end = np.zeros(a_ends[-1] + 1, bool)
        is_end[a_ends] = True
        shared = np.flatnonzero(is_end[b_ends])

        # Two tokens overlap in one stretch of bytes, which ends where one of them does.
        is_end[b_ends] = True
        overlaps = np.flatnonzero(is_end)
        links = a[np.searchsorted(a_ends, overlaps)] << 32 | b[np.searchsorted(b_ends, overlaps)]
        self.link_ends = np.append(self.link_ends, len(self.links) + np.searchsorted(overlaps, a_ends[last], "right"))
        self.links = np.append(self.links, links)

        # Groups in a row: the first side's ids, then the second's.
        b_last = shared
        a_last = np.searchsorted(a_ends, b_ends[shared])
        marks = len(self._names) // 3
        a[a_last] += marks
        b[b_last] += 2 * marks
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_last + 1)[np.searchsorted(a_last, np.arange(len(a)))]] = a
        order[np.arange(len(b)) + (a_last + 1)[np.searchsorted(b_last, np.arange(len(b)))]] = b
        text = "".join(map(self._names.__getitem__, order.tolist()))
        window_last = last + np.searchsorted(b_ends, a_ends[last]) + 1
        ends = np.append(0, np.cumsum(self._lengths[order])[window_last]).tolist()
        self.groups += [text[i:j - 1] for i, j in zip(ends, ends[1:])]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _tuple_hashes(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ids between each two cuts."""
    place = np.arange(len(ids)) - np.repeat(cuts[:-1], np.diff(cuts))
    sums = np.append(np.uint64(0), np.cumsum(mix((place << 32 | ids).astype(np.uint64) + np.uint64(1))))
    return sums[cuts[1:]] - sums[cuts[:-1]]


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, byte_path: str, piece_path: str):
        self._a, self._b = byte_level(byte_path), piece_level(piece_path)
        self._windows = Windows(self._a, self._b)

    def _encoded(self, vocabulary: Vocabulary, texts: list[str], data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token ids in a row, the number of each text, and whether their bytes are those of the text in ``data``."""
        found = vocabulary.encode(texts)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
        covered = np.diff(np.append(0, np.cumsum(vocabulary.sizes[ids]))[np.append(0, np.cumsum(counts))])
        same = covered == sizes
        differs = vocabulary.bytes_of(ids[np.repeat(same, counts)]) != data[np.repeat(same, sizes)]
        ends = np.append(0, np.cumsum(sizes[same]))
        same[same] = np.diff(np.append(0, np.cumsum(differs))[ends]) == 0
        return ids, counts, same

    def __call__(self, texts: list[str]) -> pa.RecordBatch:
        """For each text the number of tokens, groups and links, the groups as text, and its distinct links with their number."""
        wanted = [b" " + text.encode() for text in texts]
        data, sizes = np.frombuffer(b"".join(wanted), np.uint8), np.fromiter(map(len, wanted), np.int64, len(wanted))
        (a, n_a, a_same), (b, n_b, b_same) = (self._encoded(v, texts, data, sizes) for v in (self._a, self._b))
        whole = a_same & b_same & (sizes > 1)
        a, b, data = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)], np.append(data[np.repeat(whole, sizes)], np.uint8(_SPACE))
        n_a, n_b = n_a * whole, n_b * whole

        # Every text starts with a space, so its edges are cuts as well.
        a_ends, b_ends = np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b])
        ends_a = np.zeros(len(data), bool)
        ends_a[a_ends] = True
        shared = np.flatnonzero(ends_a[b_ends])
        at = b_ends[shared]
        cut = data[at] == _SPACE
        b_cuts = np.append(0, shared[cut] + 1)
        a_cuts = np.append(0, np.searchsorted(a_ends, at[cut]) + 1)
        windows = self._windows.look_up(a, a_cuts, b, b_cuts)

        # Which windows, groups and links belong to which text.
        text_ends = np.cumsum(n_b)
        first = np.searchsorted(b_cuts, np.append(0, text_ends))
        texts_of = list(map(self._windows.groups.__getitem__, windows.tolist()))
        groups = [";".join(texts_of[lo:hi]) for lo, hi in zip(first.tolist(), first[1:].tolist())]
        n_groups = np.diff(np.searchsorted(shared + 1, np.append(0, text_ends), "right"))
        pairs, times, offsets = self._links(windows, np.diff(first))
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times))],
            ["n_a", "n_b", "n_groups", "groups", "links", "times"])

    def _links(self, windows: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct links of each text, how often each occurs there, and where each text's links start."""
        used, numbers = np.unique(windows, return_inverse=True)
        ends = self._windows.link_ends
        sizes = ends[used + 1] - ends[used]
        distinct, codes = np.unique(self._windows.links[_spans(ends[used], sizes)], return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        text = np.repeat(np.repeat(np.arange(len(per_text)), per_text), sizes[numbers])
        found = codes[_spans(starts[numbers], sizes[numbers])]
        keys, times = np.unique(text * max(1, len(distinct)) + found, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(per_text) + 1) * max(1, len(distinct)))
        return distinct[keys % max(1, len(distinct))], times.astype(np.int32), offsets.astype(np.int32)


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One for all tasks of a worker process, as windows recur in every part of a corpus."""
    return Aligner(byte_path, piece_path)


def _aligned(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        block, room = TaskContext.get().partitionId() << 32, BLOCK_BYTES
        for batch in batches:
            _, bounds = text_bytes(batch.column("text"))
            for lo, hi in chunks(bounds):
                if room < 0:
                    block, room = block + 1, BLOCK_BYTES
                room -= int(bounds[hi] - bounds[lo])
                part = batch.slice(lo, hi - lo)
                found = aligner(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.columns, pa.array(np.full(hi - lo, block))],
                                                 ["doc_id", *found.schema.names, "block"])
    return run


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of both tokenizers side by side, for every whole text.

    Returns ``doc_id, n_a, n_b, n_groups, groups, links, times, block``. ``groups`` lists the ids between ends
    that both sides share, as in ``a1,a2|b1;a3|b2,b3``. ``links`` has each distinct pair of ids whose bytes
    overlap, as ``a * 2^32 + b``, and ``times`` how often. ``block`` is for :func:`with_link_counts`. Null and
    empty texts have no tokens, nor have texts that a tokenizer alters. Repeated rows come back as they came.
    Other columns are not read. An empty table gives an empty result. The paths name a file of the tokenizers
    and one of the sentencepiece library that every executor can read.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_aligned(byte_path, piece_path), f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, "
                                                             "links array<long>, times array<int>, block long")


def _looked_up(names: list[str]):
    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("link")
        links, times = (docs.column(c).combine_chunks() for c in ("links", "times"))
        at = np.searchsorted(counts.column("link").to_numpy(), links.flatten().to_numpy())
        times, ends = times.flatten().to_numpy().astype(np.int64), np.append(0, np.cumsum(links.value_lengths().to_numpy()))

        def per_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.append(0, np.cumsum(times * values[at]))[ends]))
        if not len(counts):
            counts, at = pa.table({"documents": [0], "best": [False]}), at[:0]
        documents, best = (counts.column(c).to_numpy().astype(np.int64) for c in ("documents", "best"))
        return pa.table([*docs.select(names).columns, per_text(np.ones_like(documents)), per_text(best), per_text(documents)],
                        [*names, "n_links", "n_best", "count_sum"])
    return run


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """How well the links of each document are supported by all documents.

    Takes the result of :func:`align_tokens`, less or more columns, and replaces ``links, times, block`` by
    ``n_links``; ``n_best``, the links that more documents hold than any other link of the same first id, ties
    included; and ``count_sum``, the sum of those numbers of documents over the links. Every row is a document.
    """
    alignments = saved(alignments, "alignments")
    held = saved(alignments.select("block", F.explode("links").alias("link")).groupBy("block", "link")
                 .agg(F.count("*").alias("documents")), "links")
    counts = held.groupBy("link").agg(F.sum("documents").alias("documents")).withColumn("first", F.shiftright("link", 32))
    most = counts.groupBy("first").agg(F.max("documents").alias("most"))
    rated = counts.join(most, "first").select("link", "documents", (F.col("documents") == F.col("most")).alias("best"))
    wanted = held.select("block", "link").join(rated, "link")
    names = [c for c in alignments.columns if c not in ("links", "times", "block")]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in alignments.schema if f.name in names)
    return alignments.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        _looked_up(names), f"{types}, n_links long, n_best long, count_sum long")

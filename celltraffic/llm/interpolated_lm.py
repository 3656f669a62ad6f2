"""A bigram language model with deleted interpolation, trained on the corpus and applied to all of it.

The probability of a word after its context mixes three estimates: how often it followed that context,
how often it occurs at all, and a uniform share for unknown words. The mixture weights depend on how
often the context was seen. They are learned by expectation-maximisation on held-out counts: for one
in ten training documents, each with its own counts deleted from the totals.

Vocabulary and bigrams grow with the corpus, so no machine ever holds them all:

1. Tasks turn documents into blocks of word numbers, each with its own small vocabulary.
2. Every block sends its distinct words and bigrams, with its counts, to buckets by hash. A frequent
   word arrives once from each block, so no bucket is hot.
3. Buckets add up the counts and answer each block with the totals of what it asked for.
4. Blocks meet their answers and score their documents.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import chunks, hash_words, mix, text_bytes
from .work import id_and_text, saved, sorted_groups

# Text that forms a block, and tokens that go to a bucket on average.
BLOCK_BYTES = 8_000_000
TOKENS_PER_BUCKET = 2_000_000
CONTEXT_BUCKETS = 16
EM_ROUNDS = 60

_END = np.uint64(0x5851F42D4C957F2D)
_WORDS, _PAIRS = 0, 1
# Probabilities are rounded to quarter powers of two for the weights' training (not for scores).
_STEPS_PER_BIT, _MAX_BITS = 4, 40
_NEVER = _STEPS_PER_BIT * _MAX_BITS


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word numbers of whole documents. Documents that the weights are learned from get blocks of their own."""
    for batch in batches:
        for tuning in (False, True):
            part = batch.filter(pc.equal(batch.column("tuning"), tuning))
            data, bounds = text_bytes(part.column("text"))
            for lo, hi in chunks(bounds, BLOCK_BYTES):
                hashes, offsets, _ = hash_words(data, bounds[lo:hi + 1])
                tokens = np.insert(hashes, offsets[1:], _END)
                words, numbers = np.unique(tokens, return_inverse=True)
                sizes, learned = np.diff(offsets) + 1, part.column("learned").slice(lo, hi - lo)
                counted = sizes[learned.to_numpy(zero_copy_only=False)].sum()
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex]), pa.array([tuning]), pa.array([int(counted)]),
                    pa.array([len(tokens)], pa.int64()), pa.array([len(words)], pa.int64()),
                    pa.array([part.column("doc_id").slice(lo, hi - lo).to_pylist()], pa.list_(part.schema.field("doc_id").type)),
                    pa.array([learned.to_pylist()]), pa.array([sizes], pa.list_(pa.int64())),
                    pa.array([words.tobytes()], pa.binary()), pa.array([_packed(numbers.astype(np.int32))], pa.binary()),
                ], ["block", "tuning", "counted", "n_tokens", "n_words", "doc_ids", "learned", "sizes", "words", "numbers"])


class Block:
    """The tokens of a block, and its distinct words and bigrams in hash order."""

    def __init__(self, row: dict):
        self.doc_ids, self.learned = row["doc_ids"], np.array(row["learned"], bool)
        self.sizes = np.array(row["sizes"], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.numbers = _unpacked(row["numbers"], "i4", row["n_tokens"])
        # Each document is closed by an end mark, which is also the context of the first word.
        end = np.searchsorted(self.words, _END)
        self.contexts = np.concatenate([[end], self.numbers[:-1]])
        self.pairs, self.pair_numbers = np.unique(
            mix(self.words[self.contexts] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.numbers]), return_inverse=True)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each bigram occurs in documents to learn from."""
        counted = np.repeat(self.learned, self.sizes)
        return (np.bincount(self.numbers[counted], minlength=len(self.words)),
                np.bincount(self.pair_numbers[counted], minlength=len(self.pairs)))


def _asked(bits: int):
    """What each block asks of every bucket: sorted keys with the block's own counts.

    A bucket holds the keys that begin with its ``bits`` bits. Bigrams are told apart by their next 40.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for kind, keys, counts in zip((_WORDS, _PAIRS), (block.words, block.pairs), block.counts(), strict=True):
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    short = keys if kind == _WORDS else (keys << np.uint64(bits)) >> np.uint64(24)
                    data = short.view(np.uint8).reshape(-1, 8)[:, :8 if kind == _WORDS else 5]
                    n = 1 << bits
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["block"]] * n), pa.array([row["tuning"]] * n), pa.array(np.arange(n) * 2 + kind),
                        pa.array(np.diff(cuts)),
                        pa.array([data[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                        pa.array([_packed(counts[a:b].astype(np.uint32)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                    ], ["block", "tuning", "bucket", "n", "keys", "counts"])
    return run


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total counts of a bucket's keys, in the order in which each block asked for them."""
    for group in sorted_groups(batches, "bucket"):
        sizes = group.column("n").to_numpy()
        width = 5 if group.column("bucket")[0].as_py() % 2 == _PAIRS else 8
        keys = np.zeros((int(sizes.sum()), 8), np.uint8)
        keys[:, :width] = np.frombuffer(b"".join(group.column("keys").to_pylist()), np.uint8).reshape(-1, width)
        counts = np.concatenate([_unpacked(c, "u4", n) for c, n in zip(group.column("counts").to_pylist(), sizes, strict=True)])
        known, spot = np.unique(keys.view(np.uint64)[:, 0], return_inverse=True)
        totals = np.bincount(spot, counts, minlength=len(known))
        answers = np.split(totals[spot].astype(np.uint64), np.cumsum(sizes)[:-1])
        seen = np.zeros(len(sizes), np.int64)
        seen[0] = np.count_nonzero(totals) if width == 8 else 0
        yield pa.RecordBatch.from_arrays(
            [*(group.column(c).combine_chunks() for c in ("block", "tuning", "bucket", "n")),
             pa.array([_packed(a) for a in answers], pa.binary()), pa.array(seen)],
            ["block", "tuning", "bucket", "n", "totals", "vocabulary"])


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Blocks with the corpus-wide counts of their words and bigrams."""
    for group in sorted_groups(batches, "block"):
        body, answers = None, {}
        for row in group.to_pylist():
            if row["bucket"] is None:
                body = row
            else:
                answers[row["bucket"]] = _unpacked(row["totals"], "u8", row["n"])
        yield Block(body), *(np.concatenate([answers[b] for b in sorted(answers) if b % 2 == kind]).astype(float)
                             for kind in (_WORDS, _PAIRS))


def context_bucket(count: np.ndarray) -> np.ndarray:
    """Contexts by the power of two of their frequency; 0 for those never seen."""
    return np.minimum(np.ceil(np.log2(count + 1)), CONTEXT_BUCKETS - 1).astype(np.int64)


def _steps(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.minimum(np.round(-np.log2(p) * _STEPS_PER_BIT), _NEVER).astype(np.int64)


def _held_out(total: int):
    """Count held-out tokens by context frequency and by the two estimates without their own document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, pairs in _resolved(batches):
            doc = np.repeat(np.arange(len(block.sizes)), block.sizes)
            own = []
            for numbers in (block.numbers, block.contexts, block.pair_numbers):
                _, spot, n = np.unique(doc * (len(pairs) + len(words)) + numbers, return_inverse=True, return_counts=True)
                own.append(n[spot])
            word, context, pair = (np.maximum(c - o, 0) for c, o in zip(
                (words[block.numbers], words[block.contexts], pairs[block.pair_numbers]), own, strict=True))
            cell = ((context_bucket(context) * (_NEVER + 1) + _steps(pair / np.maximum(context, 1))) * (_NEVER + 1)
                    + _steps(word / np.maximum(total - np.repeat(block.sizes, block.sizes), 1)))
            cells, n = np.unique(cell, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])
    return run


def learn_weights(cells: np.ndarray, counts: np.ndarray, vocabulary: int, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Weights of the bigram, unigram and uniform estimate for each context bucket, by expectation-maximisation."""
    bucket, rest = np.divmod(cells, (_NEVER + 1) ** 2)
    steps = np.stack(np.divmod(rest, _NEVER + 1))
    estimates = np.where(steps == _NEVER, 0.0, 2.0 ** (-steps / _STEPS_PER_BIT))
    estimates = np.vstack([estimates, np.full(len(cells), 1 / (vocabulary + 1))])
    # One imagined token for each estimate keeps all weights above zero, also where nothing was held out.
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = estimates * weights[bucket].T
        share *= counts / share.sum(0)
        sums = np.ones((CONTEXT_BUCKETS, 3))
        for k in range(3):
            sums[:, k] += np.bincount(bucket, share[k], minlength=CONTEXT_BUCKETS)
        weights = sums / sums.sum(1, keepdims=True)
    # A context that was never seen has no bigram estimate.
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _scores(total: int, vocabulary: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, pairs in _resolved(batches):
            word, context = words[block.numbers], words[block.contexts]
            mixed = weights[context_bucket(context)]
            p = (mixed[:, 0] * pairs[block.pair_numbers] / np.maximum(context, 1)
                 + mixed[:, 1] * word / max(total, 1) + mixed[:, 2] / (vocabulary + 1))
            base = np.log10((word + 0.1) / (total + 0.1 * (vocabulary + 1)))
            sums = [np.add.reduceat(x, block.starts) for x in (np.log10(p), base, (word > 0).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids), pa.array(~block.learned), pa.array(block.sizes), pa.array(sums[2]),
                 pa.array([total] * len(block.sizes), pa.int64()), pa.array(sums[1]), pa.array(sums[0])],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def language_model_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          held_out: Column | None = None) -> DataFrame:
    """Train on all documents but the held-out ones, and score every whole text.

    Returns for each row ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words (split at ASCII white space, A-Z as a-z) and one end mark. ``score`` is the
    model's log10 probability of the text, ``base_score`` that of single words with 0.1 added to every
    count. By default the documents whose ``crc32`` of the id leaves no remainder by 10 are held out.
    A null or empty text is its end mark alone. A row with a null id counts as held out. Repeated rows
    count and come back as often as they came. If nothing is left to learn from, all words are unknown.
    """
    key = F.crc32(F.col(id_col).cast("string").cast("binary"))
    out = F.coalesce(key % 10 == 0 if held_out is None else held_out, F.lit(True))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        (~out).alias("learned"), (~out & (F.coalesce(key, F.lit(0)) % 10 == 1)).alias("tuning"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    blocks = saved(texts.mapInArrow(_blocks, (
        f"block string, tuning boolean, counted long, n_tokens long, n_words long, doc_ids array<{kind}>, "
        "learned array<boolean>, sizes array<long>, words binary, numbers binary")), "blocks")
    size = blocks.agg(F.sum("counted").alias("counted"), F.sum("n_tokens").alias("tokens")).first()
    total = size.counted or 0
    bits = max(4, math.ceil(math.log2(1 + (size.tokens or 0) / TOKENS_PER_BUCKET)))
    asked = blocks.mapInArrow(_asked(bits), "block string, tuning boolean, bucket long, n long, keys binary, counts binary")
    answers = saved(asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _answered, "block string, tuning boolean, bucket long, n long, totals binary, vocabulary long"), "answers")
    vocabulary = answers.agg(F.sum("vocabulary")).first()[0] or 0

    def met(only_tuning: bool) -> DataFrame:
        both = blocks.unionByName(answers.drop("vocabulary"), allowMissingColumns=True)
        both = both.where("tuning") if only_tuning else both
        return both.repartition("block").sortWithinPartitions("block")

    cells = met(True).mapInArrow(_held_out(total), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = learn_weights(np.array([r.cell for r in cells], np.int64), np.array([r.n for r in cells], float), vocabulary)
    return met(False).mapInArrow(_scores(total, vocabulary, weights), (
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))

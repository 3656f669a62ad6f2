"""Score document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, but quality shows in passages. Every passage is encoded; a gated
attention network learns from the document labels how much each passage matters; the weighted sum of
the encodings is what gets scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .words import chunks, hash_words, text_bytes
from .work import id_and_text

PASSAGE_WORDS = 64
# At most so many labelled documents are used for training; scoring has no limit.
TRAINING_DOCUMENTS = 4000
HIDDEN, ATTENTION, ROUNDS = 16, 8, 300

_WORD_SLOTS = 32
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?",
            b"#*$%&<>", b"|", b"'\"()[]{}-_/\\=+@~^`", bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i
_N_CLASSES = len(_CLASSES) + 1
FEATURES = _N_CLASSES + 3 + _WORD_SLOTS


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 64 words, and where each text's passages start (an empty text has one).

    Features are the shares of character classes, word length, repeats of the last two words, the
    passage's fill, and the shares of 32 hash slots of words.
    """
    hashes, offsets, starts = hash_words(data, bounds)
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // PASSAGE_WORDS)))])
    doc = np.repeat(np.arange(len(sizes)), np.diff(first))
    nth = np.arange(len(doc)) - first[doc]
    word = offsets[doc] + nth * PASSAGE_WORDS
    n_words = np.minimum(PASSAGE_WORDS, offsets[doc + 1] - word)
    begin = np.where(nth == 0, bounds[doc], np.append(starts, 0)[np.minimum(word, len(starts))])
    n_bytes = np.diff(np.append(begin, bounds[-1]))
    n = len(doc)
    in_passage = np.repeat(np.arange(n), n_bytes)
    classes = np.bincount(in_passage * _N_CLASSES + _CLASS_OF[data[bounds[0]:bounds[-1]]], minlength=n * _N_CLASSES)
    of_word = np.repeat(np.arange(n), n_words)
    slots = np.bincount(of_word * _WORD_SLOTS + (hashes % np.uint64(_WORD_SLOTS)).astype(np.int64), minlength=n * _WORD_SLOTS)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[2:] |= hashes[2:] == hashes[:-2]
    repeats = np.bincount(of_word, again, minlength=n)
    some = np.maximum(n_words, 1)
    return np.hstack([
        np.sqrt(classes.reshape(n, -1) / np.maximum(n_bytes, 1)[:, None]),
        np.log1p(n_bytes / some)[:, None] / 3, (repeats / some)[:, None], (n_words / PASSAGE_WORDS)[:, None],
        np.sqrt(slots.reshape(n, -1) / some[:, None])]).astype(np.float32), first


class AttentionClassifier:
    """Gated attention over encoded passages, trained by gradient descent on document labels."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        self.weights = {"encode": r.normal(0, FEATURES ** -0.5, (FEATURES + 1, HIDDEN)),
                        "tanh": r.normal(0, 0.3, (HIDDEN, ATTENTION)), "gate": r.normal(0, 0.3, (HIDDEN, ATTENTION)),
                        "attend": r.normal(0, 0.3, ATTENTION), "score": r.normal(0, 0.3, HIDDEN + 1)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        h = np.tanh(x @ w["encode"][:-1] + w["encode"][-1])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (t * g) @ w["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["score"][:-1] + w["score"][-1])))}

    def predict(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document."""
        return self._forward(x, first)["p"]

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS,
            rate: float = 0.02, decay: float = 1e-4) -> AttentionClassifier:
        w, sizes = self.weights, np.diff(first)
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, rounds + 1):
            f = self._forward(x, first)
            error = (f["p"] - labels) / len(labels)
            to_z = np.repeat(error[:, None] * w["score"][:-1], sizes, axis=0)
            to_a = (to_z * (f["h"] - np.repeat(f["z"], sizes, axis=0))).sum(1) * f["a"]
            to_t = to_a[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
            to_g = to_a[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
            to_h = (f["a"][:, None] * to_z + to_t @ w["tanh"].T + to_g @ w["gate"].T) * (1 - f["h"] ** 2)
            slopes = {"encode": np.vstack([x.T @ to_h, to_h.sum(0)]), "tanh": f["h"].T @ to_t, "gate": f["h"].T @ to_g,
                      "attend": (f["t"] * f["g"]).T @ to_a, "score": np.append(f["z"].T @ error, error.sum())}
            for k, slope in slopes.items():
                slope = slope + decay * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                w[k] = w[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for lo, hi in chunks(bounds):
            x, first = passages(data, bounds[lo:hi + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.tobytes() for p in np.split(x, first[1:-1])], pa.binary()), batch.column("label").slice(lo, hi - lo)],
                ["passages", "label"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_documents: int = TRAINING_DOCUMENTS) -> AttentionClassifier:
    """Fit the classifier on labelled documents, at most ``max_documents`` chosen by a hash of their id.

    Rows with a null id or label are left out. Without any labelled document all scores stay near 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_documents))
    rows = (id_and_text(docs, id_col, text_col).join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "label")
            .select("text", "label").mapInArrow(_encoded, "passages binary, label int").collect())
    model = AttentionClassifier()
    if rows:
        sets = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows]
        model.fit(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), np.array([r.label for r in rows]))
    return model


def _scored(model: AttentionClassifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for lo, hi in chunks(bounds):
                scores = model.predict(*passages(data, bounds[lo:hi + 1]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(lo, hi - lo).columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])
    return run


def quality_scores(docs: DataFrame, model: AttentionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for each row: the chance that a whole text is good, and 1 from 0.5 on.

    Scores depend on the text alone. A null text counts as empty, and an empty text gets a score too.
    Null ids and repeated rows are treated like any other row; an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    return (texts.mapInArrow(_scored(model), StructType([*texts.schema, StructField("score", DoubleType())]))
            .select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_low_quality(docs: DataFrame, model: AttentionClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` without rows whose text the model rejects. Each row is judged by itself, so ids may repeat or be missing."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return quality_scores(rows, model, "row").where("predicted = 1").select("doc_id.*")

"""Near-duplicate documents by MinHash, with odd sketches to verify candidates.

1. Each document becomes the set of its distinct word shingles. 128 MinHash samples of the set give
   40 band keys (for candidates) and are folded into a 256-bit parity bitmap, the odd sketch. Two
   sketches differ in few bits if the samples mostly agree, so the population count of their XOR
   estimates high similarities closely.
2. Documents with equal sets form a class, of which one member goes on.
3. Classes that share a band key fall into one neighbourhood. Every similar pair lies within one.
4. Within a neighbourhood, sketches rule out pairs that are clearly too different; the rest is
   confirmed on the full sets. Only the links of a spanning forest leave the task, never all pairs.
   A neighbourhood too large for one task is cut into blocks, and each two blocks meet in a task.
5. The links are joined into components.

A pair of 80 % similarity shares no band key with a chance of about 1 in 100,000, and fails the sketch
with a chance of less than that; near copies usually have more than one way to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .words import chunks, hash_words, mix, text_bytes
from .work import id_and_text, saved, sorted_groups

WORDS_PER_SHINGLE = 5
MIN_PERCENT = 80
SAMPLES, BANDS, ROWS, SKETCH_BITS = 128, 40, 6, 256
# Shingles (of 8 bytes) that one task compares at once.
SHINGLES_PER_BLOCK = 2_000_000
# How far below the threshold a sketch's estimate may lie: five standard errors of the samples.
SKETCH_MARGIN = 0.17

_random = np.random.default_rng(85)
_FACTORS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_BAND_SAMPLES = np.stack([_random.choice(SAMPLES, ROWS, replace=False) for _ in range(BANDS)])
_BAND_FACTORS = _random.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_PLACE = _random.integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    hashes, offsets, _ = hash_words(data, bounds)
    full = max(0, len(hashes) - width + 1)
    rolled = np.zeros(full, np.uint64)
    for k in range(width):
        rolled += hashes[k:k + full] * _PLACE[k]
    rolled = mix(rolled)
    for lo, hi in zip(offsets[:-1], offsets[1:], strict=True):
        if hi - lo >= width:
            yield np.unique(rolled[lo:hi - width + 1])
        elif hi > lo:
            yield mix((hashes[lo:hi] * _PLACE[:hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
        else:
            yield np.zeros(0, np.uint64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the 128 permutations."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for i in range(0, len(values), 512):
        np.minimum(least, (values[i:i + 512, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each document (row) and band."""
    return mix((samples[:, _BAND_SAMPLES].astype(np.uint64) * _BAND_FACTORS).sum(2))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps, one row of 32 bytes for each document: a bit is set if an odd number of samples fall on it."""
    spot = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % SKETCH_BITS
    flat = spot.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def sketch_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """The similarity that an XOR with so many set bits stands for."""
    left = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for first, end in chunks(bounds):
                sets = list(shingle_sets(data, bounds[first:end + 1], width))
                samples = np.stack([minhash(s) for s in sets])
                bands = pa.array(band_keys(samples).view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands),
                ], ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _sets(width: int):
    """Full sets and sketches of the documents in neighbourhoods, for the tasks that compare them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for first, end in chunks(bounds):
                sets = list(shingle_sets(data, bounds[first:end + 1], width))
                sketches = odd_sketches(np.stack([minhash(s) for s in sets]))
                rest = batch.select(["doc_id", "area", "blocks"]).slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sketches], pa.binary())],
                    ["doc_id", "area", "blocks", "shingles", "sketch"])
    return run


def forest(sets: list[np.ndarray], sketches: np.ndarray, min_percent: int) -> np.ndarray:
    """For each set, the first set of its component, linking sets at ``min_percent`` similarity or more.

    Sets with the most common shingles come first, as they link most others; pairs that are already
    connected are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.add.reduceat(np.bincount(codes)[codes], starts[:-1]) / sizes
    bits = sketches.view(np.uint64)
    root, open_, marked = np.arange(len(sets)), np.ones(len(sets), bool), np.zeros(len(known), bool)
    for i in np.argsort(-common, kind="stable"):
        open_[i] = False
        near = open_ & (root != root[i]) & (100 * np.minimum(sizes, sizes[i]) >= min_percent * np.maximum(sizes, sizes[i]))
        near = np.flatnonzero(near)
        if len(near):
            differ = np.bitwise_count(bits[near] ^ bits[i]).sum(1, dtype=np.int64)
            near = near[sketch_similarity(differ) >= min_percent / 100 - SKETCH_MARGIN]
        if not len(near):
            continue
        marked[codes[starts[i]:starts[i + 1]]] = True
        shared = np.array([np.count_nonzero(marked[codes[starts[j]:starts[j + 1]]]) for j in near])
        marked[codes[starts[i]:starts[i + 1]]] = False
        linked = near[100 * shared >= min_percent * (sizes[i] + sizes[near] - shared)]
        if len(linked):
            merged = np.unique(np.append(root[linked], root[i]))
            root[np.isin(root, merged)] = merged[0]
    return root


def _links(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "meeting"):
            if len(group) < 2:
                continue
            ids = np.array(group.column("doc_id").to_pylist(), np.int64)
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            root = forest(sets, sketches, min_percent)
            moved = root != np.arange(len(ids))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
    return run


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """``(doc_id, area, blocks)`` of classes that share a band key with another, directly or over others."""
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = keys.join(shared, "key").select(F.col("doc_id").alias("a"), "b")
    areas = saved(components(links).withColumnsRenamed({"node": "doc_id", "component": "area"}), "areas")
    sized = areas.join(classes.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("area").agg(
        F.ceil(F.sum("n_shingles") * 2 / SHINGLES_PER_BLOCK).cast("int").alias("blocks"))
    return saved(areas.join(blocks, "area").select("doc_id", "area", "blocks"), "areas")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = WORDS_PER_SHINGLE, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents linked by ``100 * shared shingles >= min_percent * all shingles`` of two sets.

    Returns for each row ``doc_id, n_shingles, component_id, kept``: the size of its set, the smallest
    id that links lead to (its own included), and whether it is that document. Words are split at ASCII
    white space and A-Z count as a-z. Ids are whole numbers. A null, empty or blank text has no shingles
    and is linked with nothing. Rows with a null id are left out, as no group can name them. Repeated
    rows come back as often as they came. Other columns are not read. An empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = saved(texts.mapInArrow(_signatures(words_per_shingle),
                                    "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0")
    firsts = saved(filled.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "classes")
    classes = filled.join(firsts, ["set_key", "doc_id"]).dropDuplicates(["doc_id"])
    areas = _neighbourhoods(classes)
    near = (texts.join(areas, "doc_id").mapInArrow(
        _sets(words_per_shingle), "doc_id long, area long, blocks int, shingles binary, sketch binary"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))))
    meeting = F.concat_ws("/", "area", F.least("own", "other"), F.greatest("own", "other"))
    met = near.withColumn("own", own).withColumn("other", other).select(
        meeting.alias("meeting"), "doc_id", "shingles", "sketch")
    links = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_links(min_percent), "a long, b long")
    joined = components(links).withColumnsRenamed({"node": "doc_id"})
    of_class = saved(firsts.join(joined, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")), "components")
    out = signed.drop("bands").join(of_class, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one row of each group (the smallest id); all columns stay, rows without an id too.

    Ids may repeat. Of rows with equal id and text one stays; different texts under one id are documents
    of their own.
    """
    number, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64(number, text).alias("key"), number.alias("id"), text.alias("text"), F.struct("*").alias("row"))
    named = rows.where("id IS NOT NULL")
    groups = near_duplicates(named, "key", "text", min_percent=min_percent).select(F.col("doc_id").alias("key"), "component_id").distinct()
    members = saved(groups.join(named.groupBy("key").agg(F.min("id").alias("id")), "key"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    gone = saved(members.join(first, "key", "left_anti").select("key"), "gone")
    # Both the join and the numbering go by key, so the rows are shuffled once.
    copies = Window.partitionBy("key").orderBy(F.lit(0))
    kept = rows.select("key", "id", "row").join(gone, "key", "left_anti").withColumn("copy", F.row_number().over(copies))
    return kept.where("copy = 1 OR id IS NULL").select("row.*")

"""The dataset manifest against a plain tree."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from celltraffic.llm.merkle_manifest import folded, merkle_manifest, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The top digest, and for each leaf the digests beside its way up, in a row."""
    level, below, beside = list(leaves), [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    beside[leaf] += "".join(level[j] for j in run if j != i)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        level = [sha("".join(level[i] for i in run)) for run in runs]
    return level[0], beside


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of 1 to 1600 rows, with odd values."""
    r = random.Random(8)
    sizes = {None: 5, "": 1, "a": 1600, "B": 730, "é": 9, "b": 4, "c": 3, "d": 2, "~": 28, "hot": 81}
    ids = r.sample(range(-50, 100_000), sum(sizes.values()))
    return [(ids.pop(), source, r.choice(["", None, "text\nmore", "ü" * 9])) for source, n in sizes.items() for _ in range(n)]


def test_manifest_equals_plain_tree(spark, rows):
    def encoded(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    docs = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text"))).withColumn("root", F.lit("clash"))
    found = merkle_manifest(docs).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()

    ordered = sorted(rows, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0]))
    expected, subroots = {}, []
    for source, members in groupby(ordered, key=lambda row: row[1]):
        members = list(members)
        leaves = [sha("".join(map(encoded, row))) for row in members]
        top, beside = plain_tree(leaves)
        subroots.append(top)
        expected |= {row[0]: [leaf, top, way, len(subroots) - 1] for row, leaf, way in zip(members, leaves, beside)}
    root, above = plain_tree(subroots)
    assert len(found) == len(rows)
    for row in found:
        leaf, subroot, way, source = expected[row.row.doc_id]
        assert (row.leaf, row.subroot, row.root, row.folded) == (leaf, subroot, root, root)
        assert "".join(s.before + s.after for s in row.proof) == way + above[source]


def test_repeated_rows_single_rows_and_empty_tables(spark):
    schema = "doc_id long, source string"
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, None)], schema).withColumn("leaf", row_digest(F.col("doc_id"), F.col("source")))
    found = merkle_manifest(docs).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 3 and len({r.root for r in found} | {r.folded for r in found}) == 1
    assert found[0].root == sha(sha("1:1-") + sha(sha("-1:a") * 2))
    alone = merkle_manifest(docs.where("doc_id = 1")).first()
    assert (alone.leaf, alone.proof) == (alone.root, [])
    assert merkle_manifest(docs.limit(0)).collect() == []


def test_a_changed_row_is_noticed(spark):
    docs = spark.range(30).selectExpr("id as doc_id", "'s' as source", "sha2(string(id), 256) as leaf")
    sent = merkle_manifest(docs).withColumn("now", F.when(F.col("row.doc_id") == 7, F.sha2(F.lit("x"), 256)).otherwise(F.col("leaf")))
    assert [r[0] for r in sent.where(folded(F.col("now"), F.col("proof")) != F.col("root")).select("row.doc_id").collect()] == [7]

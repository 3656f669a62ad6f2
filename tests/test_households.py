"""Households against a plain union of sets."""

from __future__ import annotations

import random

from celltraffic.operators.households import device_emails, households


def test_households_equal_plain_merging(spark):
    """A long chain, a shared address of many, spellings of one address, and devices without any. All made up."""
    r = random.Random(4)
    order = r.sample(range(100, 160), 60)
    rows = [(f"d{a}", f"chain{i + k}@x.example") for i, a in enumerate(order) for k in (0, 1)]
    rows += [(f"s{i}", " Shop@X.example" if i % 2 else "shop@x.example ") for i in range(300)]
    rows += [("n1", None), ("n2", "  "), (None, "shop@x.example"), (None, "chain3@x.example"), ("s5", "own@x.example"), ("z", "OWN@x.example")]
    table = spark.createDataFrame(rows, "id string, email string")
    found = households(device_emails(table, table.limit(50))).collect()
    groups = {r.id: r.household for r in found}
    assert len(found) == len(groups)
    assert groups == ({f"d{a}": "d100" for a in order} | {f"s{i}": "s0" for i in range(300)} | {"z": "s0", "n1": "n1", "n2": "n2"})
    assert households(device_emails(table.limit(0))).collect() == []

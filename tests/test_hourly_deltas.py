"""Hourly totals by signed changes equal those computed from scratch, whatever the order of runs. All rows are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from celltraffic.operators.totals import hourly_metrics
from celltraffic.operators.users import merge_user_updates
from celltraffic.plans.batch_layer import LONG_TABLE
from celltraffic.plans.hourly_deltas import add_traffic, change_users
from celltraffic.plans.provision import USERS_TABLE
from celltraffic.schemas import TRAFFIC, USERS
from celltraffic.sinks.tables import ParquetTableStore


@pytest.mark.parametrize("edits_first", [True, False])
def test_runs_in_any_order_equal_a_recomputation(spark, scratch_dir, edits_first):
    noon, later = datetime(2025, 6, 3, 12), datetime(2025, 6, 3, 15)
    users = spark.createDataFrame([("a", "A", "old@x.example", 1), ("b", "B", "b@x.example", 1), ("b", "B", "other@x.example", 1)], USERS)
    edits = spark.createDataFrame([("a", "A", "new@x.example", 1, noon), ("c", "C", "c@x.example", 1, noon)],
                                  "id string, name string, email string, quota long, changed_at timestamp")
    old = spark.createDataFrame([(noon, "a", "A1", 5, "X"), (noon, "a", "A1", -5, "X"), (noon, "c", "A2", 7, None), (noon, "b", "A1", 9, "X"),
                                 (None, "a", "A1", 9, "X")], TRAFFIC)
    new = spark.createDataFrame([(later, "a", None, None, "X"), (later, "c", "A1", 2, "Y"), (noon, "c", "A1", 3, "X")], TRAFFIC)
    store = ParquetTableStore(spark, f"{scratch_dir}/store")
    store.overwrite(users, USERS_TABLE)
    add_traffic(store, "old", old)
    runs = [lambda: add_traffic(store, "new", new), lambda: change_users(store, "edits", edits, old if edits_first else old.union(new))]
    for run in reversed(runs) if edits_first else runs:
        run()
    expected = sorted(map(tuple, hourly_metrics(old.union(new), merge_user_updates(users, edits)).collect()), key=repr)
    for again in (lambda: None, *runs):
        again()
        found = store.read(LONG_TABLE).select("timestamp", "id", "value", "type").collect()
        assert sorted(map(tuple, found), key=repr) == expected
    assert not any(r.id == "old@x.example" for r in found) and any(r.value == 0 for r in found) and any(r.value is None for r in found)

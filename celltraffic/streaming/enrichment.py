"""Enriching decoded messages with a user table that is read afresh for every micro-batch.

A static DataFrame joined to a stream keeps the file listing it had when the
query started, so rows added to a Parquet user table afterwards would not be
seen. Here the join runs inside ``foreachBatch``: each micro-batch calls
``load_users`` to read the current table, joins, and writes its slice of the
output, replacing that slice if the batch is replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.enrich import enrich
from .runner import start_foreach_batch


def start_enrichment(traffic: DataFrame, load_users: Callable[[], DataFrame], store, table: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream decoded traffic joined to the current users into ``table`` of ``store``."""
    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        store.replace_batch(enrich(batch, load_users()), table, batch_id)
    return start_foreach_batch(traffic, enrich_batch, checkpoint, trigger=trigger)

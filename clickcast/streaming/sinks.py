"""Streaming sinks that write micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickcast.stores.commits import Store
from clickcast.stores.deliveries import DeliveryStore


def write_stream_to_store(
    stream: DataFrame, store: Store, commit: Callable[[str, DataFrame], None]
) -> StreamingQuery:
    """Call ``commit`` for each micro-batch with a commit name that is stable across retries.

    Spark reruns a batch if the query stops after the store's commit but before its own. The name
    acts as an idempotency key, so the store skips the duplicate.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: commit(f"batch-{batch_id}", batch)
    )
    return writer.start(checkpointLocation=f"{store.root}/_progress")


def start_delivery_stream(lines: DataFrame, store: DeliveryStore) -> StreamingQuery:
    """Ingest files as they arrive, handling chunked, out-of-order and duplicate deliveries."""
    return write_stream_to_store(
        lines, store, lambda commit_name, batch: store.load(batch, commit_name)
    )

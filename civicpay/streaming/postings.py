"""Streaming job postings: the newest version of each posting kept current by upsert.

Each micro-batch is appended to the published table (`plans.postings.merge_into`), which shows the
newest version per (job_id, posting_type), so a batch costs its own size and not the table's. A
micro-batch replayed after a failure changes nothing, and an old version that lands late cannot
replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicpay.plans.postings import merge_into
from civicpay.sources.catalog import Publisher

LATEST_TABLE = "nyc_postings_latest_streamed"


def stream_latest(publisher: Publisher, landed: DataFrame, checkpoint: str, table: str = LATEST_TABLE) -> DataFrame:
    """Upsert every landed posting row into `table`; returns the table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(publisher, batch, table)

    query = (
        landed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return publisher.read(table)

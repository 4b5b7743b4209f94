"""Streaming load of staged births into the fact table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from birthlake.plans.load import FactLoad
from birthlake.sources.key_index import KeyIndex
from birthlake.streaming.running import start

log = logging.getLogger(__name__)


def start_fact_load(
    staged_df: DataFrame,
    fact_load: FactLoad,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    refresh_index_every: int = 20,
) -> StreamingQuery:
    """Apply `fact_load` to each micro-batch of staged rows.

    Rows are deduplicated against the keys already in the fact table, so the query is stateless, accepts arbitrarily
    late rows and is idempotent on replay. The table's key index is refreshed every `refresh_index_every` batches,
    so each batch scans only the existing keys near its own key range.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % refresh_index_every == 0:
            KeyIndex(fact_load.target, fact_load.key).refresh()
        for _ in fact_load.commits(batch_df):
            log.info("committed batch %d", batch_id)

    return start(staged_df, load_batch, checkpoint_dir, trigger_interval)

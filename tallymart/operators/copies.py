"""Map-side deduplication before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key` within each Arrow batch of a few thousand rows.

    A batch `distinct` does this automatically, but streaming `dropDuplicates` has no partial
    aggregation, so a burst of redeliveries of one row would all go to one task.
    """

    # A nested function is serialised by value, so executors do not need this package installed.
    def deduplicate_batches(batches):
        import pyarrow.compute as pc

        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)

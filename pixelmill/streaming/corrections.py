"""Deduplicating images as they arrive, with corrections when a lower id arrives late.

The keeper of a fingerprint is its lowest image id. The log gains a row when a fingerprint first
arrives and another one whenever a lower id of it does, so its last rows say what a batch run over
everything that arrived would say. The state per fingerprint is its keeper and revision.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.dedup import fingerprints
from ..session import scratch_path, ship_package
from .common import stream_parquet, use_rocksdb_state

LOG_SCHEMA = "fingerprint string, image_id long, revision int"


def _lowest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per fingerprint of each batch, so that a common image does not flood one task."""
    for rows in batches:
        yield rows.groupby("fingerprint", as_index=False)["image_id"].min()


def _log_keeper(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                ) -> Iterator[pd.DataFrame]:
    lowest = min(int(rows["image_id"].min()) for rows in batches)
    keeper, revision = state.get if state.exists else (None, 0)
    if keeper is None or lowest < keeper:
        state.update((lowest, revision + 1))
        yield pd.DataFrame({"fingerprint": [key[0]], "image_id": [lowest], "revision": [revision + 1]})


def keeper_log(images: DataFrame) -> DataFrame:
    """(fingerprint, image_id, revision) for every new or corrected keeper of a stream of images.
    Invalid images and repeated rows log nothing."""
    ids = fingerprints(images).select("fingerprint", "image_id")
    return ids.mapInPandas(_lowest_ids, ids.schema).groupBy("fingerprint").applyInPandasWithState(
        _log_keeper, LOG_SCHEMA, "keeper long, revision int", "append", GroupStateTimeout.NoTimeout)


def last_keepers(log: DataFrame) -> DataFrame:
    """The log's last row of each fingerprint."""
    return log.groupBy("fingerprint").agg(F.max_by("image_id", "revision").alias("image_id"),
                                          F.max("revision").alias("revision"))


def start_keeper_log(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None):
    """Log everything that has arrived in a Parquet folder since the last start, then stop."""
    ship_package(spark)
    use_rocksdb_state(spark)
    log = keeper_log(stream_parquet(spark, source, max_files_per_trigger))
    return (log.writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def dedup_stream_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole scene table into a log and return its last keepers."""
    base = scratch_path(spark, "keepers")
    start_keeper_log(spark, f"{root.rstrip('/')}/scene_images.parquet", f"{base}/log",
                     f"{base}/checkpoint").awaitTermination()
    return last_keepers(spark.read.schema(LOG_SCHEMA).parquet(f"{base}/log"))

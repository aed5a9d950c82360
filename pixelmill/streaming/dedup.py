"""Deduplicating images as they arrive.

An arriving image is emitted only if no earlier image had its fingerprint. The set of seen
fingerprints is streaming state keyed by fingerprint (about a hundred bytes per distinct
fingerprint, kept in RocksDB) and never expires, so an old look-alike arriving much later is
still removed. Emitted rows go to an append-only Parquet sink; the sink's commit log and the
checkpointed state make a stopped and restarted job emit each fingerprint at most once.
Among look-alikes arriving in the same micro-batch, one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.pixels import valid_fingerprint
from ..session import scratch_path, ship_package
from .common import stream_parquet, use_rocksdb_state


def new_fingerprints(images: DataFrame, id_col: str = "image_id", image: str = "image",
                     within: str | None = None, event_time: str = "ingested_at") -> DataFrame:
    """(fingerprint, id) of arriving valid images whose fingerprint was not seen before.

    By default a fingerprint is remembered forever. With ``within`` (for example
    ``"30 days"``) a fingerprint is only remembered for that long in event time, which bounds
    the state but lets a look-alike through if it arrives later than that.
    """
    cols = [valid_fingerprint(image).alias("fingerprint"), F.col(id_col)]
    if within:
        # watermarks need a zone-aware timestamp; the cast shifts every row alike
        cols.append(F.col(event_time).cast("timestamp").alias("__event"))
    fps = images.select(*cols).where(F.col("fingerprint").isNotNull())
    if within:
        return (fps.withWatermark("__event", within)
                .dropDuplicatesWithinWatermark(["fingerprint"]).select("fingerprint", id_col))
    return fps.dropDuplicates(["fingerprint"])


def start_dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       within: str | None = None):
    """Start the dedup stream from a Parquet source folder (or file) into ``sink``."""
    ship_package(spark)
    use_rocksdb_state(spark)
    out = new_fingerprints(stream_parquet(spark, source, max_files_per_trigger), within=within)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dedup_images_stream(spark: SparkSession, root: str, sink: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Run the dedup stream over the scene table until it has consumed everything available,
    then return the sink: one row per distinct fingerprint with an image holding it."""
    base = scratch_path(spark, "dedup-stream")
    sink = sink or f"{base}/sink"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start_dedup_stream(spark, f"{root.rstrip('/')}/scene_images.parquet", sink, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink).select("fingerprint", "image_id")

"""Drop exact repeated events from a change log read as a stream.

Every row whose full set of values (NULLs equal) was already seen is
dropped; each distinct event is written once. The de-duplication state
lives in the streaming checkpoint, so it survives restarts. State grows
with the number of distinct events; on a cluster use a disk-backed state
store (``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB
provider).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gmvlake.sources.schemas import LOGS


def stream_distinct_events(spark: SparkSession, landing_root: str, log: str, sink: str,
                           checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """De-duplicate one log's landing folders into ``sink``; returns the sink."""
    table, schema = LOGS[log]
    source = f"{landing_root.rstrip('/')}/{table}"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source))
    distinct = stream.select(*schema.fieldNames()).dropDuplicates(schema.fieldNames())
    query = (distinct.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(sink)

"""Helpers for reading file streams and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from riskframes.sources.inputs import INPUT_SCHEMAS, to_ddl
from riskframes.sources.warehouse import Table, Warehouse


def read_input_stream(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Stream Parquet files from `path` using the declared schema of the `source` input table."""
    return spark.readStream.schema(to_ddl(INPUT_SCHEMAS[source])).parquet(path)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` on each micro-batch and checkpoints in the warehouse.

    On restart, Spark retries the unfinished batch and `process_batch` receives the same write ID. A new
    checkpoint produces new write IDs. The caller sets the trigger and starts the writer.
    """

    def process_with_write_id(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_with_write_id).option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    )


def append_idempotent(
    warehouse: Warehouse, table: Table, df: DataFrame, write_id: str
) -> None:
    """Append a micro-batch, replacing any rows written by an earlier attempt with the same `write_id`."""
    warehouse.upsert(table, df.withColumn("write_id", lit(write_id)), key=["write_id"])

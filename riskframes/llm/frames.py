"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskframes.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from riskframes.sources.storage import materialize

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, letting Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB instead of the default 64 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def make_chunked_text_udf(
    kernel: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create an Arrow UDF that calls `kernel` on size-bounded chunks of whole texts and any additional columns."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def document_key_columns() -> dict[str, Column]:
    """Return a composite key (id, 64-bit text hash) that distinguishes documents even with null or duplicate ids."""
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}


def join_annotations(
    docs: DataFrame, annotations: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, Column]:
    """Left-join at most one annotation row to each document using null-safe key equality.

    Returns the joined DataFrame and a struct column holding the annotations, which avoids column name collisions.
    """
    temp_name = make_temp_column_name()
    annotation = col(temp_name)
    condition = reduce(
        and_,
        (value.eqNullSafe(annotation[field]) for field, value in join_keys.items()),
    )
    return (
        docs.join(
            annotations.select(struct("*").alias(temp_name)).hint("rebalance"),
            condition,
            "left",
        ),
        annotation,
    )


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns of a DataFrame, quoting their names to handle special characters."""
    return [col("`{}`".format(col_name.replace("`", "``"))) for col_name in df.columns]


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace non-null `text` values and update `n_chars` if that column exists."""
    docs = docs.withColumn("text", when(col("text").isNotNull(), text))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn("n_chars", coalesce(length, "n_chars"))
    return docs


def held_out(num_folds: int = 4, holdout_fold: int = 2) -> Column:
    """Check whether a document's id hashes to the holdout fold. Null ids return false."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(holdout_fold)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)

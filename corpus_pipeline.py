"""Build a training mix: filter toxic text, deduplicate, decontaminate, mask PII and resample by source.

Each stage takes a session, the previous stage's output and the data directory. Null and empty texts
pass through the first four stages and are excluded from the mix because they contribute no words.
Rows are deduplicated by id. Extra columns are preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframes.llm.decontamination import drop_contaminated
from riskframes.llm.frames import stage
from riskframes.llm.mixing import mix_sources
from riskframes.llm.near_duplicates import drop_near_duplicates
from riskframes.llm.personal_data import mask_personal_data
from riskframes.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from riskframes.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each text with a placeholder naming its type."""
    return mask_personal_data(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Adds a `copy` column."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("personal_data", with_personal_data_masked),
    ("mixing", mixed_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs

"""Builders for small synthetic text corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\x00   😀", "x" * 200_000, "É é İ ß"]
INTERNAL_COLUMN_NAMES = """id size found spans group component score copies target node words n_words weight other name
    text_hash fingerprint start count label dotted.name""".split()


def generate_words(seed: int, num_words: int, vocabulary: int = 5_000) -> list[str]:
    """Sample words uniformly from a synthetic vocabulary."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    ]


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, numbered from 0 unless `ids` is given."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with the operators' internal columns."""
    return df.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})

"""Jobs that each apply one corpus operator to a table in a data directory and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from riskframes.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    neighbours,
    substrings,
    toxicity,
    warc,
)
from riskframes.llm.frames import held_out
from riskframes.llm.labelers import ENTITY_TYPES
from riskframes.llm.personal_data import find_personal_data
from riskframes.sources.storage import create_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_DIVISOR = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a repeated 35-word window, and hash the remaining words."""
    cleaned = substrings.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-word window of a benchmark item, and hash the matching item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and report each page's record as read back via the index."""
    base_dir = output_dir or create_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{base_dir}/monolithic")
    index = warc.normalise_archives(
        spark, f"{base_dir}/monolithic", f"{base_dir}/normalised"
    )
    return warc.describe_captures(warc.read_records(index)).select(
        warc.parse_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id(col("refers_to")).alias("refers_to"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Predict every document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(
        docs.filter(~held_out()), language.read_vocabulary(vocabulary_path)
    )
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (at least 75% similar) and flag the one to keep in each group."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeated copies."""
    plan_rows = mixing.expand_plan_to_rows(
        mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    )
    n_sampled_words = col("size") * col("copies")
    return plan_rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's personal data: counts and a digest of the base spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(name: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_base_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.base
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.fit_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0),
    )

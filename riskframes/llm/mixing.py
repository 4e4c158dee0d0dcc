"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé's splitting method).

All documents in a source have the same expected number of copies, which is usually fractional.
Rounding them independently would give a word count error that grows with the source. Instead, two
documents exchange their fractional parts at random, without bias and preserving their total word
count, until one has an integer number of copies. The other is then paired with the next document.
Each block's unresolved document moves to the next level of a merge tree, so every source ends up
within half a document of its target.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskframes.llm.frames import (
    join_annotations,
    document_key_columns,
    make_chunked_text_udf,
    get_columns,
    stage,
    uniform,
)
from riskframes.llm.words import TokenizedTexts
from riskframes.operators.rows import repartition_for_parallelism, with_row_rank

_REPEATS_PER_TASK = 65_536


def compute_source_targets(
    sources: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Add a `target` column to a DataFrame with one row per `source` and its `source_size`.

    The budget, `share` times the total size, is allocated by weight. Targets are capped at `max_epochs`
    times the source size, and the excess is iteratively redistributed to the other sources. `weights` is
    either a DataFrame of `source` and `weight`, where missing sources get zero weight, or a sequence
    that is cycled over the sources in code point order, nulls last.
    """
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted, weight_columns = join_annotations(
            sources, source_weights, {"source": col("source")}
        )
        weight = greatest(weight_columns["weight"], lit(0.0))
    else:
        weighted = with_row_rank(sources, [asc_nulls_last("source")])
        weight = lit([float(value) for value in weights])[
            ((col("row_rank") - 1) % len(weights)).cast("int")
        ]
    weighted = stage(weighted.select(*sources.columns, weight.alias("weight")))

    max_target = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= max_target
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_scale = weighted.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return weighted.select(
                *sources.columns,
                least(max_target, col("weight") * scale).alias("target"),
            )
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Return one row per distinct `doc_id`, `text_hash` and `source`, with `n_rows`, `size`, `source_size`,
    `target` and `copies`. Sizes count words split on ASCII whitespace; see `compute_source_targets` for
    the targets. No document gets more than `max_epochs` copies. Sampling depends on the seed and the
    row contents, not on row order or partitioning.

    A null source is treated like any other, and ids may be null or duplicated. Every duplicate row counts
    toward the source size, and `copies` is their combined total. Texts without words get no copies.
    """
    word_count_udf = make_chunked_text_udf(
        lambda texts: pa.array(TokenizedTexts(texts).counts), "long"
    )
    doc_sizes = docs.select(
        *(column.alias(name) for name, column in _mix_key_columns().items()),
        word_count_udf("text").alias("size"),
    )
    unique_docs = stage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows"))
    )
    total_words = col("size") * col("n_rows")
    sources = unique_docs.groupBy("source").agg(
        F.sum(total_words).alias("source_size"), count("*").alias("entrants")
    )
    targets = compute_source_targets(sources, weights, share, max_epochs)

    joined, target_columns = join_annotations(
        unique_docs, targets, {"source": col("source")}
    )
    expected_copies = when(
        col("size") > 0,
        target_columns["target"] / target_columns["source_size"] * col("n_rows"),
    ).otherwise(0.0)
    unresolved = joined.select(
        *unique_docs.columns,
        *(
            target_columns[name].alias(name)
            for name in ("source_size", "target", "entrants")
        ),
        expected_copies.alias("copies"),
        xxhash64(*_mix_key_columns(), lit(seed)).alias("node"),
    )
    resolved_by_level = []
    max_source_docs = targets.agg(F.max("entrants")).first()[0] or 1
    while not resolved_by_level or fan_in ** len(resolved_by_level) < max_source_docs:
        merged = stage(
            _merge_tree_level(
                unresolved,
                fan_in,
                uniform(*_mix_key_columns(), lit(seed), lit(len(resolved_by_level))),
            )
        )
        resolved_by_level.append(merged.filter(col("copies") % 1 == 0))
        unresolved = merged.filter(col("copies") % 1 != 0)
    plan = reduce(DataFrame.union, resolved_by_level, unresolved)
    return plan.select(
        *unique_docs.columns,
        "source_size",
        "target",
        F.round("copies").cast("long").alias("copies"),
    )


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result to one row per input row, splitting `copies` as evenly as possible across duplicates."""
    last_index = col("n_rows") - 1
    chunk_start = col("first")
    chunks = plan.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_REPEATS_PER_TASK)))
    )
    row_numbers = sequence(
        chunk_start, least(chunk_start + _REPEATS_PER_TASK - 1, last_index)
    )
    overflow_chunks = repartition_for_parallelism(
        chunks.filter(chunk_start > 0), "doc_id", "text_hash", "first"
    )
    rows = (
        chunks.filter(chunk_start == 0)
        .union(overflow_chunks)
        .withColumn("number", explode(row_numbers))
    )
    return rows.withColumn("copies", _copies_for_row(col("number"))).drop(
        "n_rows", "first", "number"
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] | DataFrame, **options: float
) -> DataFrame:
    """Resample documents according to `plan_mix`, adding or overwriting a 1-based `copy` column."""
    plan = plan_mix(docs, weights, **options).select(
        *_mix_key_columns(), "n_rows", "copies"
    )
    joined, plan_columns = join_annotations(docs, plan, _mix_key_columns())
    rows = joined.select(
        struct(*get_columns(docs)).alias("row"),
        *(plan_columns[name].alias(name) for name in plan.columns),
    )
    is_duplicate = col("n_rows") > 1
    if not plan.filter(is_duplicate).isEmpty():
        rows = rows.filter(~is_duplicate).unionByName(
            _distribute_copies(rows.filter(is_duplicate))
        )
    copy_numbers = when(col("copies") > 0, sequence(lit(1), col("copies").cast("int")))
    exploded = rows.select("row", explode(copy_numbers).alias("copy"))
    return exploded.select(
        col("row").withField("copy", col("copy")).alias("row")
    ).select("row.*")


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Split `copies` across duplicate rows. A unique id lets the sort spread identical rows across partitions."""
    with_ids = stage(duplicates.withColumn("serial", monotonically_increasing_id()))
    ranked = with_row_rank(
        with_ids, [*_mix_key_columns(), xxhash64(col("row").cast("string")), "serial"]
    )
    return ranked.withColumn("copies", _copies_for_row(col("row_rank"))).select(
        duplicates.columns
    )


def _copies_for_row(row_number: Column) -> Column:
    """Return one row's share of `copies`, assuming the `n_rows` duplicates are numbered consecutively."""
    return call_function(
        "div", col("copies") + row_number % col("n_rows"), col("n_rows")
    )


def _mix_key_columns() -> dict[str, Column]:
    return document_key_columns() | {"source": col("source")}


def _merge_tree_level(unresolved: DataFrame, fan_in: int, draw: Column) -> DataFrame:
    """Merge each source's tree nodes in groups of `fan_in`, leaving at most one unresolved document per group."""
    num_nodes = ceil(col("entrants") / fan_in)
    assigned = unresolved.withColumns(
        {"entrants": num_nodes, "node": pmod("node", num_nodes), "draw": draw}
    )
    # Sort long documents first, so the remaining unresolved document tends to be short.
    ordered = assigned.repartition("source", "node").sortWithinPartitions(
        "source", "node", desc("size"), "draw"
    )
    return ordered.mapInArrow(_round_in_pairs, assigned.schema.simpleString())


def _round_in_pairs(batches: Iterator) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        node_keys = list(zip(rows["source"].to_pylist(), rows["node"].to_pylist()))
        word_counts, copies, draws = (
            rows[name].to_numpy().tolist() for name in ("size", "copies", "draw")
        )
        pivot = 0
        for i in range(1, len(rows)):
            if node_keys[pivot] != node_keys[i] or copies[pivot] % 1 == 0:
                pivot = i
            elif copies[i] % 1:
                pair = _round_pair(
                    copies[pivot],
                    word_counts[pivot],
                    copies[i],
                    word_counts[i],
                    draws[i],
                )
                copies[pivot], copies[i] = pair
                pivot = pivot if copies[pivot] % 1 else i
        rows = rows.set_column(
            rows.schema.get_field_index("copies"),
            rows.field("copies"),
            pa.array(copies),
        )
        carryover = [rows[pivot : pivot + 1]]
        yield rows.take(
            pa.array(chain(range(pivot), range(pivot + 1, len(rows))), pa.int64())
        )
    yield from carryover


def _round_pair(
    copies_a: float, words_a: int, copies_b: float, words_b: int, draw: float
) -> tuple[float, float]:
    """Shift word budget between two documents until one has an integer copy count, preserving both expected values."""
    max_gain = min((1 - copies_a % 1) * words_a, copies_b % 1 * words_b)
    max_loss = min(copies_a % 1 * words_a, (1 - copies_b % 1) * words_b)
    if draw * (max_gain + max_loss) < max_loss:
        return _transfer_words(copies_a, words_a, copies_b, words_b)
    return _transfer_words(copies_b, words_b, copies_a, words_a)[::-1]


def _transfer_words(
    dst_copies: float, dst_words: int, src_copies: float, src_words: int
) -> tuple[float, float]:
    capacity = (1 - dst_copies % 1) * dst_words
    available = src_copies % 1 * src_words
    if capacity <= available:
        return dst_copies // 1 + 1, src_copies // 1 + (available - capacity) / src_words
    return dst_copies // 1 + 1 - (capacity - available) / dst_words, src_copies // 1

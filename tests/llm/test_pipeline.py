import corpus_pipeline
from riskframes.llm.frames import stage
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import generate_words, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    with_clashing_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    # The insult and the email address are synthetic test data.
    texts = {
        n: generate_words(n, 60) + ["grumblesnork"] * 3 * (n % 5 == 0)
        for n in range(300)
    }
    texts |= {
        301: texts[1],
        302: texts[2][:-1],
        303: generate_words(303, 30) + generate_words(999, 12),
        304: ["ask", "a@b.example"],
    }
    texts |= {305: [], 306: generate_words(306, 20_000), None: generate_words(307, 9)}
    rows = [
        (n, " ".join(words), "en", "big" if n == 306 else "a", 1)
        for n, words in texts.items()
    ]
    rows += [rows[3], (308, None, None, None, None)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    benchmark_items = [(1, " ".join(generate_words(999, 20)))]
    data_dir = write_tables(spark, tmp_path, rows, labels, benchmark_items)

    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert dropped_ids == {
        "toxicity": list(range(0, 300, 5)),
        "near_duplicates": [3, 301, 302],
        "decontamination": [303],
        "personal_data": [],
    }
    assert collect_sorted_tuples(docs_df.filter("doc_id = 304"), "text", "n_chars") == [
        ("ask [EMAIL]", 11)
    ]
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert (
        mixed_df.filter("source = 'a'").count()
        > 1.5 * docs_df.filter("source = 'a'").count()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )

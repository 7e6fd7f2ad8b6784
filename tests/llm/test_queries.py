"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import expected_sql, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.similar_embeddings,
        queries.near_duplicate_documents,
    ],
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(expected_sql(query)).order("1")
        result_df = query(spark, str(data_dir))
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            expected.columns,
            expected.fetchall(),
        )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.01


def test_each_pipeline_stage_produces_expected_output(spark, data_root, tmp_path):
    sample_df, labels_df = (
        queries.read_table(spark, data_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    texts = [*EDGE_CASE_TEXTS, "very-long," * 50_000]
    edge_case_rows = [
        (None if n == 3 else -1 - n, text, None, None, None)
        for n, text in enumerate(texts)
    ]
    duplicates_df = sample_df.filter("doc_id < 5")
    documents_df = sample_df.union(duplicates_df).union(
        spark.createDataFrame(edge_case_rows, sample_df.schema)
    )
    with_conflicting_columns(documents_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    segments_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    stage_names = [
        "documents.parquet",
        *(name for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    input_df, non_toxic_df, high_quality_df, deduplicated_df, mixed_df = stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name in stage_names
    ]
    for before_df, after_df in zip(stage_dfs, stage_dfs[1:]):
        assert after_df.schema == before_df.schema
        assert set(collect_sorted_rows(after_df, "doc_id", "text")) < set(
            collect_sorted_rows(before_df, "doc_id", "text")
        )

    def compute_retention_rate(before_df, after_df, condition):
        counts = [
            df.join(labels_df.filter(condition), "doc_id").count()
            for df in (before_df, after_df)
        ]
        return counts[1] / counts[0]

    assert compute_retention_rate(input_df, non_toxic_df, "toxic = 1") < 0.4
    assert compute_retention_rate(input_df, non_toxic_df, "toxic = 0") > 0.98
    assert compute_retention_rate(non_toxic_df, high_quality_df, "quality = 0") < 0.3
    assert compute_retention_rate(non_toxic_df, high_quality_df, "quality = 1") > 0.98
    non_blank_df = deduplicated_df.filter(F.col("text").rlike(r"\S"))
    assert non_blank_df.count() == non_blank_df.select("text").distinct().count()
    word_counts = dict(
        mixed_df.groupBy("lang")
        .agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))))
        .collect()
    )
    shares = {
        lang: word_counts[lang] / sum(word_counts.values())
        for lang in queries.LANGUAGE_WEIGHTS
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.04)
    assert collect_sorted_rows(
        segments_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")


def test_pipeline_handles_empty_input(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, data_root / "sf0.001", name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""End-to-end tests for the corpus pipeline on sample, edge-case and empty corpora."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    assert_colliding_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_text,
    split_words,
)
from wickhouse.llm.tables import CORPUS_TABLES, read_corpus_table
from wickhouse.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(
    spark, larger_sample_dir, sample_texts, sample_labels
):
    edge_cases = [(10 * doc_id, text) for doc_id, text in edge_case_rows()] + [
        (None, random_text(1, 99))
    ]
    texts = [*sample_texts.items(), *edge_cases]
    sources = [None, "a", "b"]
    rows = [(*row, sources[i % 3], None) for i, row in enumerate(texts)]
    docs = make_documents_df(spark, rows, "source string, n_chars long")
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, larger_sample_dir), name)
        results.append(docs.collect())
    quality_ids, deduped_ids, clean_ids, mixed_ids, sharded_ids = (
        [row.doc_id for row in result] for result in results
    )

    n_correct = sum(
        (doc_id in quality_ids) == bool(label)
        for doc_id, label in sample_labels.items()
    )
    assert n_correct >= 0.97 * len(sample_labels)
    assert set(quality_ids) > set(deduped_ids) > set(clean_ids) >= set(mixed_ids)
    assert len({row.text for row in results[1]}) == len(deduped_ids)
    corpus = "\n".join(" ".join(split_words(row.text)) for row in results[2])
    items = read_corpus_table(spark, larger_sample_dir, "benchmark").collect()
    assert not any(" ".join(split_words(item.text)) in corpus for item in items)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[i]) for i in (2, 3)
    )
    assert (
        abs(words_after - 1.5 * words_before) < 2
        and max(Counter(mixed_ids).values()) == 2
    )
    assert Counter(sharded_ids) == Counter(mixed_ids)
    assert {row.shard for row in results[4]} == set(range(8))
    assert all(row.n_chars == len(row.text) for row in results[4])
    assert_colliding_columns_unchanged(results[4])


def test_empty_tables(spark, tmp_path):
    for name, schema in CORPUS_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[-2:] == ["shard", "slot"] and result.collect() == []

import pytest

from wickhouse.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def sample_texts(spark, larger_sample_dir) -> dict[int, str]:
    docs = read_corpus_table(spark, larger_sample_dir, "documents")
    return dict(docs.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def sample_labels(spark, larger_sample_dir) -> dict[int, int]:
    labels = read_corpus_table(spark, larger_sample_dir, "labels")
    return dict(labels.select("doc_id", "quality").collect())

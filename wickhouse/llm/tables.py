"""Schemas and readers for the corpus tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wickhouse.sources.datasets import repartition_single_file, table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to use all cores instead of one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_single_file(docs, table_path(data_dir, "documents"), "doc_id")

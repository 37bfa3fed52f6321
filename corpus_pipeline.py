"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the dataset directory. Each result is
materialized as Parquet, so losing an executor recomputes at most part of one stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickhouse.llm import decontamination, mixing, quality_classifier, sharding, simhash
from wickhouse.llm.queries import (
    MIX_MAX_EPOCHS,
    MIX_VOLUME,
    MIX_WEIGHTS,
    SHARDS,
    training_labels,
)
from wickhouse.llm.tables import read_corpus_table, read_documents
from wickhouse.session import tune_local_session
from wickhouse.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the dataset's labels and drop the documents it rejects."""
    model = quality_classifier.fit_quality_model(docs, training_labels(spark, sf_dir))
    return quality_classifier.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix. Upsampled documents keep their id."""
    weights = mixing.round_robin_weights(MIX_WEIGHTS)
    mixed = mixing.mix_sources(docs, weights, MIX_VOLUME, MIX_MAX_EPOCHS)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).drop("epoch")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within that shard."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents. Results go below ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = tune_local_session(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    )
    sharding.write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()

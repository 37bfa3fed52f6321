"""Queries that run each operator on a dataset directory's full tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import any_of
from wickhouse.llm import (
    decontamination,
    line_dedup,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    warc,
)
from wickhouse.llm.tables import read_corpus_table, read_documents
from wickhouse.llm.text import bind, encode_utf8, words
from wickhouse.storage.scratch import materialize, new_scratch_path

MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2
SHARDS = 8

# Spark redacts config values from its logs when the key contains "secret".
PII_KEY_SETTING = "spark.wickhouse.pii.secret"
# This key is public, so it is only suitable for testing.
_TRIAL_PII_KEY = "wickhouse trial key"


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from quality model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each page's record metadata.

    A revisit record takes its payload size from the response it references, and ``refers_to`` is
    that response's page id.
    """
    archive_path = new_scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_path)
    records_df = warc.read_records(warc.read_index(spark, archive_path), archive_path)
    records_df = records_df.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    records_df = materialize(
        records_df.drop("payload", "url", "date"), "archived-records"
    )
    responses_df = records_df.filter(F.col("record_type") == "response")
    originals_df = responses_df.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    # Rebalancing gives the join plain exchanges, so Spark can split skewed partitions caused by
    # frequently revisited pages.
    originals_df = originals_df.distinct().hint("rebalance")
    revisits_df = records_df.drop("payload_bytes").join(originals_df, "original_id")
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document for a 150% mix, capped at two epochs per source."""
    weights = mixing.round_robin_weights(MIX_WEIGHTS)
    plan_df = mixing.plan_mix(
        read_documents(spark, data_dir), weights, MIX_VOLUME, MIX_MAX_EPOCHS
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and summarize the result.

    Return each document's original and removed word counts, and a digest of the remaining words.
    """

    def summarize(remaining_words: Column) -> Column:
        return F.array(
            F.struct(
                (F.size(remaining_words) + F.col("n_removed")).alias("n_words"),
                "n_removed",
                F.sha2(F.array_join(remaining_words, " "), 256).alias("kept_sha256"),
            )
        )

    deduplicated_df = substring_dedup.remove_repeated_passages(
        read_documents(spark, data_dir)
    )
    return deduplicated_df.select("doc_id", F.inline(bind(words("text"), summarize)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching item ids."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = decontamination.flag_contamination(
        read_documents(spark, data_dir), benchmark_df
    )
    return flagged_df.select("doc_id", "contaminated", "item_ids")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates, using the key set in ``PII_KEY_SETTING``."""
    key = spark.conf.get(PII_KEY_SETTING, _TRIAL_PII_KEY).encode()
    pseudonymized_df = pii.replace_pii(
        read_documents(spark, data_dir).select("doc_id", "text"), key
    )
    return pseudonymized_df.select("doc_id", "text", "n_entities", "entity_kinds")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and return each document's holdout flag, score and prediction."""
    docs = read_documents(spark, data_dir)
    model = quality_classifier.fit_quality_model(docs, training_labels(spark, data_dir))
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, with flags for failing a base rule and passing all rules."""
    metric_exprs = quality_rules.text_metrics()
    metrics = {name: F.col(name) for name in metric_exprs}
    metrics_df = read_documents(spark, data_dir).withColumns(metric_exprs)
    base_failed = any_of(rule.fails for rule in quality_rules.base_rules(metrics))
    evaluated_df = quality_rules.apply_rules(
        metrics_df, quality_rules.standard_rules(metrics)
    )
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the chunks of lines that occur earlier in the corpus."""
    deduplicated_df = line_dedup.remove_repeated_chunks(read_documents(spark, data_dir))
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_lines_removed")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards and return each one's position and checksum.

    ``grown_shard`` is null because balancing by bytes gives no guarantee about assignments when
    the shard count changes.
    """
    validation_exprs = {
        "size": sharding.record_size(),
        "text_crc32": F.crc32(encode_utf8("text")),
    }
    sharded_df = sharding.assign_shards(
        read_documents(spark, data_dir).withColumns(validation_exprs), SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", *validation_exprs, strategy, "shard", "slot", grown_shard
    )

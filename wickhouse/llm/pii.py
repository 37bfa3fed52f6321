"""Replace PII and credentials with surrogates using built-in Spark functions.

To keep the text natural for training, each entity is replaced with a synthetic one of the same
kind, script, gender and format. The mapping from entities to surrogates is one-to-one across the
whole corpus. Only documents that contain an entity are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickhouse.llm import surrogates
from wickhouse.llm.pii_detection import GIVEN_NAME, has_entities, parse_entities
from wickhouse.llm.rows import join_annotations, row_key
from wickhouse.llm.text import bind
from wickhouse.storage.scratch import materialize

MAX_ATTEMPTS = 40


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a ``surrogate`` to each row of ``entities``, distinct on ``kind`` and ``entity``.

    A candidate is rejected if it collides with a real entity in the corpus or an already assigned
    surrogate. If several entities generate the same candidate, the first in sort order gets it.
    Rejected entities are retried, and the job fails rather than merge two entities if a format
    runs out of values. Given names cannot collide because they are permuted among themselves.
    """
    kind, entity = F.col("kind"), F.col("entity")
    candidate = surrogates.generate_surrogate(
        kind, entity, F.col("attempt"), key
    ).alias("surrogate")
    rank = F.row_number().over(
        Window.partitionBy("kind", "surrogate").orderBy("entity")
    )
    reserved = entities.filter(kind != GIVEN_NAME).select(
        "kind", entity.alias("surrogate")
    )
    pending, assigned = entities, None
    for attempt in range(MAX_ATTEMPTS):
        candidates = (
            pending.withColumn("attempt", F.lit(attempt))
            .select("kind", "entity", candidate)
            .join(
                reserved.withColumn("is_taken", F.lit(True)),
                ["kind", "surrogate"],
                "left",
            )
            .withColumn("accepted", F.col("is_taken").isNull() & (rank == 1))
        )
        candidates = materialize(candidates, "surrogate-proposals")
        accepted = candidates.filter("accepted").select("kind", "entity", "surrogate")
        assigned = accepted if assigned is None else assigned.unionByName(accepted)
        pending = candidates.filter(~F.col("accepted"))
        if pending.isEmpty():
            return assigned
        reserved = reserved.unionByName(accepted.drop("entity"))
    raise RuntimeError(
        f"no free surrogate is left for some {pending.first().kind} entities"
    )


def _build_replacements(docs: DataFrame, key: bytes) -> DataFrame:
    """Return the entity ``replacements`` per ``row_key`` in text order, each with its ``kind``."""
    kind, value = F.col("kind"), F.col("value")
    exploded_entities = F.posexplode(parse_entities(F.col("text")).entities).alias(
        "number", "found"
    )
    mentions = (
        docs.select(row_key(), exploded_entities)
        .select("row_key", "number", "found.kind", "found.value")
        .withColumn("entity", surrogates.normalize_entity(kind, value))
    )
    mentions = materialize(mentions, "mentions")
    entities = materialize(mentions.select("kind", "entity").distinct(), "entities")
    text = surrogates.format_surrogate(kind, value, F.col("surrogate")).alias("text")
    return (
        mentions.join(assign_surrogates(entities, key), ["kind", "entity"])
        .select("row_key", F.struct("number", "kind", text).alias("replacement"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("replacement")).alias("replacements"))
    )


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``docs`` with surrogates and add ``n_entities`` and ``entity_kinds``.

    The result is deterministic for a given corpus and ``key``. Anyone with the key can verify a
    guessed original value, so treat the key, the scratch directory and the query plans as being
    as sensitive as the input.

    Texts without entities, including null and empty ones, are unchanged. Each row is processed on
    its own text, so duplicate rows get the same result and ids may be null. Empty input returns
    no rows.
    """
    if not key:
        raise ValueError("surrogates need a key")

    def build_pseudonymized_columns(match: Column) -> dict[str, Column]:
        def apply_replacements(parsed: Column) -> Column:
            prefixes = parsed.entities["lead"]
            texts = match.replacements["text"]
            segments = F.zip_with(
                prefixes, texts, lambda prefix, text: F.concat(prefix, text)
            )
            return F.concat(F.array_join(segments, ""), parsed["tail"])

        return {
            "text": bind(parse_entities(F.col("text")), apply_replacements),
            "n_entities": F.size(match.replacements).cast("long"),
            "entity_kinds": F.sort_array(F.array_distinct(match.replacements["kind"])),
        }

    pii_docs = materialize(docs.filter(has_entities("text")), "documents-with-entities")
    default_columns = {
        "n_entities": F.lit(0).cast("long"),
        "entity_kinds": F.array().cast("array<string>"),
    }
    clean_docs = docs.filter(~has_entities("text")).withColumns(default_columns)
    return clean_docs.union(
        join_annotations(
            pii_docs,
            _build_replacements(pii_docs, key),
            build_pseudonymized_columns,
            "inner",
        )
    )

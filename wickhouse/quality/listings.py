"""Coverage checks that compare the series in bronze with the market listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickhouse.functions.arithmetic import first_match
from wickhouse.functions.epochs import epoch_to_utc
from wickhouse.schemas import SERIES_KEY


def _normalize_label(column: str) -> Column:
    """Uppercase a label and strip whitespace and separators, as formats vary between collectors."""
    return F.upper(F.regexp_replace(column, r"[\s_/-]", "")).alias(f"plain_{column}")


def compare_with_markets(bronze: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per listed or stored series, with its coverage ``status``.

    A listed series is ``collected`` or ``missing``. A stored series that is not listed is
    ``misspelled`` if it matches a listing after normalizing case, whitespace and separators, and
    ``unlisted`` otherwise. A misspelling splits the history of the listed series, which is
    identified by ``listed_symbol`` and ``listed_exchange``.
    """
    normalized_key = [_normalize_label(name) for name in SERIES_KEY]
    listed = markets.select(*SERIES_KEY).distinct()
    listing_lookup = listed.groupBy(*normalized_key).agg(
        F.min(F.struct(SERIES_KEY)).alias("listing")
    )
    stored = bronze.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("candles"), F.max(epoch_to_utc()).alias("last_time")
    )
    is_listed = F.isnotnull("is_listed")
    matched_listing = F.when(~is_listed, F.col("listing"))
    status = first_match(
        [
            (F.isnull("candles"), "missing"),
            (is_listed, "collected"),
            (F.isnotnull("listing"), "misspelled"),
        ]
    )
    return (
        stored.join(listed.withColumn("is_listed", F.lit(True)), SERIES_KEY, "full")
        .select("*", *normalized_key)
        .join(listing_lookup, ["plain_symbol", "plain_exchange"], "left")
        .select(
            *SERIES_KEY,
            status.otherwise("unlisted").alias("status"),
            F.zeroifnull("candles").alias("candles"),
            "last_time",
            *[matched_listing[name].alias(f"listed_{name}") for name in SERIES_KEY],
        )
    )

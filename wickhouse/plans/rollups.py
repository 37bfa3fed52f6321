"""Refresh stored bars with a full rebuild or an incremental update."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickhouse.concurrency import run_concurrently
from wickhouse.functions.epochs import utc_date
from wickhouse.functions.validation import is_minute_interval
from wickhouse.operators.bars import (
    resample_bars,
    ohlcv,
    partial_bars,
    recompute_returns,
    roll_up,
    with_returns,
)
from wickhouse.operators.candles import filter_dated_minutes
from wickhouse.operators.dimension import enrich_candles
from wickhouse.plans.silver import unloaded_candles
from wickhouse.schemas import BAR_KEY, GOLD_BAR_SCHEMA
from wickhouse.storage.scratch import materialize
from wickhouse.storage.table import Table


def build_silver_bars(
    fact: DataFrame, dim_time: DataFrame, timeframe: str, zone: str | None = None
) -> DataFrame:
    """Build bars from the fact table's minute candles that have a dimension row."""
    return roll_up(
        enrich_candles(fact.filter(is_minute_interval()), dim_time), timeframe, zone
    )


def _refresh_coarser_timeframes(
    tables: Mapping[str, Table], refresh: Callable[[str], None]
) -> None:
    """Concurrently refresh the timeframes that are resampled from the hourly bars."""
    run_concurrently(
        tables["1h"].spark, *[partial(refresh, tf) for tf in tables if tf != "1h"]
    )


def rebuild_bars(
    fact: DataFrame, dim_time: DataFrame, tables: Mapping[str, Table]
) -> None:
    """Replace the bars of every timeframe. Only the hourly ones are built from candles.

    A timeframe whose rebuild fails keeps its old bars.
    """
    hourly_table = tables["1h"]
    zone = tables["1h"].spec.zone

    def rebuild_timeframe(timeframe: str) -> None:
        tables[timeframe].replace_all(
            resample_bars(hourly_table.read(), timeframe, zone)
        )

    hourly_table.recover()
    hourly_table.replace_all(build_silver_bars(fact, dim_time, "1h", zone))
    _refresh_coarser_timeframes(tables, rebuild_timeframe)


def _around(days: Iterable[date], offsets: Sequence[int]) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(day) for day in ordinals if 0 < day <= date.max.toordinal()
    }


def update_bars(
    fact: Table, days: Iterable[date], dim_time: DataFrame, tables: Mapping[str, Table]
) -> None:
    """Incrementally update every bar table from the given UTC days of the fact table.

    Only the hourly bars of those days are rebuilt from candles, and only the affected monthly
    partitions are rewritten.
    """
    hourly_table = tables["1h"]
    zone = tables["1h"].spec.zone
    days = set(days)
    hourly_bars = build_silver_bars(fact.within(days).read(), dim_time, "1h", zone)
    if zone is not None:
        # An hour in local time may begin or end on an adjacent UTC day.
        complete_bars = build_silver_bars(
            fact.within(_around(days, (-1, 0, 1))).read(), dim_time, "1h", zone
        )
        hourly_bars = complete_bars.join(hourly_bars, BAR_KEY, "left_semi")
    hourly_bars = materialize(hourly_bars, "hourly-bars")

    def update_timeframe(timeframe: str) -> None:
        month = tables[timeframe].spec.partitioning.value()
        affected_partitions = (
            resample_bars(hourly_bars, timeframe, zone).select(month).distinct()
        )
        months = [first_day for (first_day,) in affected_partitions.collect()]
        # A month's last week can extend into the next month.
        source_months = _around(months, (0, 31) if timeframe == "1w" else (0,))
        source_bars = hourly_table.within(
            day.replace(day=1) for day in source_months
        ).read()
        tables[timeframe].overwrite(
            resample_bars(source_bars, timeframe, zone).filter(month.isin(months))
        )

    hourly_table.recover()
    hourly_table.upsert(hourly_bars)
    _refresh_coarser_timeframes(tables, update_timeframe)


def union_timeframes(bars: Mapping[str, DataFrame]) -> DataFrame:
    """Union the bars of several timeframes, adding a leading ``timeframe`` column."""
    labelled = [
        df.select(F.lit(name).alias("timeframe"), "*") for name, df in bars.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def build_daily_gold(candles: DataFrame, gold: Table) -> None:
    """Store the daily bars and returns of all valid minute candles."""
    gold.recover()
    gold.overwrite(with_returns(roll_up(filter_dated_minutes(candles), "1d")))


def update_daily_gold(bronze: DataFrame, fact: Table, gold: Table) -> DataFrame:
    """Update ``gold`` for the bronze candles not yet in ``fact``, and return the upserted bars.

    Run this before the fact load, after which those candles no longer count as new. Affected days
    are recomputed from their candles rather than added to the stored bar, so reruns are idempotent.
    ``action`` is ``insert`` for a new day, ``update`` for a day that already has candles, and
    ``return_only`` for an unchanged bar that follows a changed one.
    """
    gold.recover()
    recent, late = unloaded_candles(filter_dated_minutes(bronze), fact)
    new_bars = materialize(
        partial_bars(recent.unionByName(late), "1d"), "new-daily-bars"
    )
    days = new_bars.select(utc_date(F.unix_millis("tf_time"))).distinct().collect()
    existing_candles = filter_dated_minutes(fact.within(day for (day,) in days).read())
    existing_bars = partial_bars(existing_candles, "1d").join(
        new_bars, BAR_KEY, "left_semi"
    )
    action = F.when(F.count("*") > 1, "update").otherwise("insert").alias("action")
    changed = (
        new_bars.unionByName(existing_bars)
        .groupBy(*BAR_KEY)
        .agg(*ohlcv("opens_at", "closes_at"), action)
    )
    affected = recompute_returns(
        materialize(changed, "changed-daily-bars"), gold.read()
    )
    affected = affected.fillna({"action": "return_only"}).select(
        *GOLD_BAR_SCHEMA.names, "action"
    )
    affected = materialize(affected, "affected-daily-bars")
    gold.upsert(affected)
    return affected

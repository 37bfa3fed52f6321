"""Storage paths and catalog names for the warehouse layers."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from wickhouse.functions.epochs import TIMEFRAMES
from wickhouse.storage import specs
from wickhouse.storage.files import join_path, touch, visible_names
from wickhouse.storage.table import Table, TableSpec

LAYERS = ("bronze", "silver", "gold")

# Holds one empty marker file per time zone change, named by sequence number and zone.
_ZONE_FOLDER = "_zones"


def _read_stored_zone(spark: SparkSession, root: str) -> str | None:
    latest_marker = max(visible_names(spark, join_path(root, _ZONE_FOLDER)), default="")
    return unquote(latest_marker.partition("-")[2]) or None


def _bar_folder(timeframe: str, zone: str | None) -> str:
    """Return a zone-specific directory name, so a bar table never mixes time zones."""
    suffix = zone and re.sub(
        r"\W", "_", zone.replace("+", "plus").replace("-", "minus")
    )
    return f"mv_ohlc_{timeframe}_{suffix}" if suffix else f"mv_ohlc_{timeframe}"


@dataclass(frozen=True)
class Warehouse:
    """The tables of one warehouse. Use ``dataclasses.replace`` to override a table's location."""

    spark: SparkSession
    root: str
    prefix: str
    bronze: Table
    payload_rejects: Table
    export_rejects: Table
    failed_batches: Table
    fact: Table
    fact_rejects: Table
    dim_time: Table
    epoch_rejects: Table
    bars: dict[str, Table]
    daily_gold: Table

    @classmethod
    def at(cls, spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
        """Open the standard layout under ``root``, using the last recorded time zone for bars.

        A namespace ``prefix`` lets several warehouses share one catalog.
        """
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a namespace prefix takes letters, digits and '_', not {prefix!r}"
            )

        def build_table(layer: str, name: str, spec: TableSpec) -> Table:
            return Table(
                spark, join_path(root, layer, name), spec, f"{prefix}{layer}.{name}"
            )

        return cls(
            spark,
            root,
            prefix,
            bronze=build_table("bronze", "raw_ohlc", specs.CANDLES),
            payload_rejects=build_table(
                "bronze", "payload_rejects", specs.PAYLOAD_REJECTS
            ),
            export_rejects=build_table(
                "bronze", "export_rejects", specs.EXPORT_REJECTS
            ),
            failed_batches=build_table(
                "bronze", "failed_batches", specs.FAILED_BATCHES
            ),
            fact=build_table("silver", "fact_candles", specs.CANDLES),
            fact_rejects=build_table("silver", "fact_rejects", specs.CANDLE_REJECTS),
            dim_time=build_table("silver", "dim_time", specs.DIM_TIME),
            epoch_rejects=build_table("silver", "epoch_rejects", specs.EPOCH_REJECTS),
            bars={},
            daily_gold=build_table("gold", "ohlc_1d", specs.DAILY_GOLD),
        ).in_zone(_read_stored_zone(spark, root))

    @property
    def zone(self) -> str | None:
        """The time zone used for bar boundaries, or None for UTC."""
        return self.bars["1h"].spec.zone

    def in_zone(self, zone: str | None) -> Warehouse:
        """Return a copy that uses the bar tables for ``zone``, under the same catalog names."""

        def build_bar_table(timeframe: str) -> Table:
            path = self.folder("silver", _bar_folder(timeframe, zone))
            name = f"{self.namespace('silver')}.mv_ohlc_{timeframe}"
            return Table(self.spark, path, specs.bars(zone), name)

        return replace(
            self,
            bars={timeframe: build_bar_table(timeframe) for timeframe in TIMEFRAMES},
        )

    def record_zone(self) -> None:
        """Persist the current time zone so that later calls to :meth:`at` use it."""
        seq_no = len(visible_names(self.spark, self.folder(_ZONE_FOLDER)))
        touch(
            self.spark,
            self.folder(_ZONE_FOLDER, f"{seq_no:06d}-{quote(self.zone or '', '')}"),
        )

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer."""
        return f"{self.prefix}{layer}"

    def folder(self, *names: str) -> str:
        """Return a path under the warehouse root, for checkpoints and side outputs."""
        return join_path(self.root, *names)

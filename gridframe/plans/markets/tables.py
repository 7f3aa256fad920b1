"""Views of the market tables used as report inputs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics import areas, hydro, prices
from gridframe.analytics.system import AREA_TYPE_KEY
from gridframe.defaults import AS_OF
from gridframe.functions.market import SLOT
from gridframe.functions.times import floor_time
from gridframe.operators.joins import Lookup
from gridframe.operators.ranking import estimate_num_partitions
from gridframe.operators.reshape import union_all
from gridframe.sources.tables import Sources, current_rows
from gridframe.sources.warehouse import Warehouse, read_table

STORED_TABLES_SETTING = "spark.gridframe.market.warehouse"

KeyFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Market:
    """A view of the current rows of the market tables in a data directory, as of a given time.

    If `spark.gridframe.market.warehouse` points to a warehouse maintained by `market_tables_refresh`, rows are read
    from it and need no deduplication. Area types and neighbours are still derived from the raw rows in `data_dir`.
    """

    spark: SparkSession
    data_dir: str
    as_of: datetime = AS_OF
    key_filters: tuple[KeyFilter, ...] = ()

    @property
    def sources(self) -> Sources:
        """All source tables in the data directory, unfiltered."""
        return Sources(self.spark, self.data_dir)

    def lines(self, table: str, feed: str) -> DataFrame:
        """Return a table's raw rows for one feed, including all revisions."""
        return self.sources.deliveries(table).where(F.col("feed") == feed)

    @property
    def _warehouse(self) -> str | None:
        return self.spark.conf.get(STORED_TABLES_SETTING, None)

    def _candidates(self, table: str) -> DataFrame:
        """Scan a table without deduplicating, returning a superset of its current rows."""
        if self._warehouse:
            return read_table(
                self.spark,
                Warehouse(self.spark, self._warehouse).path(f"current/{table}"),
            )
        return self.sources.deliveries(table)

    def _current(self, table: str) -> DataFrame:
        df = self._candidates(table)
        for key_filter in self.key_filters:
            df = key_filter(df)
        return df if self._warehouse else current_rows(df, table)

    def tasks(self, *tables: str) -> int:
        """Estimate a partition count from the total row count of the given tables."""
        return estimate_num_partitions(
            self.spark,
            union_all(self._candidates(table).select("ts") for table in tables).count(),
        )

    def area_count(self, *tables: str) -> int:
        """Count distinct areas over the full history of the given tables. Scans one column and resolves no revisions."""
        return (
            union_all(self._candidates(table).select("area") for table in tables)
            .distinct()
            .count()
        )

    def price_rows(self) -> DataFrame:
        """Return prices for all auctions and area types."""
        return self._current("area_prices")

    def slots(self) -> DataFrame:
        """Return the day-ahead price per area and quarter-hour."""
        return prices.slot_prices(self.price_rows())

    def load_rows(self) -> DataFrame:
        """Return actual and forecast load."""
        return self._current("area_load")

    def load(self, feed: str = "actual") -> DataFrame:
        """Return the actual load, or its forecast if `feed` is `day_ahead`."""
        return self.load_rows().where(F.col("feed") == feed)

    def generation(self) -> DataFrame:
        """Return output and consumption per technology."""
        return self._current("area_generation")

    def renewable_forecasts(self) -> DataFrame:
        """Return wind and solar forecasts."""
        return self._current("renewable_forecasts")

    def border_rows(self) -> DataFrame:
        """Return physical flows and transfer capacities."""
        return self._current("border_series")

    def flows(self) -> DataFrame:
        """Return physical flows."""
        return self.border_rows().where(F.col("feed") == "flow")

    def regions(self) -> DataFrame:
        """Return the map data for countries and their regions."""
        return self.sources.deliveries("map_regions")

    def neighbours(self, lookback: timedelta = areas.AREA_LOOKBACK) -> DataFrame:
        """Return the ordered pairs of areas with recent transfer capacity between them."""
        return areas.neighbours(
            self.lines("border_series", "capacity"), self.as_of - lookback
        )

    def main_types(self) -> DataFrame:
        """Return the main area type of each area."""
        return areas.main_types(self.lines("area_load", "actual"), self.as_of)

    def narrowed(self, key_filter: KeyFilter) -> "Market":
        """Return a view that applies `key_filter` before deduplication, so dropped rows are never shuffled.

        Spark pushes down plain filters automatically, but not joins. `key_filter` must reference only key columns.
        """
        return replace(self, key_filters=(*self.key_filters, key_filter))

    def of_main_type(self) -> "Market":
        """Filter load, generation and forecasts to each area's main type to avoid double counting."""
        area_types = Lookup(self.main_types(), AREA_TYPE_KEY)
        return self.narrowed(lambda df: area_types.join(df, "left_semi"))

    def of_hydro_type(self) -> "Market":
        """Filter generation to the single area type under which each area reports hydro output."""
        area_types = Lookup(
            hydro.select_hydro_area_types(
                self.sources.deliveries("area_generation"), self.as_of
            ),
            AREA_TYPE_KEY,
        )
        return self.narrowed(lambda df: area_types.join(df, "left_semi"))

    def near_negative_prices(self) -> "Market":
        """Filter to slots with a negative price in any area or revision. The lookup grows only with the time range."""
        slot = floor_time("ts", SLOT).alias("slot")
        negative_prices = prices.day_ahead(self._candidates("area_prices")).where(
            prices.is_negative()
        )
        negative_slots = Lookup(negative_prices.select(slot).distinct(), ["slot"])
        return self.narrowed(
            lambda df: negative_slots.join(df.select("*", slot), "left_semi").drop(
                "slot"
            )
        )

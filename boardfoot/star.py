"""Silver and gold table definitions for the sales star schema, and the interface reports use to read them.

Reports read tables through a ``StarSchema``. ``DerivedStarSchema`` computes them from the raw feeds as part of
the report's query plan; ``StoredStarSchema`` reads the tables materialized by a refresh. Both return the same
rows, because a refresh writes exactly what the definitions in this module produce.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from boardfoot.functions.dates import date_from_key, is_date_key
from boardfoot.functions.periods import ALL_TIME, Period
from boardfoot.operators.expectations import Expectation
from boardfoot.operators.integrity import deduplicate_by_key
from boardfoot.operators.joins import star_join
from boardfoot.operators.layout import prune_folders_by_period
from boardfoot.session import map_concurrently
from boardfoot.sources.feeds import DIMENSION_KEYS, DIMENSIONS, MILL_FACTS, read_feed
from boardfoot.sources.lakehouse import Lakehouse

VALID_SALES = Expectation(
    "valid_values",
    {
        "qty_positive": "qty > 0",
        "net_price_not_negative": "net_price >= 0",
        "cogs_not_negative": "cogs >= 0",
    },
)


class DimensionAttribute(NamedTuple):
    """A dimension lookup: the fact table's join key, the dimension name, and the SQL expression to select."""

    key: str
    dimension: str
    expression: str


ATTRIBUTES = {
    "order_date": DimensionAttribute("order_date_key", "dim_calendar", "date"),
    "date": DimensionAttribute("date_key", "dim_calendar", "date"),
    "region_name": DimensionAttribute("region_id", "dim_region", "region_name"),
    "channel_name": DimensionAttribute("channel_id", "dim_channel", "channel_name"),
    "mill_name": DimensionAttribute("mill_id", "dim_mill", "mill_name"),
    "product_family": DimensionAttribute("product_id", "dim_product", "family"),
    "grade": DimensionAttribute("product_id", "dim_product", "grade"),
    "base_cost": DimensionAttribute("product_id", "dim_product", "base_cost"),
    "product_known": DimensionAttribute("product_id", "dim_product", "true"),
}

# Source prices and costs are per unit; gold stores line totals. The margin is null when net sales are zero.
AMOUNTS = {
    "net_sales": "net_price * qty",
    "cogs_total": "cogs * qty",
    "gross_margin_pct": "try_divide(net_price * qty - cogs * qty, net_price * qty)",
    "std_cost": "base_cost * qty",
}

REPORTED_SALES_COLUMNS = (
    "order_line_id",
    "order_date",
    "region_name",
    "channel_name",
    "mill_name",
    "product_family",
    "grade",
    "qty",
    "net_sales",
    "cogs_total",
    "gross_margin_pct",
    "on_time_flag",
)
DRILL_DOWN_COLUMNS = (
    "product_id",
    "customer_id",
    "region_id",
    "mill_id",
    "ship_date_key",
    "std_cost",
)

GOLD_COLUMNS = {
    "fact_sales": (*REPORTED_SALES_COLUMNS, *DRILL_DOWN_COLUMNS),
    "fact_inventory": ("date_key", "mill_name", "product_id", "qty_on_hand"),
    "fact_production": (
        "date_key",
        "mill_name",
        "product_id",
        "shift",
        "qty_produced",
        "qty_input",
    ),
    "fact_logistics": (
        "date_key",
        "mill_name",
        "product_id",
        "carrier",
        "lead_time_days",
        "ship_cost_usd",
    ),
}

# SQL date expression for each gold table. Tables are partitioned by the month of this date.
GOLD_DATES = {
    "fact_sales": "order_date",
    **dict.fromkeys(MILL_FACTS, date_from_key("date_key")),
}

# Dimensions that are joined to facts and therefore need unique keys. The customer dimension keeps its history.
LOOKUP_DIMENSIONS = tuple(
    dict.fromkeys(attribute.dimension for attribute in ATTRIBUTES.values())
)


class Condition(NamedTuple):
    """A row predicate, the columns it may reference, and SQL for any ``aliases`` that the input may lack."""

    test: Column
    reads: set[str]
    aliases: Mapping[str, str] = {}

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return the rows that satisfy the predicate."""
        existing = {column.lower() for column in df.columns} if self.aliases else set()
        missing = {
            name: f"{sql} AS `{name}`"
            for name, sql in self.aliases.items()
            if name not in existing
        }
        return (
            df.selectExpr("*", *missing.values()).where(self.test).drop(*missing)
            if missing
            else df.where(self.test)
        )


def deduplicate_dimension(name: str, raw_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the latest dimension row for each key, and the number of keys that had duplicates."""
    return deduplicate_by_key(raw_df, DIMENSION_KEYS[name], "landed_at", name)


def to_silver(name: str, df: DataFrame) -> DataFrame:
    """Transform a raw dimension or raw order lines to silver, in batch or streaming mode.

    Only products without a sku and lines that fail ``VALID_SALES`` are dropped. Duplicates and unmatched ids
    are kept: an order line must not be lost because of a late-arriving dimension row.
    """
    if name == "fact_sales":
        df = VALID_SALES.passing(df)
    elif name == "dim_product":
        df = df.where("sku IS NOT NULL")
    return df.drop("landed_at")


class StarSchema(ABC):
    """Interface for reading the raw, silver and gold tables."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def raw(self, name: str) -> DataFrame:
        """Return a raw feed, unmodified."""

    @abstractmethod
    def silver(self, name: str) -> DataFrame:
        """Return a curated dimension or the valid order lines."""

    @abstractmethod
    def sales(
        self, *columns: str, period: Period = ALL_TIME, hints: Sequence[Condition] = ()
    ) -> DataFrame:
        """Select columns from the gold order lines in a period. Rows failing any of the ``hints`` may be omitted."""

    @abstractmethod
    def mill_fact(
        self, name: str, *columns: str, period: Period = ALL_TIME
    ) -> DataFrame:
        """Return gold inventory, production or logistics facts for a period, with all columns by default."""

    def guarded(self, *dimensions: str) -> StarSchema:
        """Return the star schema with the given ``LOOKUP_DIMENSIONS`` (default: all) deduplicated as in stored silver."""
        return self

    def table(
        self,
        name: str,
        columns: Collection[str],
        period: Period = ALL_TIME,
        hints: Sequence[Condition] = (),
    ) -> DataFrame:
        """Resolve a ``layer.table`` name, catalog name or SQL query to a DataFrame.

        The other arguments enable best-effort column pruning and predicate pushdown. The caller must not depend on
        other columns, gold rows outside the period, or rows that fail any of the ``hints``.
        """
        layer, _, table = name.partition(".")
        if layer == "gold" and table in GOLD_COLUMNS:
            required_columns = [
                column for column in GOLD_COLUMNS[table] if column in columns
            ]
            if table in MILL_FACTS:
                return self.mill_fact(table, *required_columns, period=period)
            return self.sales(*required_columns, period=period, hints=hints)
        if layer == "silver" or (layer == "gold" and table in DIMENSIONS):
            return self.silver(table)
        if layer == "bronze":
            return self.raw(table)
        return self.spark.sql(name) if len(name.split()) > 1 else self.spark.table(name)

    def with_attributes(
        self,
        facts: DataFrame,
        *names: str,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add ``ATTRIBUTES`` to facts via a ``star_join`` on only the required dimensions. Unmatched keys yield nulls.

        ``arrange`` shuffles the facts before the joins widen them. It may use ``order_date`` if that is requested.
        """
        if arrange and "order_date" in names:
            facts, names = self.with_attributes(facts, "order_date"), [
                name for name in names if name != "order_date"
            ]
        lookups = defaultdict(list)
        for name in dict.fromkeys(names):
            join_key, dimension, expression = ATTRIBUTES[name]
            lookups[join_key, dimension].append(f"{expression} AS {name}")
        dimensions = {
            join_key: self.silver(dimension).selectExpr(
                f"{DIMENSION_KEYS[dimension]} AS {join_key}", *columns
            )
            for (join_key, dimension), columns in lookups.items()
        }
        return star_join(facts, dimensions, narrow, arrange)

    def to_gold(
        self,
        facts: DataFrame,
        columns: Sequence[str],
        period: Period = ALL_TIME,
        hints: Sequence[Condition] = (),
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Compute gold columns from silver order lines or a raw mill feed. Other columns pass through.

        The period filter uses the order date key so it is pushed down to the scan; keys missing from the calendar
        are then dropped. See ``with_attributes`` for ``arrange``; amounts are computed after it runs.
        """
        attributes = [name for name in columns if name in ATTRIBUTES]
        if "std_cost" in columns:
            attributes.append("base_cost")

        def apply_filter_hints(df: DataFrame) -> DataFrame:
            amounts = {name: sql for name, sql in AMOUNTS.items() if name != "std_cost"}
            unavailable_columns = set(columns) - {*df.columns, *amounts}
            df = df.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in amounts.items())
            )
            for hint in hints:
                if hint.reads.isdisjoint(unavailable_columns):
                    df = hint.applied_to(df)
            return df.drop(*amounts)

        join_dimensions = partial(
            self.with_attributes,
            narrow=apply_filter_hints if hints else None,
            arrange=arrange,
        )
        if period == ALL_TIME:
            joined_df = join_dimensions(facts, *attributes)
        else:
            filtered_df = facts.where(period.contains_key("order_date_key"))
            joined_df = join_dimensions(filtered_df, "order_date", *attributes).where(
                "order_date IS NOT NULL"
            )
        return joined_df.selectExpr(
            *(
                f"{AMOUNTS[name]} AS {name}" if name in AMOUNTS else name
                for name in columns
            )
        )

    def with_feed(self, feed: str, df: DataFrame) -> DerivedStarSchema:
        """Return a star schema with one feed replaced, for example by its stream or a sample."""
        return DerivedStarSchema(
            self.spark, lambda name: df if name == feed else self.raw(name)
        )


class DerivedStarSchema(StarSchema):
    """Star schema computed on the fly from the feeds that ``feed_reader`` loads by name."""

    def __init__(
        self, spark: SparkSession, feed_reader: Callable[[str], DataFrame]
    ) -> None:
        super().__init__(spark)
        self._read = cache(feed_reader)

    @classmethod
    def of_feeds(cls, spark: SparkSession, source: str) -> DerivedStarSchema:
        """Create a star schema from a directory of raw feeds."""
        return cls(spark, partial(read_feed, spark, source))

    def raw(self, name: str) -> DataFrame:
        return self._read(name)

    def silver(self, name: str) -> DataFrame:
        return to_silver(name, self.raw(name))

    def sales(
        self, *columns: str, period: Period = ALL_TIME, hints: Sequence[Condition] = ()
    ) -> DataFrame:
        return self.to_gold(self.silver("fact_sales"), columns, period, hints)

    def mill_fact(
        self, name: str, *columns: str, period: Period = ALL_TIME
    ) -> DataFrame:
        return self.to_gold(
            _filter_by_date_key(self.raw(name), period), columns or GOLD_COLUMNS[name]
        )

    def guarded(self, *dimensions: str) -> StarSchema:
        names = dimensions or LOOKUP_DIMENSIONS
        deduped_dfs = map_concurrently(
            self.spark,
            lambda name: deduplicate_dimension(name, self.raw(name))[0],
            names,
        )
        dfs_by_name = dict(zip(names, deduped_dfs, strict=True))
        return DerivedStarSchema(
            self.spark,
            lambda name: dfs_by_name[name] if name in dfs_by_name else self.raw(name),
        )


class StoredStarSchema(StarSchema):
    """Star schema as of the last lakehouse refresh. Gold is denormalized, so most reports need a single scan."""

    def __init__(self, lakehouse: Lakehouse) -> None:
        super().__init__(lakehouse.spark)
        self.lakehouse = lakehouse
        self._read = cache(lakehouse.read)
        self._version = cache(lambda name: lakehouse.table(name).published())

    def raw(self, name: str) -> DataFrame:
        return self._read(f"bronze.{name}")

    def silver(self, name: str) -> DataFrame:
        return self._read(f"silver.{name}")

    def sales(
        self, *columns: str, period: Period = ALL_TIME, hints: Sequence[Condition] = ()
    ) -> DataFrame:
        return (
            self._gold("fact_sales", period)
            .where(period.contains("order_date"))
            .select(*columns)
        )

    def mill_fact(
        self, name: str, *columns: str, period: Period = ALL_TIME
    ) -> DataFrame:
        return _filter_by_date_key(self._gold(name, period), period).select(
            *(columns or GOLD_COLUMNS[name])
        )

    def _gold(self, name: str, period: Period) -> DataFrame:
        """Read the monthly gold partitions that overlap a period, pinned to the table version first read."""
        version = self._version(f"gold.{name}")
        return self.lakehouse.table(f"gold.{name}").read_folders(
            prune_folders_by_period(version.folders, period), version.schema
        )


def _filter_by_date_key(df: DataFrame, period: Period) -> DataFrame:
    return (
        df
        if period == ALL_TIME
        else df.where(period.contains_key("date_key")).where(is_date_key("date_key"))
    )


Source = StarSchema | Lakehouse | str


def open_star(spark: SparkSession, source: Source) -> StarSchema:
    """Return the star schema for a refreshed lakehouse or a directory of raw feeds."""
    if isinstance(source, StarSchema):
        return source
    if isinstance(source, Lakehouse):
        return StoredStarSchema(source)
    return DerivedStarSchema.of_feeds(spark, source)

"""A common interface to bronze, silver and the star schema, whether stored or derived on demand."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.deliveries import merge_raw_deliveries
from cupel.plans.silver import build_silver_table
from cupel.plans.star import GOLD_TABLES, DerivedStar, PublishedStar, Star
from cupel.schemas import FEEDS, SILVER_SCHEMAS
from cupel.settings import SNAPSHOT_SETTINGS, LoadSettings
from cupel.sources.snapshot import read_table
from cupel.warehouse import Warehouse
from cupel.warehouse.manifest import warehouse_exists
from cupel.warehouse.raw import read_accepted_updates, loaded_rows


class Layer(Mapping[str, DataFrame]):
    """A lazy mapping of table names to DataFrames. Each query plan is built on first access."""

    def __init__(
        self, names: Sequence[str], build_plan: Callable[[str], DataFrame]
    ) -> None:
        self._names = names
        self._plan = cache(build_plan)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._plan(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


@dataclass(frozen=True)
class Layers:
    """The three layers that checks, reports and models read."""

    bronze: Mapping[str, DataFrame]
    silver: Mapping[str, DataFrame]
    star: Star


def derive_layers(bronze: Mapping[str, DataFrame], settings: LoadSettings) -> Layers:
    """Derive silver and the star schema as lazy query plans over the bronze tables."""
    silver = Layer(FEEDS, lambda feed: build_silver_table(feed, bronze[feed], settings))
    return Layers(bronze, silver, DerivedStar(silver))


def read_stored_layers(warehouse: Warehouse) -> Layers:
    """Read a warehouse's stored layers with their declared columns. Bronze includes the merged updates."""

    def read_bronze(feed: str) -> DataFrame:
        df = loaded_rows(warehouse, feed)
        updates_df = read_accepted_updates(warehouse, feed)
        return (
            df
            if updates_df is None
            else merge_raw_deliveries(feed, df, updates_df).select(df.columns)
        )

    silver = Layer(
        FEEDS,
        lambda feed: warehouse.read(f"silver.{feed}").select(
            SILVER_SCHEMAS[feed].names
        ),
    )
    if all(warehouse.is_view(f"gold.{table}") for table in GOLD_TABLES):
        # Returns the same rows as the views, but can prune work that a query does not need and split skewed keys.
        star: Star = DerivedStar(silver)
    else:
        star = PublishedStar(
            Layer(GOLD_TABLES, lambda table: warehouse.read(f"gold.{table}"))
        )
    return Layers(Layer(FEEDS, read_bronze), silver, star)


def open_layers(
    spark: SparkSession, folder: str, settings: LoadSettings = SNAPSHOT_SETTINGS
) -> Layers:
    """Read the layers from a warehouse folder, or derive them with ``settings`` from a snapshot folder."""
    if warehouse_exists(spark, folder):
        return read_stored_layers(Warehouse(spark, folder))
    return derive_layers(Layer(FEEDS, partial(read_table, spark, folder)), settings)

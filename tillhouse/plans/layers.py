"""Daily full refresh from bronze through silver and gold to the vector index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.models.embedders import Embedder
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.sales import total_sales
from tillhouse.operators.sentences import build_category_sentences
from tillhouse.operators.skew import repartition_for_write
from tillhouse.plans.indexes import replace_index
from tillhouse.retry import Retry
from tillhouse.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from tillhouse.search.index import VectorIndex
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.tables import (
    PARQUET,
    overwrite_table,
    read_table,
    overwrite_and_read,
)

RETRY_ONCE = Retry(attempts=2, wait=5.0)


@dataclass(frozen=True)
class Layers:
    """Storage paths for the four layers, and the Spark format of the three tables."""

    bronze: str
    silver: str
    gold: str
    index: str
    table_format: str = PARQUET

    def __post_init__(self) -> None:
        raw_paths = self.bronze, self.silver, self.gold, self.index
        paths = sorted(f"{path.rstrip('/')}/" for path in raw_paths)
        if any(child.startswith(parent) for parent, child in zip(paths, paths[1:])):
            raise ValueError(
                "no layer may lie in another, or replacing one would destroy it"
            )

    @classmethod
    def under(cls, root: str, **given: str) -> "Layers":
        """Build the layer paths as subdirectories of `root`, with overrides from `given`."""
        paths = {
            layer: f"{root}/{layer}" for layer in ("bronze", "silver", "gold", "index")
        }
        return cls(**paths | given)


def rebuild_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    table_format: str = PARQUET,
    check: Column | None = None,
) -> None:
    """Clean all of bronze and overwrite silver with the result, partitioned by date."""
    bronze_df = read_bronze(spark, bronze_path, table_format=table_format)
    silver_df = repartition_for_write(to_silver(bronze_df), ["date"])
    overwrite_table(
        silver_df, silver_path, ["date"], table_format, check, arranged=True
    )


def rebuild_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_format: str = PARQUET,
    check: Column | None = None,
) -> DataFrame:
    """Overwrite gold with all-time sales per category, aggregated from the silver table."""
    silver_df = read_table(spark, silver_path, SILVER_SCHEMA, table_format)
    return overwrite_and_read(total_sales(silver_df), gold_path, table_format, check)


def rebuild_index(
    spark: SparkSession,
    gold_path: str,
    index_path: str,
    table_format: str = PARQUET,
    embedder: Embedder | None = None,
) -> VectorIndex:
    """Overwrite the index with one embedded sentence per row of the gold table."""
    gold_df = read_table(spark, gold_path, GOLD_SCHEMA, table_format)
    return replace_index(
        build_category_sentences(gold_df), index_path, embedder, key="category"
    )


def rebuild_tables(
    spark: SparkSession,
    layers: Layers,
    silver_check: Column | None = None,
    gold_check: Column | None = None,
) -> DataFrame:
    """Rebuild silver, then gold, and return the gold table.

    If a write fails or a row fails its layer's check, the error is raised, and that layer and all
    downstream layers are left unchanged.
    """
    rebuild_silver(
        spark, layers.bronze, layers.silver, layers.table_format, silver_check
    )
    return rebuild_gold(
        spark, layers.silver, layers.gold, layers.table_format, gold_check
    )


def refresh(
    spark: SparkSession,
    layers: Layers,
    embedder: Embedder | None = None,
    retry: Retry = RETRY_ONCE,
) -> VectorIndex:
    """Rebuild silver, gold and the index in order, and return the index.

    The job fails if a stage exhausts its retries. Every stage fully rebuilds its layer, so the
    job is safe to rerun.
    """
    table_format = layers.table_format
    retry.call(rebuild_silver, spark, layers.bronze, layers.silver, table_format)
    retry.call(rebuild_gold, spark, layers.silver, layers.gold, table_format)
    return retry.call(
        rebuild_index, spark, layers.gold, layers.index, table_format, embedder
    )

"""A Parquet table that supports upserts and deletes by key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.versions import VersionLog

DELETED_COL = "_deleted"
_VERSION_COL = "_version"


class LoadId(NamedTuple):
    """A load's idempotency key: its source and, for recurring loads, an increasing number."""

    source: str
    number: int = 0


class KeyedTable:
    """A merge-on-read table with one row per key. Key comparisons are null-safe.

    An upsert writes only the changed rows, and readers take the latest row for each key. Once there
    are `max_folders` data directories, the next upsert compacts them into one, skipping the oldest
    as long as each is larger than all later ones combined. The load ID is committed together with
    its rows, so a retry can check whether it has been applied. Rows are sorted by `cluster_by` to
    enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_folders: int = 16,
        cluster_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._max_folders = max_folders
        self._cluster_by = cluster_by
        self._versions = VersionLog(spark, path)
        self.keys = list(keys)

    @property
    def exists(self) -> bool:
        """True once the table has been written, even if it is empty."""
        return self._versions.current is not None

    def has_applied(self, load_id: LoadId) -> bool:
        """Return True if this load, or a later one from the same source, has been applied."""
        return self._loads().get(load_id.source, -1) >= load_id.number

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self._path}")
        base_folder, *delta_folders = self._folders()
        df = self._scan([base_folder])
        if delta_folders:
            # The base directory holds most rows and isn't shuffled while the changes are small.
            changes_df = self._scan(delta_folders)
            df = _null_safe_join(df, changes_df, self.keys, "left_anti").unionByName(
                self._newest(changes_df)
            )
        return _drop_tombstones(df)

    def matching(
        self,
        changes_df: DataFrame,
        join_keys: Sequence[str],
        scan_filter: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, if any, that match `changes_df` on the key columns `join_keys`.

        Only rows that satisfy `scan_filter` are scanned. If one version of a row satisfies it, all
        later versions must too, or a stale version may be returned.
        """
        if not self.exists:
            return changes_df.limit(0)
        stored_df = self._scan(self._folders()).filter(
            lit(True) if scan_filter is None else scan_filter
        )
        return _drop_tombstones(
            self._newest(_null_safe_join(stored_df, changes_df, join_keys, "left_semi"))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` and reset the history of applied loads."""
        self._publish(self._stamped(df), kept_folders=[], loads={})

    def upsert(self, changes_df: DataFrame, load_id: LoadId | None = None) -> None:
        """Upsert rows, which must be unique by key. A true `DELETED_COL` deletes the key."""
        changes_df, kept_folders = self._stamped(changes_df), self._folders()
        if len(kept_folders) >= self._max_folders:
            sizes = [
                files.size(self._spark, self._versions.locate(folder))
                for folder in kept_folders
            ]
            compactable_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            n_kept = next(compactable_indices, len(sizes) - 1)
            changes_df = self._newest(
                self._scan(kept_folders[n_kept:]).unionByName(changes_df)
            )
            changes_df = changes_df if n_kept else changes_df.filter(~col(DELETED_COL))
            kept_folders = kept_folders[:n_kept]
        applied_load = {load_id.source: load_id.number} if load_id else {}
        self._publish(changes_df, kept_folders, self._loads() | applied_load)

    def _folders(self) -> list[str]:
        return self._versions.current["folders"] if self.exists else []

    def _loads(self) -> dict[str, int]:
        return self._versions.current["loads"] if self.exists else {}

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._versions.current["schema"])
        return self._spark.read.schema(schema).parquet(
            *map(self._versions.locate, folders)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COL))
        )
        return df.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")

    def _stamped(self, df: DataFrame) -> DataFrame:
        is_deleted = (
            col(DELETED_COL).eqNullSafe(True)
            if DELETED_COL in df.columns
            else lit(False)
        )
        return df.withColumns(
            {DELETED_COL: is_deleted, _VERSION_COL: lit(self._versions.count)}
        )

    def _publish(
        self, df: DataFrame, kept_folders: list[str], loads: dict[str, int]
    ) -> None:
        folder = self._versions.new_folder()
        if self._cluster_by:
            df = df.hint("rebalance", self._cluster_by).sortWithinPartitions(
                self._cluster_by
            )
        df.write.parquet(self._versions.locate(folder))
        self._versions.publish(
            {
                "keys": self.keys,
                "schema": df.schema.jsonValue(),
                "folders": [*kept_folders, folder],
                "loads": loads,
            }
        )


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the keyed table at `path`."""
    manifest = VersionLog(spark, path).current
    return KeyedTable(spark, path, manifest["keys"] if manifest else []).read()


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    return left_df.join(
        right_df, [left_df[key].eqNullSafe(right_df[key]) for key in join_keys], how
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED_COL)).drop(DELETED_COL, _VERSION_COL)

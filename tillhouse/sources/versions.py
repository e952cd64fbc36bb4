"""Publish new versions of a stored dataset atomically.

A Parquet overwrite isn't atomic and can't read the data it replaces. Datasets that need either are
written to a new directory, and then a small numbered manifest lists the current directories. A job
that fails before that leaves the previous version in place. Only one writer at a time is supported.
"""

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from tillhouse.sources import files


class VersionLog:
    """The log of versions published under `path`. `current` is the latest manifest, or None."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.count = self._count_records()
        self.current = self.read(self.count - 1) if self.count else None

    def read(self, version: int) -> dict:
        """Read the manifest of the given version."""
        return files.read_json(self._spark, self._record(version))

    def new_folder(self) -> str:
        """Generate a data directory name that is unique to this write attempt."""
        return f"{self._prefix()}-{uuid.uuid4().hex[:8]}"

    def locate(self, folder: str) -> str:
        """Return the full path of a data directory."""
        return f"{self._path}/{folder}"

    def publish(self, manifest: dict) -> None:
        """Commit `manifest` as the next version; raise if another writer committed it first."""
        files.create_json(self._spark, self._record(self.count), manifest)
        self.count += 1
        self.current = manifest

    def retired_folders(self, keep: int = 2) -> list[str]:
        """List the directories unreferenced by the last `keep` versions, including failed writes.

        Nothing is deleted here. A retention job can do that once no reader needs them.
        """
        retained_versions = range(self.count)[-max(keep, 1) :]
        referenced = {
            folder
            for manifest in map(self.read, retained_versions)
            for folder in manifest["folders"]
        }
        return [
            self.locate(folder)
            for folder in files.list_matching_names(
                self._spark, self.locate("v[0-9]*-*")
            )
            if folder not in referenced and folder < self._prefix()
        ]

    def _prefix(self) -> str:
        return f"v{self.count:08d}"

    def _record(self, version: int) -> str:
        return f"{self._path}/_versions/{version:08d}.json"

    def _count_records(self) -> int:
        """Count manifests by exponential search. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._record(version))

        low, high = -1, 0
        while not is_missing(high):
            low, high = high, 2 * high + 1
        return bisect_left(range(high), True, lo=low + 1, key=is_missing)

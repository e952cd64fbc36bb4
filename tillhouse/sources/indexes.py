"""Save and load vector indexes."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.search.index import VectorIndex
from tillhouse.sources.tables import overwrite_table, read_table
from tillhouse.sources.versions import VersionLog


def save_index(index: VectorIndex, path: str) -> VectorIndex:
    """Save the index as the current version and return it reloaded from storage.

    Readers see the previous version until the new one is complete, including when the save fails,
    so the new index may be derived from the old one. Entries are partitioned by cell if they have
    one.
    """
    spark = index.entries.sparkSession
    version_log = VersionLog(spark, path)
    folder = version_log.new_folder()
    table_metadata = {}
    for name, df in {"entries": index.entries, **index.parts}.items():
        table_path = f"{version_log.locate(folder)}/{name}"
        overwrite_table(
            df, table_path, ["cell"] if name == "entries" and index.has_cells else []
        )
        n_files = len(read_table(spark, table_path, df.schema).inputFiles())
        table_metadata[name] = {"schema": df.schema.jsonValue(), "n_files": n_files}
    version_log.publish(
        {
            "model": index.model,
            "dimension": index.dimension,
            "key": index.key,
            "folders": [folder],
            "tables": table_metadata,
        }
    )
    return load_index(spark, path)


def get_index_version(spark: SparkSession, path: str) -> str | None:
    """Return a version ID that changes on every save, or None if there is no index at `path`."""
    manifest = VersionLog(spark, path).current
    return manifest["folders"][0] if manifest else None


def load_index(spark: SparkSession, path: str, model: str | None = None) -> VectorIndex:
    """Load the current index; raise if it is missing, corrupt, or not built with a given `model`."""
    version_log = VersionLog(spark, path)
    manifest = version_log.current
    if manifest is None:
        raise FileNotFoundError(f"no index at {path}")
    if model is not None and model != manifest["model"]:
        raise ValueError(
            f"the index at {path} was embedded by {manifest['model']}, not by {model}"
        )
    version_dir = version_log.locate(manifest["folders"][0])
    tables = {}
    for name, metadata in manifest["tables"].items():
        tables[name] = read_table(
            spark, f"{version_dir}/{name}", StructType.fromJson(metadata["schema"])
        )
        if len(tables[name].inputFiles()) != metadata["n_files"]:
            raise OSError(
                f"the index at {path} is damaged: its {name} are not the files saved"
            )
    entries_df = tables.pop("entries")
    return VectorIndex(
        entries_df, manifest["dimension"], manifest["model"], manifest["key"], tables
    )

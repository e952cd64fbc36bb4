"""Fixity audits of WARC archive replicas using Merkle trees.

Each file has its own tree. The leaves, at level 0, hash the stored bytes of each record. An
internal node hashes, in order, the children that start in its offset range, and the root covers
the whole file. Tree structure depends only on offsets, so the trees of two replicas stay aligned
even where one is unreadable.

An audit compares the roots and descends only into nodes that differ. Trees are ordinary tables:
store one alongside the archive to use as a baseline for later audits of any replica.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.llm.warc import Record, map_files
from tillhouse.sources.scratch import materialize, create_scratch_dir

# Number of bytes a node spans at each level, from level 1 to the root.
LEVEL_SPANS = 1 << 16, 1 << 23, 1 << 62
ROOT_LEVEL = len(LEVEL_SPANS)
_NODES_SCHEMA = """file string, level int, offset long, digest binary, length long, sound boolean,
    record_id string, url string"""
_LOCATION_COLUMNS = ["file", "offset"]


def build_merkle_trees(spark: SparkSession, replicas: dict[str, str]) -> DataFrame:
    """Build a Merkle tree for every WARC file in each replica's directory, partitioned by level.

    Each node is (replica, file, level, offset, digest, length, sound, record_id, url). `sound` is
    true if all its records are readable and match their declared digests. Only leaves have a
    `record_id` and `url`. An empty file has no tree.
    """
    nodes = reduce(
        DataFrame.union,
        (
            map_files(spark, directory, _iter_tree_nodes, _NODES_SCHEMA).withColumn(
                "replica", lit(name)
            )
            for name, directory in replicas.items()
        ),
    )
    path = f"{create_scratch_dir(spark)}/trees"
    nodes.write.partitionBy("level").parquet(path)
    return spark.read.schema(nodes.schema).parquet(path)


def audit_replicas(trees: DataFrame, replicas: list[str]) -> DataFrame:
    """Compare the trees of the given replicas and return the audit findings.

    The columns are (replica, file, finding, offset, length, record_id, url, repair_from), where
    `finding` is one of:

    - intact: the whole file is valid, and identical in all replicas that have it.
    - missing_file: the file is absent from this replica but present in another.
    - corrupt: the bytes are unreadable, or the record doesn't match its declared digest.
    - altered: a valid record differs from the record with the same id in the other replicas.
    - moved: the record is identical but at another offset, e.g. after lost or inserted bytes.
    - missing: the record that other replicas have at this offset is absent from this one's file.

    The canonical version is chosen by majority vote, with ties broken by the order of `replicas`.
    `repair_from` names a replica that has it. Differing records that share an id within a file are
    all compared with the first. The result is empty if there are no files.
    """
    trees = trees.filter(col("replica").isin(replicas))
    trees = trees.withColumn(
        "seniority", -array_position(lit(replicas), col("replica"))
    )
    roots = _compare_replicas(trees.filter(col("level") == ROOT_LEVEL), replicas)
    mismatches = roots.filter("NOT agreed").select(*_LOCATION_COLUMNS, "holders")
    for level in range(ROOT_LEVEL - 1, 0, -1):
        nodes = _compare_replicas(_get_children(trees, level, mismatches), replicas)
        mismatches = nodes.filter("NOT agreed").select(*_LOCATION_COLUMNS, "holders")
    leaves = materialize(_get_children(trees, 0, mismatches))
    mismatched_leaves = leaves.join(
        _compare_replicas(leaves, replicas).filter("NOT agreed"),
        _LOCATION_COLUMNS,
        "semi",
    )
    findings = _audit_files(roots, replicas).unionByName(
        _audit_records(materialize(mismatched_leaves)), allowMissingColumns=True
    )
    return findings.select(
        "replica",
        "file",
        "finding",
        "offset",
        "length",
        "record_id",
        "url",
        "repair_from",
    )


class _NodeBuilder:
    """Incrementally builds an internal node from its children."""

    def __init__(self, level: int, offset: int):
        self.offset = offset
        self.length = 0
        self.sound = True
        self.hash = hashlib.sha256(bytes([level]))

    def add(self, offset: int, digest: bytes, length: int, is_valid: bool) -> None:
        self.hash.update(offset.to_bytes(8) + digest)
        self.length, self.sound = self.length + length, self.sound and is_valid


def _iter_tree_nodes(file: str, records: Iterator[Record]) -> Iterator[tuple]:
    """Yield a file's tree nodes in a single pass, keeping one open node per level in memory."""
    builders: dict[int, _NodeBuilder] = {}

    def add_child(level: int, node: tuple) -> None:
        if level not in builders:
            builders[level] = _NodeBuilder(
                level, node[0] - node[0] % LEVEL_SPANS[level - 1]
            )
        builders[level].add(*node)

    def flush_before(offset: int) -> Iterator[tuple]:
        for level, span in enumerate(LEVEL_SPANS, 1):
            if level in builders and builders[level].offset + span <= offset:
                builder = builders.pop(level)
                node = (
                    builder.offset,
                    builder.hash.digest(),
                    builder.length,
                    builder.sound,
                )
                yield file, level, *node, None, None
                if level < ROOT_LEVEL:
                    add_child(level + 1, node)

    for record in records:
        yield from flush_before(record.offset)
        leaf = (
            record.offset,
            hashlib.sha256(b"\0" + record.stored).digest(),
            len(record.stored),
            record.sound,
        )
        add_child(1, leaf)
        yield file, 0, *leaf, record.fields.get("warc-record-id"), record.fields.get(
            "warc-target-uri"
        )
    yield from flush_before(LEVEL_SPANS[-1])


def _get_children(trees: DataFrame, level: int, parents: DataFrame) -> DataFrame:
    parent_offset = col("offset") - col("offset") % LEVEL_SPANS[level]
    nodes = trees.filter(col("level") == level).withColumn("parent", parent_offset)
    return nodes.join(parents.withColumnRenamed("offset", "parent"), ["file", "parent"])


def _compare_replicas(nodes: DataFrame, replicas: list[str]) -> DataFrame:
    """Check per location that all replicas with the file (`holders`) have the same valid node."""
    present = array_intersect(lit(replicas), collect_set("replica"))
    expected = first("holders") if "holders" in nodes.columns else present
    all_match = (F.min("digest") == F.max("digest")) & (present == expected)
    return materialize(
        nodes.groupBy(*_LOCATION_COLUMNS).agg(
            expected.alias("holders"),
            (all_match & bool_and("sound")).alias("agreed"),
            F.max("length").alias("length"),
        )
    )


def _audit_files(roots: DataFrame, replicas: list[str]) -> DataFrame:
    has_file = array_contains("holders", col("replica"))
    return (
        roots.withColumn("replica", explode(lit(replicas)))
        .filter(col("agreed") | ~has_file)
        .withColumn("finding", when(has_file, "intact").otherwise("missing_file"))
        .withColumn("repair_from", when(~has_file, col("holders")[0]))
        .drop("holders", "agreed")
    )


def _audit_records(leaves: DataFrame) -> DataFrame:
    """Classify mismatched leaves by comparing them with each record's canonical version."""
    record_key = coalesce("record_id", F.hex("digest"))
    valid_leaves = leaves.filter("sound").withColumn("name", record_key)
    version = struct("digest", "offset", "length").alias("own")
    version_votes = valid_leaves.groupBy(
        "file", "name", "record_id", "url", "holders", version
    ).agg(
        struct(count("*"), F.max("seniority"), -F.min("offset")).alias("votes"),
        max_by("replica", "seniority").alias("repair_from"),
    )
    top_version = max_by(
        struct("record_id", "url", "holders", "repair_from", "own"), "votes"
    )
    canonical = (
        version_votes.groupBy("file", "name")
        .agg(top_version.alias("it"))
        .select("file", "name", "it.*")
    )
    expected = canonical.withColumnRenamed("own", "right").withColumn(
        "replica", explode("holders")
    )

    finding = (
        when(isnull("own"), "missing")
        .when(col("own.digest") != col("right.digest"), "altered")
        .when(col("own.offset") != col("right.offset"), "moved")
    )
    join_keys = ["file", "name", "replica"]
    record_findings = (
        expected.join(valid_leaves.select(*join_keys, version), join_keys, "left")
        .withColumns({"finding": finding, "at": coalesce("own", "right")})
        .filter("finding IS NOT NULL")
        .select(
            *join_keys,
            "at.offset",
            "at.length",
            "finding",
            "record_id",
            "url",
            "repair_from",
        )
    )
    corruption_details = struct("length", "record_id", "url").alias("damage")
    corrupt_leaves = leaves.filter("NOT sound").select(
        "replica", *_LOCATION_COLUMNS, corruption_details
    )
    return record_findings.join(
        corrupt_leaves, ["replica", *_LOCATION_COLUMNS], "full"
    ).withColumns(
        {
            "finding": when(isnull("damage"), col("finding")).otherwise("corrupt"),
            "length": coalesce("damage.length", "length"),
            "record_id": coalesce("record_id", "damage.record_id"),
            "url": coalesce("url", "damage.url"),
        }
    )

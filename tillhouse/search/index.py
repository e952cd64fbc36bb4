"""A vector index backed by a DataFrame."""

from dataclasses import dataclass, field, replace

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.vectors import to_sparse_terms, is_valid_vector

DEFAULT_K = 4

BLOCK_BYTES_CONF = "spark.tillhouse.search.blockBytes"
_DEFAULT_BLOCK_BYTES = 64 << 20


@dataclass(frozen=True)
class VectorIndex:
    """A searchable table of embeddings and its metadata.

    `entries` has a unique, non-null `key` column, an `embedding`, and usually a `text`. Entry and
    query embeddings must be all dense or all sparse (see `functions.vectors`). `model` names the
    embedding model that produced them. `parts` are auxiliary tables that are saved and loaded with
    the entries, such as term weights or cell centroids.
    """

    entries: DataFrame
    dimension: int
    model: str
    key: str = "doc_id"
    parts: dict[str, DataFrame] = field(default_factory=dict)
    # Cached broadcasts of a small index, keyed by their columns and reused across searches.
    blocks: dict[tuple[str, ...], Broadcast | None] = field(
        default_factory=dict, init=False
    )
    # Cached block tables of a large index, keyed by block size and number of hits.
    stored: dict[tuple[int, int | None], DataFrame] = field(
        default_factory=dict, init=False
    )

    @property
    def is_sparse(self) -> bool:
        """True if the embeddings store only their non-zero positions."""
        return isinstance(
            self.entries.schema["embedding"].dataType.elementType, StructType
        )

    @property
    def has_cells(self) -> bool:
        """True if the entries are partitioned into cells, so a search can prune most of them."""
        return "cells" in self.parts

    def usable(self) -> Column:
        """Return a predicate for whether an entry or query `embedding` is valid; never null."""
        vector = col("embedding")
        return (
            vector.isNotNull()
            if self.is_sparse
            else is_valid_vector(vector, self.dimension)
        )

    def terms(self) -> Column:
        """Return the `embedding` as an array of (position, weight)."""
        return col("embedding") if self.is_sparse else to_sparse_terms(col("embedding"))

    def searchable(self) -> DataFrame:
        """Return the entries that have a valid vector."""
        return self.entries.filter(self.usable())

    def without_texts(self) -> "VectorIndex":
        """Return a copy with only the key and `embedding` columns and no auxiliary tables."""
        return replace(
            self, entries=self.entries.select(self.key, "embedding"), parts={}
        )

    @property
    def block_bytes(self) -> int:
        """The maximum bytes that a search broadcasts, or sends to one task from either side."""
        setting = self.entries.sparkSession.conf.get(BLOCK_BYTES_CONF, None)
        return int(setting or _DEFAULT_BLOCK_BYTES)

    @property
    def block_rows(self) -> int:
        """The number of vectors that fit in `block_bytes`."""
        return max(1, self.block_bytes // (8 * self.dimension))

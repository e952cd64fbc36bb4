"""Extract article text from web pages by removing boilerplate repeated across their host.

1. Parse each page into text blocks, skipping those that the markup identifies as boilerplate.
2. Group pages by host, splitting large hosts into shards of bounded size. A suffix array over each
   shard's token streams finds the token runs shared by enough of its pages. A run that is frequent
   on the host is frequent in at least one shard, so none is missed.
3. Count these candidate runs across all of the host's pages, so the result is independent of the
   sharding.
4. Remove blocks covered by frequent runs, and locate the article from the remaining unique runs.

The texts are shuffled once: Spark reuses that exchange for steps 2 to 4.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self, get_type_hints

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.article import extract_article_blocks
from tillhouse.llm.html_blocks import Block, parse_text_blocks
from tillhouse.llm.numeric import (
    lengths_to_bounds,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    hash_windows,
)
from tillhouse.llm.suffix_array import find_shared_runs
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.url_rules import extract_host
from tillhouse.llm.words import TokenizedTexts, hash_strings
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize

_ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float32()}
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {name: _ARROW_TYPES[hint] for name, hint in get_type_hints(Block).items()}
    )
)
_RUNS_SCHEMA = "host long, run long"
_RUN_COUNTS_SCHEMA = "host long, run long, n_pages long"
_ARTICLES_SCHEMA = "page_id long, url string, text string"
_BYTES_PER_PAGE = 200
_MIN_SHARD_PAGES = 32


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for detecting a host's page template.

    A run is `run_tokens` consecutive tokens: words, plus a tag at both ends of each block. It is
    frequent if it occurs on at least `percent` of the host's pages, and on at least two. A block is
    repeated if frequent runs cover `coverage` of its words. Within the article body, repeats are
    mostly quotations and duplicates, so removal requires both `article_percent` and
    `article_pages`. `shard_bytes` is the target HTML size per task and does not affect the result.
    """

    run_tokens: int = 6
    percent: int = 20
    article_percent: int = 80
    article_pages: int = 5
    coverage: float = 0.7
    shard_bytes: int = 2 << 20


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return one (page_id, url, text) row for each row of `pages` (page_id, url, html).

    `text` holds the article's blocks in page order, one per line. It is empty for null, empty or
    boilerplate-only pages. Pages without a host are grouped as one host. Every row is treated as a
    page, even with a null or duplicate id, and duplicate pages keep their article. Other columns
    are ignored.
    """
    host = xxhash64(extract_host("url")).alias("host")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), "html", host
    )
    host_sizes = _compute_host_sizes(pages, config)
    shards = _group_by_shard(pages, host_sizes)

    def replicate_to_shards(host_df: DataFrame) -> GroupedData:
        shard_id = explode(sequence(lit(0).cast("long"), col("n_shards") - 1))
        return host_df.withColumn("shard", shard_id).groupBy("host", "shard")

    candidates = shards.applyInArrow(
        lambda shard: _find_candidate_runs(shard, config), _RUNS_SCHEMA
    )
    frequent_runs = (
        shards.cogroup(
            replicate_to_shards(candidates.distinct().join(host_sizes, "host"))
        )
        .applyInArrow(
            lambda shard, runs: _count_pages_per_run(shard, runs, config),
            _RUN_COUNTS_SCHEMA,
        )
        .groupBy("host", "run")
        .agg(F.sum("n_pages").alias("n_pages"))
        .join(host_sizes, "host")
        .where(f"n_pages >= 2 AND 100 * n_pages >= {config.percent} * host_pages")
    )
    return shards.cogroup(replicate_to_shards(frequent_runs)).applyInArrow(
        lambda shard, runs: _extract_articles(shard, runs, config), _ARTICLES_SCHEMA
    )


def _compute_host_sizes(pages: DataFrame, config: TemplateConfig) -> DataFrame:
    n_bytes = F.sum(coalesce(octet_length("html"), lit(0)) + _BYTES_PER_PAGE)
    n_shards = ceil(least(n_bytes / config.shard_bytes, count("*") / _MIN_SHARD_PAGES))
    size_aggs = count("*").alias("host_pages"), n_shards.alias("n_shards")
    return materialize(pages.groupBy("host").agg(*size_aggs))


def _group_by_shard(pages: DataFrame, host_sizes: DataFrame) -> GroupedData:
    large_hosts = materialize(
        host_sizes.where("n_shards > 1").select("host", "n_shards")
    )
    n_shards = coalesce("n_shards", lit(1))
    return (
        lookup_join(
            pages, large_hosts, "host", spread_by=["page_id", "url"], how="left"
        )
        .select(
            "host",
            pmod(xxhash64("page_id", "url"), n_shards).alias("shard"),
            (n_shards == 1).alias("whole_host"),
            "page_id",
            "url",
            map_texts(
                _parse_pages, from_arrow_type(_BLOCKS_TYPE).simpleString(), "html"
            ).alias("blocks"),
        )
        .groupBy("host", "shard")
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [parse_text_blocks(html) for html in pages.to_pylist()], _BLOCKS_TYPE
    )


@dataclass(frozen=True)
class _TokenStream:
    """The concatenated tokens of all pages in a shard."""

    blocks: pa.StructArray
    tokens: np.ndarray
    page_blocks: np.ndarray
    block_tokens: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table) -> Self:
        pages = shard["blocks"].combine_chunks()
        blocks = pages.flatten()
        words = TokenizedTexts.of(blocks.field("text"))
        tags = hash_strings(blocks.field("tag"))
        bounds = lengths_to_bounds(np.diff(words.bounds) + 2)
        tokens = np.empty(bounds[-1], np.uint64)
        tokens[bounds[:-1]], tokens[bounds[1:] - 1] = mix64(tags, 1), mix64(tags, 2)
        tokens[concat_ranges(bounds[:-1] + 1, np.diff(words.bounds))] = words.hashes()
        return cls(
            blocks, tokens, lengths_to_bounds(pages.value_lengths().to_numpy()), bounds
        )

    @property
    def page_tokens(self) -> np.ndarray:
        return self.block_tokens[self.page_blocks]

    def find(
        self, runs: pa.Table, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, page index and `runs` row index of every occurrence of a run."""
        hashes = hash_windows(self.tokens, length).view(np.int64)
        run_idx = pd.Index(runs["run"].to_numpy()).get_indexer(hashes)
        starts = np.flatnonzero(run_idx >= 0)
        page_idx = bounds_to_segment_ids(self.page_tokens)
        starts = starts[page_idx[starts] == page_idx[starts + length - 1]]
        return starts, page_idx[starts], run_idx[starts]


def _find_candidate_runs(shard: pa.Table, config: TemplateConfig) -> pa.Table:
    stream = _TokenStream.of(shard)
    min_pages = max(
        -(-config.percent * len(shard) // 100), 1 + shard["whole_host"][0].as_py()
    )
    starts = find_shared_runs(
        stream.tokens, stream.page_tokens, config.run_tokens, min_pages
    )
    runs = np.unique(hash_windows(stream.tokens, config.run_tokens)[starts]).view(
        np.int64
    )
    return pa.table({"host": pa.repeat(shard["host"][0], len(runs)), "run": runs})


def _count_pages_per_run(
    shard: pa.Table, runs: pa.Table, config: TemplateConfig
) -> pa.Table:
    n_pages = np.zeros(len(runs), np.int64)
    if len(shard) and len(runs):
        _, page_idx, run_idx = _TokenStream.of(shard).find(runs, config.run_tokens)
        np.add.at(n_pages, pd.unique(page_idx * len(runs) + run_idx) % len(runs), 1)
    return pa.table({"host": runs["host"], "run": runs["run"], "n_pages": n_pages})


def _count_block_repeats(
    stream: _TokenStream, runs: pa.Table, config: TemplateConfig
) -> np.ndarray:
    """Return the number of pages on which each block repeats.

    This is the largest `n` such that runs found on at least `n` pages cover `config.coverage` of
    the block's words, or 1 if there is none.
    """
    if not len(runs):
        return np.ones(len(stream.blocks), np.int64)
    starts, _, run_idx = stream.find(runs, config.run_tokens)
    token_repeats = np.ones(len(stream.tokens), np.int64)
    for offset in range(config.run_tokens):
        np.maximum.at(
            token_repeats, starts + offset, runs["n_pages"].to_numpy()[run_idx]
        )

    host_pages = runs["host_pages"][0].as_py()
    n_words = np.diff(stream.block_tokens) - 2
    bounds = lengths_to_bounds(n_words)
    word_repeats = token_repeats[concat_ranges(stream.block_tokens[:-1] + 1, n_words)]
    sorted_repeats = np.sort(
        bounds_to_segment_ids(bounds) * (host_pages + 1) + word_repeats
    ) % (host_pages + 1)
    return sorted_repeats[
        bounds[1:] - np.ceil(config.coverage * n_words).astype(np.int64)
    ]


def _extract_articles(
    shard: pa.Table, runs: pa.Table, config: TemplateConfig
) -> pa.Table:
    stream = _TokenStream.of(shard)
    repeats = _count_block_repeats(stream, runs, config).tolist()
    *fields, _ = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in stream.blocks.flatten()
    )
    blocks = list(map(Block, *fields, repeats))
    host_pages = runs["host_pages"][0].as_py() if len(runs) else 0
    min_template_pages = max(
        config.article_pages, config.article_percent * host_pages / 100
    )
    texts = [
        "\n".join(
            block.text
            for block in extract_article_blocks(blocks[start:stop], min_template_pages)
        )
        for start, stop in pairwise(stream.page_blocks.tolist())
    ]
    return shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )

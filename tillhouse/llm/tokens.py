"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import string
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.numeric import lengths_to_bounds, bounds_to_segment_ids
from tillhouse.llm.tasks import BATCH_BYTES, blocks, map_batches, share, sanitize_text
from tillhouse.search.arrays import as_lists, pieces

TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 500
# UTF-8 lead bytes of control characters and all Unicode whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_SPACES, _STOPS = b" \n", b".,"
_TOKEN_LENGTH_OPTIONS = "unk_token", "continuing_subword_prefix", "end_of_word_suffix"


class Encoder:
    """Caching encoder that produces the same ids as `tokenizer_json`, without special tokens.

    A plain byte-level tokenizer never merges across the space or newline before a word, or between
    a letter and a following period or comma. Texts are split at those boundaries, and only words
    missing from the per-process cache are tokenized. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _supports_word_splitting(json.loads(tokenizer_json))
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            ids_per_text = [self._tokenize(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), lengths_to_bounds(
                [len(ids) for ids in ids_per_text]
            )
        words, word_bounds = _pretokenize(texts.cast(pa.string()))
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_bounds].astype(
            np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount([*vocabulary.values()], [*map(len, vocabulary)]).astype(
            np.int64
        )

    def _tokenize(self, text: str | list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        if cache.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            del self._known[len(self._known) // 2 :]
        self._known.append(self._learn(words.take(misses)))
        ids = [
            *cache["ids"].filter(word_indices.is_valid()).chunks,
            self._known[-1]["ids"],
        ]
        return pa.concat_arrays(ids).take(np.append(hits, misses).argsort())

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        word_batches = (
            words[batch_slice].to_pylist()
            for batch_slice in pieces(len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *map(self._tokenize, word_batches)]
        )
        word_byte_offsets = lengths_to_bounds(pc.binary_length(words).to_numpy())
        bounds = lengths_to_bounds(self._token_bytes[ids]).searchsorted(
            word_byte_offsets
        )
        return pa.record_batch(
            [words, as_lists(ids, np.diff(bounds))], _WORD_CACHE_SCHEMA
        )


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into (doc_id, piece, start, length, ids) without a shuffle.

    `eos_id` is appended to every document, so null or empty text yields only that id. Only documents
    longer than `max_length` are split: the first chunk holds the remainder and the rest are full.
    `start` is the chunk's token offset in the document, and `ids` holds little-endian uint32 values.
    Each row is treated as a document, even with a null or duplicate id. Other columns are ignored.
    `tokenizer_path` is read on the driver, so executors don't need access to it.
    """
    encoder = share(docs.sparkSession, Encoder(Path(tokenizer_path).read_text("utf-8")))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch["text"], block_bytes=2 * BATCH_BYTES):
                ids, bounds = encoder.value.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, bounds[1:], eos_id)
                yield _chunk_token_ids(
                    batch["doc_id"][rows], ids_with_eos, np.diff(bounds) + 1, max_length
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return map_batches(texts, tokenize_partition, _PIECE_SCHEMA)


def _chunk_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_bounds = lengths_to_bounds(-(-doc_lengths // max_length))
    doc_indices = bounds_to_segment_ids(chunk_bounds)
    chunk_indices = np.arange(len(doc_indices)) - chunk_bounds[doc_indices]
    ends = (doc_lengths[doc_indices] - 1) % max_length + 1 + chunk_indices * max_length
    starts = (ends - max_length).clip(0)
    offsets = (lengths_to_bounds(ends - starts) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _pretokenize(texts: pa.StringArray) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed token boundaries (zero-copy); return the words and per-text offsets."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    for space in _SPACES:
        positions = np.flatnonzero(content[:-1] == space)
        is_boundary[positions] = ~_IS_WHITESPACE_LEAD_BYTE[content[positions + 1]]
    # Don't split at a text's trailing whitespace: the following byte belongs to the next text.
    is_boundary[bounds[1:] - bounds[0] - 1] = False
    for punctuation in _STOPS:
        positions = np.flatnonzero(content == punctuation)
        is_boundary[positions] = _IS_LETTER[content[positions - 1]]
    is_boundary[bounds - bounds[0]] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32) + bounds[0]
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return words, np.searchsorted(word_offsets, bounds)


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    added_text = "".join(token["content"] for token in added_tokens).encode()
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(config["model"].get, _TOKEN_LENGTH_OPTIONS))
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and added_text.isascii()
        and set(added_text).isdisjoint(_SPACES + _STOPS)
    )

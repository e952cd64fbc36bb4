"""Dictionary-encode the words in a batch of texts so each distinct word is processed once."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.numeric import lengths_to_bounds, concat_ranges


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, where text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        token_bounds = lengths_to_bounds(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, codes[is_word], lengths_to_bounds(is_word)[token_bounds]
        )

    def plain(self) -> Self:
        """Return the texts retokenized as lowercase alphanumeric words."""
        lowercased = pc.utf8_lower(self.vocabulary)
        subtokens = self.of(
            pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
        )
        n_subtokens = np.diff(subtokens.bounds)[self.codes]
        codes = subtokens.codes[
            concat_ranges(subtokens.bounds[self.codes], n_subtokens)
        ]
        return type(self)(
            subtokens.vocabulary, codes, lengths_to_bounds(n_subtokens)[self.bounds]
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word occurrence, in order."""
        return hash_strings(self.vocabulary)[self.codes]

"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from clickyield.llm.words import iter_text_chunks, split_words

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased first. A text with fewer words produces a single shingle, and a
    text with no words produces none.
    """
    for chunk in iter_text_chunks(texts):
        words = split_words(pc.ascii_lower(chunk))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[
            words.codes
        ]
        ngram_hashes = [word_hashes]
        for offset in range(1, shingle_size):
            mixed = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
            ngram_hashes.append(
                (mixed ^ (mixed >> np.uint64(29))) + word_hashes[offset:]
            )
        start = 0
        for word_count in words.count().tolist():
            n = min(max(word_count, 1), shingle_size)
            yield _sorted_distinct(
                ngram_hashes[n - 1][start : start + word_count - n + 1]
            )
            start += word_count


def set_id(shingles: np.ndarray) -> int:
    """Return a signed 64-bit hash of an entire shingle set."""
    return int.from_bytes(xxh3_64_digest(shingles), signed=True)


def _sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    values = np.sort(hashes.view(np.int64))
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

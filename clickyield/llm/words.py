"""Split Arrow text batches into words or lines without creating a Python object for each."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**20


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, about 1 MiB each, with nulls as empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *starts.tolist(), len(texts)]):
        yield texts[start:stop].fill_null("")


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words or lines from a batch of texts, in order.

    Segment ``i`` has the value ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_count: int

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the segments per text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.text_count)

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum ``values``, which are aligned with the vocabulary, over each text's segments."""
        weights = values.to_numpy(zero_copy_only=False).astype(float)[self.codes]
        return np.bincount(self.owners, weights, self.text_count).astype(np.int64)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _encode_nonblank_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, dropping blank lines."""
    return _encode_nonblank_segments(pc.split_pattern(texts, "\n"))


def _encode_nonblank_segments(lists: pa.ListArray) -> TextSegments:
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    text_indices = pc.list_parent_indices(lists).to_numpy()
    return TextSegments(
        encoded.dictionary,
        codes[nonblank].astype(np.int64),
        text_indices[nonblank],
        len(lists),
    )

"""Encode text with a ``tokenizers`` definition and find sentence boundaries in the token IDs."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_RUN_LENGTH = 1024
_SENTENCE_END = re.compile(r"""[.!?]["'”’)\]]*\Z""")


class TextEncoder:
    """Produces the same IDs as ``Tokenizer.encode`` without adding special tokens.

    Plain byte-level vocabularies use ``tiktoken``, which gives identical IDs several times faster.
    Texts with a special token or a very long run without whitespace fall back to the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [token["content"] for token in config["added_tokens"]]
        self._by_rank = _build_tiktoken_encoding(config)
        ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        token_texts = self._tokenizer.decode_batch(ids)
        self._ends_line = np.array([text.endswith("\n") for text in token_texts])
        self._ends_sentence = np.array(
            [bool(_SENTENCE_END.search(text)) for text in token_texts]
        )
        self._starts_word = np.array(
            [text[:1] == " " or not self._by_rank for text in token_texts]
        )

    def encode(self, text: str) -> bytes:
        """Return the token IDs as packed ``TOKEN_ID`` bytes."""
        if self._by_rank and self._is_ordinary(text):
            ids = self._by_rank.encode_to_numpy(text, disallowed_special=())
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, TOKEN_ID).tobytes()

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that follow a newline or the end of a sentence."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_start = (
            self._ends_line[prev_ids]
            | self._ends_sentence[prev_ids] & self._starts_word[next_ids]
        )
        return np.flatnonzero(is_start) + 1

    def _is_ordinary(self, text: str) -> bool:
        chunk_ends = range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
        no_long_runs = all(
            len(text[end - _MAX_RUN_LENGTH : end].split(None, 1)) > 1
            for end in chunk_ends
        )
        return no_long_runs and not any(token in text for token in self._added)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return a cached encoder shared by all tasks in a worker process."""
    return TextEncoder(definition)


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with IDs in merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    options = (
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    affixes = model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")
    signature = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if signature != ("BPE", "ByteLevel", True) or any(options + affixes):
        return None
    # Byte-level vocabularies map visible bytes to themselves and the rest to code points from 256 up.
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in invisible_bytes
    }
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(invisible_bytes)}
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in (*char_to_byte, *merged)]
    if sorted(ids[:256]) + ids[256:] != list(range(len(ids))):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in zip((*char_to_byte, *merged), ids)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )

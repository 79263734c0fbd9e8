"""Byte-pair token ids of whole texts."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level tokenizers of this family part a text before merging bytes.
PARTS = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# In texts without neighbouring white space the same parts are found without looking ahead, which is faster.
PLAIN_PARTS = PARTS.replace(r"\s+(?!\S)|", "")
_LONGER_SPACE = re.compile(r"\s\s")


class ByteEncoder:
    """Encodes whole texts to packed ids; the strings of special tokens are ordinary text."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(part): int(rank) for part, rank in pairs}
        self.size = max(merges.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self.any_text, self.plain_text = (
            tiktoken.Encoding("parts", pat_str=parts, mergeable_ranks=merges, special_tokens={})
            for parts in (PARTS, PLAIN_PARTS)
        )

    def encode(self, text: str) -> bytes:
        """The text's ids, one after the other."""
        encoding = self.any_text if _LONGER_SPACE.search(text) else self.plain_text
        return np.array(encoding.encode_ordinary(text), self.dtype).tobytes()


@lru_cache(maxsize=1)
def byte_encoder(ranks: str) -> ByteEncoder:
    """The worker's encoder for the text of a rank file (a base64 part and its rank a line)."""
    return ByteEncoder(ranks)

"""Byte-level BPE tokens of whole texts."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from lifeboat.llm.tokens import WRITTEN_BYTES

#: Where byte-level models split texts before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BYTES = {WRITTEN_BYTES.get(byte, byte): byte for byte in range(256)}


class ByteTokenizer:
    """Encodes texts by the JSON definition of a byte-level BPE model whose ids follow its merges.

    A text's own mentions of special tokens are those tokens, or ``plain`` text.
    """

    def __init__(self, definition: str, plain: bool = False):
        model = json.loads(definition)
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        ranks = {self._bytes(token): rank for token, rank in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = set() if plain else "all"
        self.token_bytes = dict(zip(ranks.values(), ranks))

    @staticmethod
    def _bytes(token: str) -> bytes:
        return bytes(_BYTES[ord(letter)] for letter in token)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``, as unsigned 32-bit numbers; none for a null text."""
        return self.encoding.encode_to_numpy(text or "", allowed_special=self.special, disallowed_special=())


@lru_cache(maxsize=2)
def byte_tokenizer(definition: str, plain: bool = False) -> ByteTokenizer:
    """The tokenizer that this process has already built for earlier tasks."""
    return ByteTokenizer(definition, plain)

"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import string
from array import array
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer

CACHED_PIECES = 700_000  # about 150 MB

#: How byte-level models write the bytes that are no printable Latin-1 characters: as characters from 256 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
WRITTEN_BYTES = {byte: 256 + place for place, byte in enumerate(_UNPRINTABLE)}


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordTokenizer:
    """Encodes texts with a lower-case byte-level BPE model that takes runs of letters
    and runs of punctuation apart, and whose tokens never cross white space.

    Pieces between spaces encode on their own, so they are looked up in a cache
    of bounded size. Runs of letters go straight to the model; only pieces with
    anything else need the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        lower = word.lower()
        if not word.isascii():
            lower = lower.encode().decode("latin-1").translate(WRITTEN_BYTES)
        return _packed([token.id for token in self.model.tokenize(lower)])

    def _learn(self, pieces: set[str]) -> None:
        known, odd, ended = self.known, set(), []
        for piece in pieces:
            word = piece.rstrip(string.punctuation)
            if word.isalpha() and (word.isascii() or is_normalized("NFC", word) and "Σ" not in word and word.lower().isalpha()):
                if word not in known:
                    known[word] = self._word(word)
                if len(word) < len(piece):
                    odd.add(piece[len(word) :])
                    ended.append((piece, len(word)))
            else:
                odd.add(piece)
        new = list(odd.difference(known))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[piece] = _packed(found.ids)
        for piece, end in ended:
            known[piece] = known[piece[:end]] + known[piece[end:]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none for a null text."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known = {"": b""}
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer that this process has already used for earlier tasks, with its cache."""
    return WordTokenizer(definition)

"""Fast token ids of whole texts with a tokenizers file."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from sys import byteorder
from unicodedata import is_normalized

#: Encoded words kept in a worker's memory, about 200 bytes each.
CACHED_WORDS = 300_000
#: Letters, then ASCII punctuation that starts no contraction or special token.
PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:;=-@\[-`{-~]*)")


def _byte_letters() -> dict[int, int]:
    """Characters that stand for bytes in byte-level vocabularies: visible Latin-1 ones for themselves, then 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class Encoder:
    """Token ids as little-endian 32-bit bytes.

    When the tokenizer treats white space as a mere separator, each distinct
    word is encoded once and remembered; plain words go straight to the
    model.  Other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        probes = ["The", "cats'", "l’eau,", "x1", "Wow!"]
        parts = b"".join(map(self._encode, probes))
        self.by_word = self._encode(" ".join(probes)) == parts == self._encode("\n ".join(probes) + "\t")
        self.letters = _byte_letters()
        probes = ["The", "WOW", "Élève", "straße", "Catsup"]
        self.by_model = self.by_word and b"".join(map(self._letters, probes)) == self._encode(" ".join(probes))
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        found = array("I", ids)
        if byteorder != "little":
            found.byteswap()
        return found.tobytes()

    def _encode(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters only, which the tokenizer would pass to its model whole."""
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return self._bytes([token.id for token in self.tokenizer.model.tokenize(word)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = PLAIN.fullmatch(text) if self.by_model else None
        if plain and (text.isascii() or is_normalized("NFC", text) and plain[1].lower().isalpha() and "Σ" not in text):
            found = self._letters(plain[1])
            if plain[2]:
                tail = plain[2].encode()
                found += self.known.get(tail) or self.known.setdefault(tail, self._encode(plain[2]))
        else:
            found = self._encode(text)
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        self.known[word] = found
        return found

    def ids(self, data: bytes) -> bytes:
        """Ids of a UTF-8 text."""
        if not self.by_word:
            return self._encode(data.decode("utf-8", "replace"))
        known = self.known.get
        return b"".join([known(word) or self._word(word) for word in data.split()])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)

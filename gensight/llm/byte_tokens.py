"""Token ids of a byte-level vocabulary."""

from __future__ import annotations

import base64
import re
from functools import cached_property, lru_cache

import numpy as np

# The split pattern of the byte-level vocabularies, and the token after their last rank.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The pattern's search for the end of white space fails on very long runs; these are cut out first.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteTokens:
    """Encodes texts with a rank file (a token in base 64 and its id per line)."""

    def __init__(self, ranks: str):
        with open(ranks, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
        self.words = self._encoding("words", WORDS)

    def _encoding(self, name: str, pattern: str):
        import tiktoken

        return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def unsplit(self):
        return self._encoding("unsplit", r"(?s:.+)")

    def ids(self, text: str) -> list[int]:
        """Ids of ``text`` without special tokens: their names are ordinary text."""
        found, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # the last white-space character of a run belongs to what follows
            end = run.end() - (run.end() < len(text))
            found += self.words.encode_ordinary(text[at:run.start()])
            found += self.unsplit.encode_ordinary(text[run.start():end])
            at = end
        rest = self.words.encode_ordinary(text[at:])
        return found + rest if found else rest

    def id_array(self, text: str) -> np.ndarray:
        """As ``ids``, without a Python number for each token."""
        return np.array(self.ids(text), np.int64) if LONG_SPACE.search(text) else self.words.encode_to_numpy(text)

    def ids_with_ends(self, text: str) -> list[int]:
        """Ids of ``text``, in which the name of the end token stands for that token."""
        first, *others = map(self.ids, text.split(END_OF_TEXT))
        return first + [number for part in others for number in (len(self.ranks), *part)]


@lru_cache(maxsize=2)
def byte_tokens(ranks: str) -> ByteTokens:
    return ByteTokens(ranks)

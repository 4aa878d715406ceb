"""Splitting texts into pre-tokens, with the ids of each distinct word kept."""

from __future__ import annotations

from itertools import chain

import numpy as np

# The split pattern that belongs to the byte-level vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 150_000


class WordCache:
    """Encodes texts through ``encode_parts``, which subclasses provide."""

    def __init__(self) -> None:
        import regex

        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.gap = regex.compile(r" (?:\s|$)").search
        # Words met lately, and those from before; the latter are dropped when the former are many.
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        """The ids of each pre-token, encoded on its own."""
        raise NotImplementedError

    def words(self, text: str) -> list[str]:
        """Parts that no pre-token crosses.

        Before a character that isn't white space, a space always begins a
        pre-token, so a text without other spaces can be cut at each of them.
        """
        if self.gap(text):
            return self.pre_tokens(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]]

    def learn(self, words: list[str]) -> None:
        """Encode new words; their pre-tokens are kept too, as they are often words themselves."""
        parts = [self.pre_tokens(w) for w in words]
        new = [x for x in set(chain.from_iterable(parts)) if x not in self.known]
        self.known.update(zip(new, self.encode_parts(new)))
        for word, row in zip(words, parts):
            if len(row) != 1:
                self.known[word] = list(chain.from_iterable(map(self.known.__getitem__, row)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        rows = [self.words(x) for x in texts]
        if len(self.known) > CACHED:
            self.known, self.older = {}, self.known
        new = [x for x in set(chain.from_iterable(rows)) if x not in self.known]
        self.known.update((x, self.older[x]) for x in new if x in self.older)
        self.learn([x for x in new if x not in self.known])
        known = self.known.__getitem__
        return [np.fromiter(chain.from_iterable(map(known, row)), np.int32) for row in rows]

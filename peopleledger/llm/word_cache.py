"""Encode texts word by word, remembering the ids of words already seen."""

from __future__ import annotations

from collections.abc import Callable, Iterable

WORDS_KEPT = 250_000  # words whose ids one Python worker remembers before it starts afresh


class WordCache:
    """Ids of whole texts, joined from the ids of their words.

    `encode_words` gives each of a list of distinct words its ids as packed
    bytes. It is called once per block of texts, for words not seen before.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], kept: int = WORDS_KEPT):
        self._encode_words = encode_words
        self._kept = kept
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: Iterable[list[str]]) -> list[bytes]:
        texts = list(texts)
        new = set().union(*texts).difference(self._ids) if texts else set()
        if len(self._ids) + len(new) > self._kept and self._ids:
            self._ids = {}
            new = set().union(*texts)
        if new:
            words = list(new)
            self._ids.update(zip(words, self._encode_words(words)))
        ids = self._ids
        return [b"".join(map(ids.__getitem__, words)) for words in texts]

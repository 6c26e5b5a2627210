"""Find license notices in texts by the words they share with known ones.

A notice matches a template where a block of the text holds a large enough
share of the template's words, in any order and with others between them. It
is an exact set-similarity join of all blocks with all templates:

- The template's words are ordered by how many texts of the whole corpus hold
  them. A matching block lacks few words, so it holds one of the few rarest.
  This prefix of each template is an index; texts without a word of it are done.
- Length: a text must hold enough different words of the template at all.
- Position: a block that starts its match with the template's k-th rarest word
  lacks all rarer ones. Blocks are only built around prefix words, which are
  the only ones whose position leaves enough words to come.

What passes is counted exactly, block by block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from peopleledger.llm.arrow_text import text_blocks

SHARE = 0.9  # of a template's different words that a block must hold
STRETCH = 1.5  # length of a block, as a multiple of the template's

# Phrases that name a license outright.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wording by which authors commonly put a work under a license. Wordings that differ in one word share a label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("creative-commons", "Licensed under a Creative Commons Attribution License"),
    ("public-domain", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]

# A-Z in lower case, and a space for all ASCII characters but letters and digits.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

_NOTICE = StructType([
    StructField("label", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("share", DoubleType()),
])


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_WORDS).split()


def _numbered(texts: pa.Array, numbers: Mapping[bytes, int]) -> Iterator[np.ndarray]:
    """The number of each word of each text, -1 for words without one."""
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        yield np.array([numbers.get(word, -1) for word in words_of(text)], np.int64)


def texts_with_words(df: DataFrame, words: Sequence[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How many texts of the whole table hold each of some words."""
    numbers = {word: i for i, word in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for found in _numbered(batch.column(0), numbers):
                total[np.unique(found[found >= 0])] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["word", "texts"])

    rows = df.select(text_col).mapInArrow(count, "word bigint, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    held = {row["word"]: row["texts"] for row in rows.collect()}  # one row per different word of the templates
    return {word: held.get(i, 0) for word, i in numbers.items()}


class _Template:
    """A template with its different words as numbers, the rarest first."""

    def __init__(self, label: str, words: Sequence[int], share: float, stretch: float):
        self.label = label
        self.words = np.unique(words)  # words are numbered by rarity
        self.needed = ceil(share * len(self.words))
        self.prefix = self.words[: len(self.words) - self.needed + 1]
        self.span = int(stretch * len(words))

    def blocks(self, found: np.ndarray, held: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Joined blocks of a text that hold enough of the template; `held` has the text's different words."""
        if len(np.intersect1d(held, self.words, assume_unique=True)) < self.needed:
            return []
        places = np.flatnonzero(np.isin(found, self.words))
        rare = places[np.isin(found[places], self.prefix)]
        near = np.searchsorted(rare, places + self.span) > np.searchsorted(rare, places - self.span, side="right")
        places = places[near]
        blocks, inside, first = [], Counter(), 0
        for place, word in zip(places.tolist(), found[places].tolist()):
            inside[word] += 1
            while place - places[first] >= self.span:
                old = found[places[first]]
                inside[old] -= 1
                if not inside[old]:
                    del inside[old]
                first += 1
            if len(inside) >= self.needed:
                share = len(inside) / len(self.words)
                start = int(places[first])
                if blocks and start < blocks[-1][2]:
                    share, start = max(share, blocks[-1][3]), blocks.pop()[1]
                blocks.append((self.label, start, place + 1, share))
        return blocks


def _phrase_places(found: np.ndarray, phrase: Sequence[int]) -> np.ndarray:
    places = np.flatnonzero(found[: max(0, len(found) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        places = places[found[places + k] == word]
    return places


def find_license_notices(
    df: DataFrame, text_col: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
    share: float = SHARE, stretch: float = STRETCH,
) -> DataFrame:
    """Add the words, named licenses and license notices of every text.

    `n_words` counts the text's words. `named` lists where one of `phrases`
    stands word for word, and `notices` every stretch made of blocks that hold
    at least `share` of a template's different words within `stretch` times its
    length. Both have `label`, `start` and `end` in words, and `share`. A null
    text counts as empty. Columns that already have one of these names are
    replaced; rows may repeat. `templates` and `phrases` are sent to all tasks.
    """
    named = [(label, words_of(phrase.encode())) for phrase, label in phrases.items()]
    worded = [(label, words_of(text.encode())) for label, text in templates]
    vocabulary = sorted({word for _, words in [*named, *worded] for word in words})
    held_by = texts_with_words(df, vocabulary, text_col)
    numbers = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda word: (held_by[word], word)))}
    named = [(label, [numbers[word] for word in words]) for label, words in named if words]
    known = [_Template(label, [numbers[word] for word in words], share, stretch) for label, words in worded if words]
    by_prefix = {}
    for i, template in enumerate(known):
        for word in template.prefix.tolist():
            by_prefix.setdefault(word, []).append(i)
    df = df.drop("n_words", "named", "notices")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))
        for batch in batches:
            for block in text_blocks(batch, text_col):
                counts, exact, near = [], [], []
                for found in _numbered(block.column(text_col), numbers):
                    held = np.unique(found[found >= 0])
                    counts.append(len(found))
                    places = sorted((int(at), int(at) + len(phrase), label) for label, phrase in named for at in _phrase_places(found, phrase))
                    exact.append([{"label": label, "start": start, "end": end, "share": 1.0} for start, end, label in places])
                    candidates = sorted({i for word in held.tolist() for i in by_prefix.get(word, ())})
                    blocks = sorted({b for i in candidates for b in known[i].blocks(found, held)}, key=lambda b: (b[1], b[2], b[0], b[3]))
                    near.append([dict(zip(_NOTICE.names, b)) for b in blocks])
                yield block.append_column("n_words", pa.array(counts, pa.int64())).append_column("named", pa.array(exact, kind)).append_column("notices", pa.array(near, kind))

    added = [StructField("n_words", LongType()), StructField("named", ArrayType(_NOTICE)), StructField("notices", ArrayType(_NOTICE))]
    return df.mapInArrow(find, StructType([*df.schema.fields, *added]))

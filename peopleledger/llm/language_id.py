"""Label the languages of texts, also where one text mixes several.

A word gets one score per language from its letter trigrams, counted only for
languages written in the word's script. Viterbi decoding over the words, with a
penalty for switching, gives spans of one language each.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopleledger.llm.arrow_text import text_blocks

UNKNOWN = "und"
FIT_ROWS = 20_000  # labelled rows the model is fitted on, at most about so many
SWITCH_PENALTY = 12.0
SLOTS = 1 << 16  # hashed trigrams
BLOCK_BYTES = 3 << 19  # text labelled at once; each byte takes some 60 bytes of memory

# First code points of the main ranges of each script's letters, and the ends.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)], "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)], "arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)], "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x9FFF), (0x20000, 0x2FFFF)],
}


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """The lower-case form of every code point that is a letter, 0 for others; and its script's number from 1."""
    size = sys.maxunicode + 1
    lower = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(size))), np.uint32, size)
    script = np.zeros(size, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    return lower, script


@dataclass
class Words:
    """The words (runs of letters) of a block of texts."""

    starts: np.ndarray  # in the code points of all texts, each followed by a zero
    lengths: np.ndarray
    per_text: np.ndarray
    slots: np.ndarray  # hashed trigram around each letter
    scripts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        lower, script = _letters()
        points = np.frombuffer("".join(t + "\0" for t in ["", *texts]).encode("utf-32-le", "surrogatepass"), "<u4")
        folded = lower[points]
        letter = folded > 0
        edges = np.flatnonzero(np.diff(letter.astype(np.int8)))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        at = np.flatnonzero(letter)
        mixed = folded[at - 1] * np.uint32(0x9E3779B1) + folded[at] * np.uint32(0x85EBCA77) + folded[at + 1] * np.uint32(0xC2B2AE3D)
        per_text = np.diff(np.searchsorted(starts, text_starts))
        return cls(starts, ends - starts, per_text, (mixed ^ (mixed >> np.uint32(15))) % np.uint32(SLOTS), script[points[starts]], text_starts[:-1])


@dataclass
class LanguageModel:
    """Log likelihoods of trigrams per language, and which scripts each language is written in."""

    languages: list[str]
    weights: np.ndarray  # slots by languages
    written: np.ndarray  # scripts by languages

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        first = np.cumsum(words.lengths) - words.lengths
        scores = np.add.reduceat(self.weights[words.slots], first, axis=0)
        allowed = self.written[words.scripts]
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores, -1e6).astype(np.float32)


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best sequence of labels for each of many texts at once; `scores` has their words one after another."""
    order = np.argsort(-lengths, kind="stable")
    starts, ordered = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(ordered[0]) if len(ordered) else 0
    live = np.searchsorted(-ordered, -np.arange(steps), side="left")  # texts with more words than each step
    path = np.zeros(len(scores), np.int64)
    if not steps:
        return path
    labels = np.arange(scores.shape[1], dtype=np.int8 if scores.shape[1] < 128 else np.int32)
    came = np.zeros(scores.shape, labels.dtype)
    value = scores[starts[: live[0]]].copy()
    for step in range(1, steps):
        now = value[: live[step]]
        top = now.argmax(1)
        jump = now.max(1, keepdims=True) - penalty
        at = starts[: live[step]] + step
        came[at] = np.where(now >= jump, labels, top[:, None])
        now[:] = np.maximum(now, jump) + scores[at]
    label = value.argmax(1)
    for step in range(steps - 1, -1, -1):
        at = starts[: live[step]] + step
        path[at] = label[: live[step]]
        label[: live[step]] = came[at, path[at]]
    return path


def fit_languages(df: DataFrame, text_col: str = "text", label_col: str = "lang", rows: int = FIT_ROWS) -> LanguageModel:
    """Fit a model on whole labelled texts: all, or an even sample by text hash of about `rows` of them."""
    known = df.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1.0))

    def count(batches):
        for batch in batches:
            for block in text_blocks(batch, limit=BLOCK_BYTES):
                labels = np.array(block.column("label").to_pylist())
                words = Words.of(block.column("text").to_pylist())
                owner = np.repeat(np.repeat(labels, words.per_text), words.lengths)
                for label in np.unique(labels).tolist():
                    mine = np.bincount(words.slots[owner == label], minlength=SLOTS)
                    written = np.bincount(words.scripts[np.repeat(labels, words.per_text) == label], minlength=len(SCRIPTS) + 1)
                    both = np.concatenate((mine, written))
                    at = np.flatnonzero(both)
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at), pa.array(both[at])], names=["label", "slot", "n"])

    counts = sample.mapInArrow(count, "label string, slot bigint, n bigint").groupBy("label", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["label"].to_pylist()))
    table = np.zeros((SLOTS + len(SCRIPTS) + 1, len(languages)))
    if languages:
        table[counts["slot"].to_numpy(), np.searchsorted(languages, counts["label"].to_pylist())] = counts["n"].to_numpy()
    seen, scripts = table[:SLOTS], table[SLOTS:]
    likely = np.log((seen + 0.1) / (seen.sum(0) + 0.1 * SLOTS))
    return LanguageModel(languages, likely.astype(np.float32), scripts >= 0.01 * np.maximum(scripts.sum(0), 1))


def label_languages(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The main language of every row's whole text, and the spans of each language.

    Returns `id_col`, `lang_pred`, `score` (the share of letters in that
    language) and `language_spans` (start and end in code points, language).
    A text without letters, a null one, and any text under a model without
    languages gets `und`, a score of 0 and no spans.
    """
    span = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})

    def label(batches):
        for batch in batches:
            for block in text_blocks(batch, limit=BLOCK_BYTES):
                words = Words.of([t or "" for t in block.column("text").to_pylist()])
                found = _labels(words, model, penalty)
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.list_(span))],
                    names=[id_col, "lang_pred", "score", "language_spans"],
                )

    rows = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    spans = "array<struct<start: bigint, end: bigint, lang: string>>"
    return rows.mapInArrow(label, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, lang_pred string, score double, language_spans {spans}")


def keep_known_languages(df: DataFrame, model: LanguageModel, text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """The rows whose text has words, with a null label replaced by the text's main language.

    A model without languages leaves such labels null. Other columns stay as they are.
    """

    def keep(batches):
        for batch in batches:
            for block in text_blocks(batch, text_col, BLOCK_BYTES):
                words = Words.of([t or "" for t in block.column(text_col).to_pylist()])
                if model.languages:
                    at = block.schema.get_field_index(label_col)
                    found = pa.array([lang for lang, _, _ in _labels(words, model, SWITCH_PENALTY)], block.schema.field(at).type)
                    block = block.set_column(at, block.schema.field(at), pc.coalesce(block.column(at), found))
                yield block.filter(pa.array(words.per_text > 0))

    return df.mapInArrow(keep, df.schema)


def _labels(words: Words, model: LanguageModel, penalty: float) -> list[tuple[str, float, list[dict]]]:
    path = best_path(model.word_scores(words), words.per_text, penalty) if model.languages else np.zeros(len(words.starts), np.int64)
    owner = np.repeat(np.arange(len(words.per_text)), words.per_text)
    letters = np.zeros((len(words.per_text), max(1, len(model.languages))))
    np.add.at(letters, (owner, path), words.lengths)
    main, total = letters.argmax(1), letters.sum(1)
    turns = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (path[1:] != path[:-1])))) if len(owner) else owner
    lasts = np.append(turns[1:], len(owner))[: len(turns)] - 1
    spans: list[list[dict]] = [[] for _ in words.per_text]
    if model.languages:
        offset = words.text_starts[owner[turns]]
        for text, start, end, lang in zip(owner[turns], words.starts[turns] - offset, (words.starts + words.lengths)[lasts] - offset, path[turns]):
            spans[text].append({"start": int(start), "end": int(end), "lang": model.languages[lang]})
    return [
        (model.languages[m], float(row[m] / n), own) if n and model.languages else (UNKNOWN, 0.0, [])
        for m, n, row, own in zip(main, total, letters, spans)
    ]

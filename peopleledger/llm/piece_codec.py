"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The symbols of all distinct words lie in one flat array. Each round finds the
best-ranked pair of every word, merges it in all words at once, and leaves out
the words in which no pair is left.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopleledger.llm.arrow_text import text_blocks
from peopleledger.llm.word_cache import WordCache

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_NO_PAIR = np.iinfo(np.int32).max

# A broken byte sequence decodes to one replacement character per byte.
codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size, self.bos, self.eos, self.unk = model.get_piece_size(), model.bos_id(), model.eos_id(), model.unk_id()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        self._byte_ids = np.full(256, self.unk, np.uint32)
        self._bytes: list[bytes] = []
        ids: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self._byte_ids[int(piece[3:5], 16)] = i
                self._bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self._bytes.append(b"")
            elif model.is_unknown(i):
                self._bytes.append(" ⁇ ".encode())
            else:
                ids[piece] = i
                self._bytes.append(piece.replace(SPACE, " ").encode())
        self._chars = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self._spaced = {i for piece, i in ids.items() if piece[0] == SPACE}  # a text's first loses its space
        ranks = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}
        pairs = sorted(
            (ids[piece[:k]] * self.size + ids[piece[k:]], i, ranks[model.get_score(i)])
            for piece, i in ids.items() for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids
        )
        self._pairs, self._merged, self._ranks = (np.array(x, np.int64) for x in zip(*pairs))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        begin, end = np.uint32(self.bos).tobytes(), np.uint32(self.eos).tobytes()
        words = (_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts)
        return [begin + ids + end for ids in self._cache.encode(words)]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        ids = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace_each_byte")
        first = next((i for i in ids if self._bytes[i]), self.unk)
        return text[1:] if first in self._spaced else text

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; unknown characters are negative and never merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        known = (self._pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self._ranks[at], _NO_PAIR), self._merged[at]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        distinct, where = np.unique(points, return_inverse=True)
        symbols = np.array([self._chars.get(c, -1 - c) for c in distinct.tolist()], np.int64)[where]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        state = np.stack((symbols, owner, *self._pairs_at(symbols, owner, np.arange(len(symbols)))))
        done = []
        while state.shape[1]:
            state, ended = self._merge_round(state)
            done.append(state[:2, ended])
            state = state[:, ~ended]
        symbols, owner = np.concatenate(done, axis=1) if done else (symbols, owner)
        order = np.argsort(owner, kind="stable")
        return self._packed(symbols[order], owner[order], len(words))

    def _pairs_at(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pairs that start at some symbols; none starts at a word's last."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self._look_up(symbols[at], symbols[after])
        return np.where((owner[at] == owner[after]) & (at < after), rank, _NO_PAIR), merged

    def _merge_round(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best pair of every word; also tells which symbols belong to words without a pair left.

        The rows of `state` are symbols, their words, and the rank and merged
        id of the pair that starts at each symbol.
        """
        symbols, owner, rank, merged = state
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        lengths = np.diff(np.append(starts, len(symbols)))
        best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        ended = best == _NO_PAIR
        hits = np.flatnonzero((rank == best) & ~ended)
        if not len(hits):
            return state, ended
        leading = np.concatenate(([True], owner[hits[1:]] != owner[hits[:-1]]))
        if not leading.all():
            leading |= self._safe(hits, leading, symbols, owner, rank, merged)
        take = hits[leading]
        symbols[take] = merged[take]
        keep = np.ones(len(symbols), bool)
        keep[take + 1] = False
        state, ended = state[:, keep], ended[keep]
        take -= np.arange(len(take))  # where the merged symbols are now
        changed = np.concatenate((take, np.maximum(take - 1, 0)))
        state[2:, changed] = self._pairs_at(state[0], state[1], changed)
        return state, ended

    def _safe(self, hits, leading, symbols, owner, rank, merged) -> np.ndarray:
        """Hits after a word's first that may merge in the same round.

        Merging one by one gives the same result if the hits are of one pair,
        do not overlap, and no pair that a merge creates is ranked before them.
        """
        group = np.cumsum(leading) - 1
        first = hits[leading][group]
        run = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(hits) > 1)), np.arange(len(hits)), 0))
        apart = (np.arange(len(hits)) - run) % 2 == 0
        piece, last = merged[hits], len(symbols) - 1
        before, after = np.maximum(hits - 1, 0), np.minimum(hits + 2, last)
        upset = merged[hits] != merged[first]
        for left, right, near in ((symbols[before], piece, before), (piece, symbols[after], after), (piece, piece, hits)):
            upset |= (self._look_up(left, right)[0] <= rank[hits]) & (owner[near] == owner[hits])
        calm = np.bincount(group, upset, minlength=group[-1] + 1)[group] == 0
        return apart & calm

    def _packed(self, symbols: np.ndarray, owner: np.ndarray, words: int) -> list[bytes]:
        """Packed ids of each word, with the bytes of characters that no piece has."""
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            raw = [chr(-1 - c).encode() for c in symbols[unknown].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(x) for x in raw]
            spread = np.repeat(symbols, sizes)
            spread[spread < 0] = self._byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
            symbols, owner = spread, np.repeat(owner, sizes)
        flat = symbols.astype("<u4").tobytes()
        ends = (4 * np.searchsorted(owner, np.arange(1, words + 1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    """The codec of a model file, made once in each Python worker."""
    return PieceCodec(model_file)


def encode_texts(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and decoded text of every row's whole text.

    Returns `id_col`, `ids` (binary, little-endian unsigned 32-bit integers
    with begin and end ids) and `decoded`. A null text counts as empty; rows
    with equal ids each keep their own result; other columns are left out.
    """

    def encode(batches):
        codec = piece_codec(model_file)
        for batch in batches:
            for block in text_blocks(batch):
                ids = codec.encode([t or "" for t in block.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                    names=[id_col, "ids", "decoded"],
                )

    rows = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, ids binary, decoded string")

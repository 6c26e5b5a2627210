"""Token ids of a corpus as binary shards with keyed access.

A store is a Parquet dataset with one row per shard. A shard holds the raw ids
of consecutive documents and a minimal perfect hash index: a key's slot gives
where its ids start in the shard, how many there are, and a fingerprint of the
key that tells a document from a key that is not there. Shards follow the order
of the keys, so a reader of few keys only fetches the shards that span them.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from peopleledger.llm.arrow_text import text_blocks, text_bytes
from peopleledger.llm.perfect_hash import PerfectHash
from peopleledger.llm.shingles import mix
from peopleledger.sources.storage import write_table

SHARD_TOKENS = 1 << 20
WORDS_KEPT = 600_000  # words whose ids one Python worker remembers
BLOCK_BYTES = 8 << 20  # text encoded at once; equal words in it are looked up once
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"  # contractions, words, digits, and marks
_LATIN_END = "\u0250"  # letters before it are each one character, and do not combine
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}  # how the model writes bytes that are not printable
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32  # white space is all one
_CODES = {2: "H", 4: "I"}  # array types by width

SHARD_SCHEMA = pa.schema({
    "part": pa.int32(), "shard": pa.int32(),  # shards in order of the keys
    "first_key": pa.int64(), "last_key": pa.int64(), "n_tokens": pa.int64(),
    "width": pa.int32(), "payload": pa.binary(),  # ids as little-endian unsigned integers of `width` bytes
    "keys": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()),  # in the order of the payload
    "level_sizes": pa.binary(), "level_bits": pa.binary(),  # the perfect hash
    "slot_marks": pa.binary(), "slot_starts": pa.binary(), "slot_lengths": pa.binary(),  # unsigned 32-bit, by slot
})
SHARD_COLUMNS = (
    "part int, shard int, first_key bigint, last_key bigint, n_tokens bigint, width int, payload binary, keys array<bigint>, "
    "lengths array<int>, level_sizes binary, level_bits binary, slot_marks binary, slot_starts binary, slot_lengths binary"
)


def _word_breaks(pattern: str) -> tuple[np.ndarray, np.ndarray]:
    """Whether a word ends between two bytes, for each pair as a little-endian integer: by white space alone, and by `pattern` too.

    Only breaks that hold in any surroundings count. An apostrophe may open a
    contraction, and letters outside ASCII may combine with their neighbours.
    """
    space, letter, digit, mark = (np.zeros(256, bool) for _ in range(4))
    space[[9, 10, 11, 12, 13, 32]] = letter[65:91] = letter[97:123] = digit[48:58] = True
    mark[:128] = ~(space | letter | digit)[:128]
    mark[ord("'")] = False
    after, before = np.divmod(np.arange(1 << 16), 256)
    spaced = ~space[before] & space[after]
    if pattern != _PATTERN:
        return spaced, spaced
    plain = letter | digit | mark
    apart = (letter[before] != letter[after]) | digit[before]
    return spaced, spaced | (plain[before] & plain[after] & apart)


class WordEncoder:
    """Ids of whole texts, joined from the ids of their words, which are remembered.

    The tokenizer must drop white space, lower-case its text and split it by a
    pattern. Texts are cut into words, and equal words of a block found, by
    vectorised code. Each distinct word is encoded once: plain ones by the
    tokenizer's model alone, others by the whole tokenizer.

    Words are kept in two generations. When the younger is full it becomes the
    older, whose words are dropped unless they turn up again before the next change.
    """

    def __init__(self, tokenizer: Tokenizer, kept: int = WORDS_KEPT):
        settings = json.loads(tokenizer.to_str())
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._spaced, self._breaks = _word_breaks(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._kept = kept
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, each with the white space before it, and the n + 1 places where the texts' words start."""
        data, offsets = text_bytes(texts)
        data = np.append(data, np.uint8(32))
        pairs = np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
        ends = self._breaks[pairs]
        accented = np.flatnonzero(data[:-2] == 0xC3) + 1  # the second bytes of À to ÿ
        accented = accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]  # but not of × and ÷
        ends[accented] = self._breaks[ord("a") + 256 * data[accented + 1].astype(np.int64)]
        # A capital may combine with what follows it in another way than its small letter.
        lower = np.where(data[1:] < 128, _LOWER[data[:-1]], data[:-1])
        for content in self._added:
            for i in np.flatnonzero(pc.match_substring(texts, content, ignore_case=True).fill_null(False)).tolist():
                span = slice(offsets[i], offsets[i + 1])
                ends[span], lower[span] = self._spaced[pairs[span]], data[span]
        starts = np.concatenate(([True], ends))
        starts[offsets] = True
        starts = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(lower))
        return words, np.searchsorted(starts, offsets)

    def _ids(self, words: list[str]) -> list[bytes]:
        """The packed ids of distinct words."""
        found = list(map(self._young.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self._young) + len(missing) > self._kept // 2:
            self._young, self._old = dict(compress(zip(words, found), found)), self._young
        code, tokenize, whole = _CODES[self.width], self._model.tokenize, []
        for i in missing:
            word = words[i]
            if (ids := self._old.get(word)) is None:
                plain = word.lstrip(" ").lower()
                if not plain.isalpha() or self._breaks is self._spaced or not (plain.isascii() or max(plain) < _LATIN_END):
                    whole.append(i)
                    continue
                if not plain.isascii():
                    plain = plain.encode().decode("latin-1").translate(_BYTE_SIGNS)
                ids = array(code, [token.id for token in tokenize(plain)]).tobytes()
            found[i] = self._young[word] = ids
        for i, encoded in zip(whole, self._tokenizer.encode_batch_fast([words[i] for i in whole], add_special_tokens=False)):
            found[i] = self._young[words[i]] = array(code, encoded.ids).tobytes()
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, packed as little-endian integers of `width` bytes; a null text has none."""
        words, places = self._split(texts)
        words = words.dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        _, offsets, packed = ids.buffers()
        offsets = np.frombuffer(offsets, np.int64)[places] if len(ids) else np.zeros(len(places), np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), packed])


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> tuple[WordEncoder, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    encoder = WordEncoder(Tokenizer.from_file(file))
    return encoder, encoder.width


def with_token_counts(df: DataFrame, tokenizer_file: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """Add the number of ids of each whole text, 0 for a null one; a column named `out_col` is replaced."""
    df = df.drop(out_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, width = _tokenizer(tokenizer_file)
        for batch in batches:
            for block in text_blocks(batch, text_col, BLOCK_BYTES):
                ids = cache.encode(block.column(text_col))
                yield block.append_column(out_col, pc.divide(pc.binary_length(ids), width))

    return df.mapInArrow(count, StructType([*df.schema.fields, StructField(out_col, LongType())]))


def _mark(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) >> np.uint64(32)).astype("<u4")


def _shard(part: int, number: int, width: int, rows: list[tuple[int | None, bytes]]) -> dict:
    lengths = np.array([len(ids) // width for _, ids in rows], np.int64)
    starts = np.cumsum(lengths) - lengths
    at = [i for i, (key, _) in enumerate(rows) if key is not None]
    keys, first = np.unique(np.array([rows[i][0] for i in at], np.int64), return_index=True)
    where = np.array(at, np.int64)[first]
    index = PerfectHash.build(keys)
    slots = index.slots(keys)
    by_slot = np.empty((3, len(keys)), "<u4")
    by_slot[:, slots] = _mark(keys), starts[where], lengths[where]
    return {
        "part": part, "shard": number, "first_key": int(keys[0]) if len(keys) else None, "last_key": int(keys[-1]) if len(keys) else None,
        "n_tokens": int(lengths.sum()), "width": width, "payload": b"".join(ids for _, ids in rows),
        "keys": [key for key, _ in rows], "lengths": lengths, "level_sizes": index.sizes.tobytes(), "level_bits": index.words.tobytes(),
        "slot_marks": by_slot[0].tobytes(), "slot_starts": by_slot[1].tobytes(), "slot_lengths": by_slot[2].tobytes(),
    }


def write_token_store(df: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every row's whole text and write the ids to `path`, ordered by `id_col` (an integer).

    Each text is followed by `end_id`; a null or empty text has only that. Of
    rows with the same key the shards hold all, and keyed access finds one of
    them. Rows with a null key come first and are reached by scanning only.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, width = _tokenizer(tokenizer_file)
        end = int(end_id).to_bytes(width, "little")
        part, number, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_shard(part, number, width, rows)], schema=SHARD_SCHEMA)

        for batch in batches:
            for block in text_blocks(batch, limit=BLOCK_BYTES):
                for key, ids in zip(block.column("key").to_pylist(), cache.encode(block.column("text")).to_pylist()):
                    if rows and size + len(ids) + width > SHARD_TOKENS * width:
                        yield shard()
                        number, rows, size = number + 1, [], 0
                    rows.append((key, ids + end))
                    size += len(ids) + width
        if rows:
            yield shard()

    texts = df.select(F.col(id_col).cast("bigint").alias("key"), F.col(text_col).alias("text"))
    write_table(texts.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(pack, SHARD_COLUMNS), path)


def _find(shard: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each key is in a shard, and where its ids start and end."""
    index = PerfectHash(np.frombuffer(shard["level_sizes"], np.int64), np.frombuffer(shard["level_bits"], "<u8"))
    marks, starts, lengths = (np.frombuffer(shard[c], "<u4").astype(np.int64) for c in ("slot_marks", "slot_starts", "slot_lengths"))
    slots = index.slots(keys)
    if not len(marks):
        return np.zeros(len(keys), bool), slots, slots
    known = (slots >= 0) & (marks[slots] == _mark(keys))
    return known, starts[slots], starts[slots] + lengths[slots]


def read_documents(spark: SparkSession, path: str, keys: Sequence[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key; keys that are not stored are left out."""
    wanted = np.unique(np.array(keys, np.int64))
    spans = F.lit(False)
    for key in wanted.tolist():
        spans = spans | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
    found = {}
    for row in spark.read.parquet(path).where(spans).drop("keys", "lengths").toLocalIterator():
        ids = np.frombuffer(row["payload"], f"<u{row['width']}")
        for key, known, start, end in zip(wanted.tolist(), *_find(row.asDict(), wanted)):
            if known:
                found[key] = ids[start:end]
    return found


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: per document its key, global start, number of ids, and their checksum.

    Returns `key`, `start` (ids of all documents before it), `n_tokens` and
    `ids_crc32` (of the ids as little-endian unsigned 32-bit integers). Each
    document is found through its shard's index; rows that repeat a key or
    have none are read in place.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name not in ("keys", "lengths")}
                ids = np.frombuffer(shard["payload"], f"<u{shard['width']}").astype("<u4")
                keys, lengths = batch.column("keys")[i].values, batch.column("lengths")[i].values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                values = keys.fill_null(0).to_numpy()
                known, first, last = _find(shard, values)
                once = known & keys.is_valid().to_numpy(zero_copy_only=False) & np.isin(first, starts)
                once[1:] &= values[1:] != values[:-1]
                starts, ends = np.where(once, first, starts), np.where(once, last, ends)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(np.full(len(keys), shard["part"], np.int32)), pa.array(np.full(len(keys), shard["shard"], np.int32)),
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["key", "part", "shard", "at", "n_tokens", "ids_crc32"],
                )

    store = spark.read.parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one narrow row per shard
    offsets = store.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    columns = "key bigint, part int, shard int, at bigint, n_tokens bigint, ids_crc32 bigint"
    found = store.drop("first_key", "last_key", "n_tokens").mapInArrow(digest, columns)
    return found.join(offsets, ["part", "shard"]).select("key", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")

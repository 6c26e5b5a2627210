"""Find and remove byte strings that occur more than once in a corpus.

A suffix array sorts all suffixes and sees repeats side by side. Sorting whole
suffixes of a large corpus moves many times its size, so this follows the
blockwise construction: a cover sample of the suffixes is ranked first, suffixes
are then settled one bucket at a time, and long ties are decided by rank.

The sample is a cover: any two equal strings of `LENGTH` bytes hold a sampled
position at the same place, since each string samples the 50-byte gram with the
least hash in it. Consecutive strings with the same sampled position form a run,
and the position's gram is the run's bucket. Ranks are 64-bit hashes, because only
equality matters here. Runs that are equal as a whole are settled at once. Where
a bucket holds several different runs, one of each is cut finer and compared
again, down to single strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopleledger.llm.arrow_text import text_blocks, text_bytes
from peopleledger.llm.shingles import mix
from peopleledger.sources.storage import write_table
from peopleledger.workspace import clear_run_dir, new_run_dir

LENGTH = 200
GRAM = 50
STEPS = (16, 1)  # strings per part at each finer comparison
PIECE_BYTES = 1 << 20  # hashed at once; a longer text is cut into overlapping pieces

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(9).integers(0, 2**64, 256, dtype=np.uint64)


@cache
def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE_BYTES + LENGTH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class _Hasher:
    """Hashes of any substrings of a piece, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE)[: len(data)])))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _powers(pow(_BASE, -1, 2**64))[starts])


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share a sampled position: start, strings, position, bucket and hash of each."""
    span = LENGTH - GRAM + 1
    total = len(data) - LENGTH + 1
    if total <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashed = _Hasher(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashed(at, at + GRAM)
    ranked = np.full(-(-len(grams) // span) * span, 2**64 - 1, np.uint64)
    ranked[: len(grams)] = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)  # the first of equal ones wins
    rows = ranked.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    sampled = (np.minimum(behind[:total], ahead[span - 1 : span - 1 + total]) & np.uint64(2**32 - 1)).astype(np.int64)
    inside = np.zeros(total + 1, np.int64)  # strings must not cross into the next text
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    turn = np.concatenate(([True], (sampled[1:] != sampled[:-1]) | ~inside[:-1]))
    firsts = np.flatnonzero(turn & inside)
    lasts = np.flatnonzero(np.concatenate((turn[1:] | ~inside[1:], [True])) & inside)
    where = sampled[firsts]
    return firsts, lasts - firsts + 1, where, grams[where].view(np.int64), hashed(firsts, lasts + LENGTH).view(np.int64)


_NO_ID = -(2**63)
_KEY = ["id", "mark"]  # of a row; the mark tells texts apart that share an id
_RUN = "id bigint, mark int, run int, at int, n int, anchor int, bucket bigint, whole bigint"
_RUN_NAMES = ["id", "mark", "run", "at", "n", "anchor", "bucket", "whole"]


def _run_batch(keys: list[pa.Array], *columns: np.ndarray) -> pa.RecordBatch:
    numbers = [pa.array(c, pa.int32()) for c in columns[:4]]
    return pa.RecordBatch.from_arrays([*keys, *numbers, *map(pa.array, columns[4:])], names=_RUN_NAMES)


def _first_runs(batches):
    for batch in batches:
        for block in text_blocks(batch, limit=PIECE_BYTES):
            data, offsets = text_bytes(block.column("text"))
            for shift in range(0, max(1, len(data) - LENGTH + 1), PIECE_BYTES):
                piece = data[shift : shift + PIECE_BYTES + LENGTH - 1]
                bounds = offsets if len(offsets) > 2 else np.array([0, len(piece)])
                first, n, anchor, bucket, whole = _runs(piece, bounds)
                row = np.searchsorted(bounds, first, side="right") - 1
                shifted = first - bounds[row] + shift
                keys = [block.column(k).take(pa.array(row)) for k in _KEY]
                yield _run_batch(keys, shifted, shifted, n, anchor - bounds[row] + shift, bucket, whole)


def _cut(step: int):
    """Cut runs into parts of up to `step` strings, aligned to the sampled position, with the bytes they all hold as bucket."""

    def cut(batches):
        for batch in batches:
            for block in text_blocks(batch, "bytes", limit=PIECE_BYTES // 4):
                run, at, n, anchor = (block.column(c).to_numpy().astype(np.int64) for c in ("run", "at", "n", "anchor"))
                data = np.frombuffer(b"".join(block.column("bytes").to_pylist()), np.uint8)
                sizes = pc.binary_length(block.column("bytes")).to_numpy().astype(np.int64)
                base = np.cumsum(sizes) - sizes - run  # from places in the text to places in `data`
                row = np.repeat(np.arange(len(at)), n)
                start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + at[row]
                part = (anchor[row] - start) // step
                turn = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (part[1:] != part[:-1]))))
                row, start, part = row[turn], start[turn], part[turn]
                count = np.diff(np.append(turn, n.sum()))
                hashed = _Hasher(data)
                first = base[row] + start
                held = base[row] + anchor[row] - part * step
                bucket = mix(hashed(held, held - step + 1 + LENGTH) ^ part.astype(np.uint64))
                whole = hashed(first, first + count - 1 + LENGTH)
                keys = [block.column(k).take(pa.array(row)) for k in _KEY]
                yield _run_batch(keys, run[row], start, count, anchor[row], bucket.view(np.int64), whole.view(np.int64))

    return cut


def _texts_of_runs(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            data = (batch.column("text")[i].as_py() or "").encode()
            runs = batch.column("runs")[i].values.flatten()
            at, n = runs[0].to_pylist(), runs[1].to_pylist()
            cuts = pa.array([data[a : a + k - 1 + LENGTH] for a, k in zip(at, n)], pa.binary())
            keys = [pa.array([batch.column(k)[i].as_py()] * len(at), batch.schema.field(k).type) for k in _KEY]
            yield pa.RecordBatch.from_arrays([*keys, runs[0], runs[0], runs[1], runs[2], cuts], names=[*_KEY, "run", "at", "n", "anchor", "bytes"])


def _settle(runs: DataFrame, saved: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Runs that occur again as a whole, and one of each kind from the buckets with several kinds.

    Counts are written before they are joined, so that a join can split the runs
    of a very common passage over many tasks.
    """
    runs = saved(runs, "runs")
    buckets = saved(runs.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1").select("bucket"), "buckets")
    shared = saved(runs.join(buckets, "bucket"), "shared")
    one = F.min(F.struct(*_KEY, "run", "at", "n", "anchor")).alias("one")
    kinds = saved(shared.groupBy("bucket", "whole").agg(F.count("*").alias("copies"), one), "kinds")
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds")).where("kinds > 1").select("bucket")
    again = shared.join(kinds.where("copies > 1").select("bucket", "whole"), ["bucket", "whole"]).select(*_KEY, "at", "n")
    return saved(again, "again"), kinds.join(mixed, "bucket").select("one.*")


def _remove(batches):
    for batch in (block for batch in batches for block in text_blocks(batch)):
        kept, removed, spans = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs")):
            data = (text or "").encode()
            parts, at, gone, count = [], 0, 0, 0
            if runs.is_valid:
                starts, n = (x.to_numpy().astype(np.int64) for x in runs.values.flatten())
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate((starts + n - 1 + LENGTH)[order])
                fresh = np.concatenate(([True], starts[1:] > ends[:-1]))
                for start, end in zip(starts[fresh].tolist(), ends[np.append(np.flatnonzero(fresh)[1:] - 1, len(ends) - 1)].tolist()):
                    parts.append(data[at:start])
                    at, gone, count = end, gone + end - start, count + 1
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gone)
            spans.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), batch.column("carried"),
             pa.array([k.decode(errors="ignore") for k in kept], pa.string())],
            names=["id", "kept", "n_removed", "n_spans", "carried", "kept_text"],
        )


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a string of 200 bytes that also starts elsewhere, in the same text or another.

    Returns `id_col`, `kept` (the remaining UTF-8 bytes, which a cut may leave
    with part of a character), `kept_text` (without such parts), `n_removed` (bytes) and `n_spans` (maximal
    removed runs), then the columns named in `carry`. A null text counts as empty. Repeated rows are copies of each
    other, so their long texts go from all of them.
    """
    spark = df.sparkSession
    path, firsts, result = (new_run_dir(spark, name) for name in ("repeated_passages", "runs_of_all_texts", "repeated_spans"))

    def saved(level: str, rows: DataFrame, name: str) -> DataFrame:
        at = firsts if (level, name) == ("texts", "runs") else f"{path}/{level}/{name}"
        write_table(rows, at)
        return spark.read.parquet(at)

    carried = F.struct(F.lit(0).alias("__none"), *carry).alias("carried")
    texts = df.select(F.col(id_col).cast("bigint").alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"), carried)
    texts = texts.fillna({"id": _NO_ID})
    again, mixed = _settle(texts.select(*_KEY, "text").mapInArrow(_first_runs, _RUN), partial(saved, "texts"))
    found = [again]
    clear_run_dir(spark, firsts)  # the largest table; what occurs twice has been copied from it
    wanted = mixed.groupBy(_KEY).agg(F.collect_list(F.struct("at", "n", "anchor")).alias("runs"))
    run_texts = f"{_RUN.split(', bucket')[0]}, bytes binary"
    open_runs = texts.join(wanted, _KEY).select(*_KEY, "text", "runs").mapInArrow(_texts_of_runs, run_texts)
    open_runs = saved("texts", open_runs.dropDuplicates([*_KEY, "run"]), "open")
    parts = open_runs
    for step in STEPS:
        again, mixed = _settle(parts.mapInArrow(_cut(step), _RUN), partial(saved, f"parts_{step}"))
        found.append(again)
        parts = mixed.join(open_runs.select(*_KEY, "run", "bytes"), [*_KEY, "run"])
    write_table(reduce(DataFrame.union, found).groupBy(_KEY).agg(F.collect_list(F.struct("at", "n")).alias("runs")), result)
    clear_run_dir(spark, path)
    spans = spark.read.parquet(result)
    rows = texts.join(spans, _KEY, "left").select("id", "text", "runs", "carried")
    kind = rows.schema["carried"].dataType.simpleString()
    cut = rows.mapInArrow(_remove, f"id bigint, kept binary, n_removed bigint, n_spans bigint, carried {kind}, kept_text string")
    given = F.nullif("id", F.lit(_NO_ID)).alias(id_col)
    return cut.select(given, "kept", "kept_text", "n_removed", "n_spans", *(F.col("carried")[c].alias(c) for c in carry))

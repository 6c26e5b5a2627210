"""Order MinHash: document fingerprints that are sensitive to edit distance.

The words of a text give k-mers, numbered so that repeated ones differ. Each of
`BINS` equal ranges of hash values selects its smallest k-mers; hashed together
in text order they form one part of the fingerprint. Two texts share a part if
they have the same k-mers there in the same order, so moved text counts as a
change. Everything is a column expression.

A selected k-mer is one 64-bit integer: its hash above, its position in the
text in the lowest bits, so that sorting and comparing need no structures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER_WORDS = 2
BIN_BITS = 6  # 64 bins
CHOSEN = 2  # k-mers per bin
PIECE_CHARS = 16  # longer words, such as text without spaces, count as several
POSITION_BITS = 24  # later words share the last position

_LAST = (1 << POSITION_BITS) - 1


def _placed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_LAST)).bitwiseOR(F.least(position, F.lit(_LAST)).cast("bigint"))


def _hash(placed: Column) -> Column:
    return F.shiftright(placed, POSITION_BITS)


def _bin(placed: Column) -> Column:
    return F.shiftright(placed, 64 - BIN_BITS)


def with_order_minhash(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the fingerprint of `text_col` as an array of its parts (bigint), replacing `out_col` if it is there.

    Equal texts have equal fingerprints. A null text, an empty one and one of
    white space only have no parts.
    """
    steps = [f"__{out_col}_{i}" for i in range(4)]
    words, placed, runs, numbered = steps
    pieces = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(rf"\S{{1,{PIECE_CHARS}}}"), F.lit(0))
    df = df.withColumn(words, F.transform(pieces, lambda w: F.xxhash64(w)))
    df = df.withColumn(placed, F.sort_array(F.transform(
        words, lambda w, i: _placed(F.xxhash64(w, *(F.get(F.col(words), i + k) for k in range(1, KMER_WORDS))), i),
    )))
    # Equal k-mers stand together now; a run's start tells how often its k-mer came before.
    starts = F.filter(F.transform(placed, lambda x, i: F.when((i == 0) | (_hash(x) != _hash(F.get(F.col(placed), i - 1))), i)), lambda i: i.isNotNull())
    df = df.withColumn(runs, F.concat(starts, F.array(F.size(placed))))
    df = df.withColumn(numbered, F.sort_array(F.flatten(F.transform(
        F.slice(runs, 1, F.size(runs) - 1),
        lambda start, run: F.transform(
            F.slice(F.col(placed), start + 1, F.get(F.col(runs), run + 1) - start),
            lambda x, before: _placed(F.xxhash64(_hash(x), before), x.bitwiseAND(F.lit(_LAST))),
        ),
    ))))
    chosen = F.filter(numbered, lambda x, i: (i < CHOSEN) | (_bin(F.get(F.col(numbered), i - CHOSEN)) != _bin(x)))
    df = df.withColumn(numbered, chosen)
    parts = F.transform(numbered, lambda x, i: F.when((i == 0) | (_bin(F.get(F.col(numbered), i - 1)) != _bin(x)), _part(x, F.get(F.col(numbered), i + 1))))
    return df.withColumn(out_col, F.filter(parts, lambda p: p.isNotNull())).drop(*steps)


def _part(first: Column, second: Column) -> Column:
    """A bin's number and the 32-bit hash of its k-mers in text order."""
    both = _bin(first) == _bin(second)
    ahead = first.bitwiseAND(F.lit(_LAST)) < second.bitwiseAND(F.lit(_LAST))
    ordered = F.when(~F.coalesce(both, F.lit(False)), F.xxhash64(_hash(first))).when(ahead, F.xxhash64(_hash(first), _hash(second))).otherwise(F.xxhash64(_hash(second), _hash(first)))
    number = _bin(first) + F.lit(1 << (BIN_BITS - 1))
    return F.shiftleft(number.cast("bigint"), 32).bitwiseOR(ordered.bitwiseAND(F.lit(0xFFFFFFFF)))


def likeness(left: Column, right: Column) -> Column:
    """The share of parts that two fingerprints have in common, 0 to 1; two without parts are alike."""
    most = F.greatest(F.size(left), F.size(right))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / most)


def as_text(fingerprint: Column) -> Column:
    """The parts in hexadecimal digits, joined by dashes."""
    return F.array_join(F.transform(fingerprint, lambda p: F.lower(F.hex(p))), "-")

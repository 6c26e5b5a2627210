"""A hash tree over the rows of a table, by which each row can be checked on its own.

Every row has a digest, its leaf. Leaves of a group, in the order of their ids,
are hashed two by two, level by level, into the group's root, and the roots of
all groups likewise into one. A row's proof is what it was hashed with on the
way up, so whoever knows the root can tell whether a single row was changed.

No leaf is sorted. Ids of each group form a bitmap, kept as its non-empty
words of 64 bits, which partial results merge into by OR. A directory holds the
number of ids before each word. A leaf's place is then its word's number plus
the bits set before its own. Places deal leaves out to arrays of slots, each
of which is reduced by up to `ROUNDS` levels at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peopleledger.llm.running_totals import with_total_before
from peopleledger.sources.storage import write_table
from peopleledger.workspace import new_run_dir

ROUNDS = 10  # levels reduced by one pass over the data; an array has two to this power of slots
BLOCK_BITS = 10  # two to this power of a bitmap's words have their counts summed together

_LEFT, _RIGHT = b"L", b"R"  # on which side a neighbour in a proof was hashed


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: of each column `-` if null, else its length in UTF-8 bytes, a colon and its value."""
    texts = (F.col(c).cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _group_key(group_col: str) -> Column:
    """Orders like the group's name, null first, and is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))


def _places(leaves: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The place of each leaf in its group, and the number and size of each group."""
    word = F.shiftright("id", 6)
    bit = F.expr("shiftleft(1L, int(id & 63))")
    words = leaves.groupBy("group", word.alias("word")).agg(F.bit_or(bit).alias("bits")).withColumn("ids", F.bit_count("bits").cast("bigint"))
    write_table(words.withColumn("block", F.shiftright("word", BLOCK_BITS)), f"{path}/words")
    words = leaves.sparkSession.read.parquet(f"{path}/words")

    blocks = with_total_before(words.groupBy("group", "block").agg(F.sum("ids").alias("ids")), ["group", "block"], "ids", f"{path}/blocks")
    groups = blocks.groupBy("group").agg(F.sum("ids").alias("size"), F.min("before").alias("first"))
    groups = with_total_before(groups.withColumn("one", F.lit(1)), ["group"], "one", f"{path}/groups").select("group", F.col("before").alias("tree"), "size", "first")
    starts = blocks.join(groups, "group").select("group", "block", "tree", "size", (F.col("before") - F.col("first")).alias("start"))
    inside = Window.partitionBy("group", "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    directory = words.withColumn("inside", F.coalesce(F.sum("ids").over(inside), F.lit(0))).join(starts, ["group", "block"])
    directory = directory.select("group", "word", "bits", "tree", "size", (F.col("start") + F.col("inside")).alias("before"))

    lower = F.bitwise_not(F.expr("shiftleft(-1L, int(id & 63))"))
    place = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))
    placed = leaves.withColumn("word", word).join(directory, ["group", "word"])
    return placed.select("group", "id", "leaf", "tree", "size", place.alias("place")), groups.select("group", "tree", "size")


def _reduce(rows: pa.Table, rounds: int) -> pa.Table:
    """Hash one array of slots up by some levels, or to the tree's root; each node gets its neighbours on the way."""
    place, height = rows["place"].to_numpy(), int(rows["height"][0].as_py())
    slot = place % (1 << rounds)
    level: list[bytes] = [b""] * len(slot)
    for at, digest in zip(slot.tolist(), rows["digest"].to_pylist()):
        level[at] = digest
    entries: list[bytes] = []
    wanted = []
    for k in range(min(height, rounds)):
        neighbour = (slot >> k) ^ 1
        wanted.append(np.where(neighbour < len(level), len(entries) + neighbour, -1))
        entries += [(_RIGHT if i % 2 else _LEFT) + digest for i, digest in enumerate(level)]
        level = [sha256("".join(d.hex() for d in level[i : i + 2]).encode()).digest() for i in range(0, len(level), 2)]
    entries.append(b"")  # where a node was alone
    index = np.stack(wanted, 1) if wanted else np.zeros((len(slot), 0), np.int64)
    index = np.where(index < 0, len(entries) - 1, index)
    offsets = pa.array(np.arange(len(slot) + 1) * index.shape[1], pa.int32())
    proofs = pa.ListArray.from_arrays(offsets, pa.array(entries, pa.binary()).take(pa.array(index.ravel())))
    top = pa.array([level[0] if at == 0 else None for at in slot.tolist()], pa.binary())
    return pa.table([rows["tree"], rows["place"], rows["height"], proofs, top], names=["tree", "place", "height", "proof", "top"])


def _prove(nodes: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The proof of every node in its tree, and every tree's root.

    `nodes` has `tree`, `place` (from 0, without gaps), `digest` and `size`, the
    number of nodes of the tree.
    """
    spark = nodes.sparkSession
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    rounds, array = ROUNDS, F.shiftright("place", ROUNDS)
    nodes = nodes.select("tree", "place", "digest", height.alias("height"))
    passes, roots = [], None
    for step in count():
        reduced = nodes.withColumn("array", array).groupBy("tree", "array").applyInArrow(
            lambda rows: _reduce(rows, rounds), "tree bigint, place bigint, height int, proof array<binary>, top binary")
        write_table(reduced, f"{path}/pass_{step}")
        passes.append(spark.read.parquet(f"{path}/pass_{step}"))
        tops = passes[-1].where("top is not null").select("tree", array.alias("place"), F.col("top").alias("digest"), (F.col("height") - rounds).alias("height"))
        done = tops.where("height <= 0").select("tree", F.col("digest").alias("root"))
        roots = done if roots is None else roots.union(done)
        nodes = tops.where("height > 0")
        if nodes.isEmpty():
            break
    proofs = passes[-1].select("tree", "place", "proof")
    for lower in reversed(passes[:-1]):
        above = proofs.select("tree", F.col("place").alias("array"), F.col("proof").alias("rest"))
        joined = lower.withColumn("array", array).join(above, ["tree", "array"], "left")
        proofs = joined.select("tree", "place", F.concat("proof", F.coalesce("rest", F.array().cast("array<binary>"))).alias("proof"))
    return proofs, roots


def build_manifest(df: DataFrame, columns: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    """The leaf, group root, root and proof of every id of every group.

    Returns `group` (an inner key, see `check_rows`), `id`, `leaf`, `subroot`
    and `root` (as lower-case hex), and `proof`: the neighbours from the leaf up,
    each a letter for its side and its digest, or empty where a node was hashed
    alone. A lone leaf is its group's root. A manifest holds one leaf per id and
    group: of rows that share both, the one with the least digest. Rows with a
    null id are left out. An empty table has an empty manifest.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "merkle_manifest")
    rows = df.where(F.col(id_col).isNotNull()).select(_group_key(group_col).alias("group"), F.col(id_col).cast("bigint").alias("id"), F.unhex(row_digest(columns)).alias("leaf"))
    write_table(rows.groupBy("group", "id").agg(F.min("leaf").alias("leaf")), f"{path}/leaves")
    placed, groups = _places(spark.read.parquet(f"{path}/leaves"), f"{path}/places")
    write_table(placed, f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    proofs, subroots = _prove(placed.select("tree", "place", F.col("leaf").alias("digest"), "size"), f"{path}/groups")

    subroots = subroots.join(groups, "tree").select("tree", "root")
    trees = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"), F.lit(groups.count()).alias("size"))
    upper, root = _prove(trees, f"{path}/root")
    found = root.first()
    upper = upper.select(F.col("place").alias("tree"), F.col("proof").alias("rest")).join(subroots, "tree")
    manifest = placed.select("group", "id", "leaf", "tree", "place").join(proofs, ["tree", "place"]).join(upper, "tree")
    digest = F.lit(found["root"].hex() if found else None).cast("string")
    return manifest.select(
        "group", "id", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex("root")).alias("subroot"), digest.alias("root"), F.concat("proof", "rest").alias("proof"),
    )


def _neighbour(entry: Column) -> Column:
    return F.lower(F.hex(F.substring(entry, 2, 32)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def up(node: Column, entry: Column) -> Column:
        left = F.when(F.substring(entry, 1, 1) == F.lit(_LEFT), _neighbour(entry)).otherwise("")
        right = F.when(F.substring(entry, 1, 1) == F.lit(_RIGHT), _neighbour(entry)).otherwise("")
        return F.sha2(F.concat(left, node, right), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all neighbours in a proof."""
    return F.sha2(F.array_join(F.transform(proof, _neighbour), ""), 256)


def check_rows(df: DataFrame, manifest: DataFrame, columns: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    """Check each row of a table against the manifest of how it once was.

    Returns `id_col`, the manifest's columns for that id and group, `folded_root`,
    to which the row as it is now leads, and `verified`: whether that is the root.
    Rows that the manifest does not know, or without an id, are not verified.
    """
    rows = df.select(F.col(id_col).alias("given"), _group_key(group_col).alias("group"), F.col(id_col).cast("bigint").alias("id"), row_digest(columns).alias("now"))
    joined = rows.join(manifest, ["group", "id"], "left").withColumn("folded_root", fold(F.col("now"), F.col("proof")))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return joined.select(F.col("given").alias(id_col), "leaf", "subroot", "root", "proof", "folded_root", verified)

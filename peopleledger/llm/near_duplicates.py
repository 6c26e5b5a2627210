"""Group documents that share most of their word shingles.

Texts with equal shingle sets form one class, and the rest compares one text
per class. MinHash bands propose candidates. Their signatures are compared in
batches, and a pair goes as soon as its similarity is unlikely to reach the
limit; what survives is verified on the full shingle sets.

Each text first meets only the least one that it shares a band with, and
linked classes form components. Members of different components are then
compared in blocks: first each verifies only its most similar partners, which
joins most of what belongs together, and then, in bands where that left some
out, every likely pair that still lies across components. Each block verifies
its pairs on its members' full sets, which it gets once. So large groups of
copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopleledger.llm.arrow_text import text_blocks, text_bytes
from peopleledger.operators.components import connected_components
from peopleledger.llm.shingles import mix, shingle_sets
from peopleledger.operators.joins import bounded_broadcast
from peopleledger.sources.storage import write_table
from peopleledger.workspace import clear_run_dir, new_run_dir

LIMIT_PERCENT = 75
BANDS, BAND_HASHES = 32, 4  # a pair at the limit shares no band with a probability of 5 in a million
HASHES, BATCH = 256, 32  # signature length, and hashes compared before each decision
MISS = 1e-6  # a pair is dropped when its chance to reach the limit is below this
BLOCK_ROWS = 2048  # members of a band that are compared at once
BLOCK_SHINGLES = 1 << 22  # and their shingles
PARTNERS = 4  # most similar members that each one is verified with before all others
_CHUNK = 1 << 12

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def _signature(shingles: np.ndarray) -> bytes:
    """The upper halves of the least hash values of a set."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(top), _CHUNK):
        np.minimum(least, (top[at : at + _CHUNK, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return (least >> np.uint32(16)).astype("<u2").tobytes()


def _least_matches(limit: float, miss: float) -> list[int]:
    """Equal hashes that a pair needs after each batch to stay likely enough.

    With a uniform prior the similarity, given m of n equal hashes, follows a
    beta distribution, whose upper tail is a binomial sum.
    """
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * limit**m * (1 - limit) ** (n + 1 - m)
        needed.append(m)
    return needed


_NEEDED = _least_matches(LIMIT_PERCENT / 100, MISS)


def _likely(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the signature pairs that stay likely through all batches, and their equal hashes."""
    live, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, needed in enumerate(_NEEDED):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal += (left[live, part] == right[live, part]).sum(1)
        live, equal = live[equal >= needed], equal[equal >= needed]
    return live, equal


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, HASHES)


def _sketches(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            for block in text_blocks(batch):
                sets = shingle_sets(*text_bytes(block.column("text")))
                sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(map(_signature, sets), pa.binary())],
                    names=["id", "n_shingles", "set_a", "set_b", "signature"],
                )

    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketch, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary")


def _full_sets(df: DataFrame, id_col: str, text_col: str, wanted: DataFrame) -> DataFrame:
    def full(batches):
        for batch in batches:
            for block in text_blocks(batch):
                sets = shingle_sets(*text_bytes(block.column("text")))
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "shingles"])

    # One row per id, while the join still has them together.
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).join(wanted, "id").dropDuplicates(["id"])
    return rows.mapInArrow(full, "id bigint, shingles array<bigint>")


def _likely_pairs(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    def prune(batches):
        for batch in batches:
            live, _ = _likely(_signatures(batch.column("left")), _signatures(batch.column("right")))
            yield batch.select(["a", "b"]).take(pa.array(live))

    left = signatures.select(F.col("id").alias("a"), F.col("signature").alias("left"))
    right = signatures.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(prune, "a bigint, b bigint")


def _stars(pairs: DataFrame) -> DataFrame:
    """Blocks of texts `b` that are each compared with one text `a`; a long row of them is cut into several blocks."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    rays = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    block = F.xxhash64("a", "part").alias("block")
    rays = rays.select(block, F.col("b").alias("id"), F.col("b").alias("root"), F.array("a").alias("partners"))
    centres = parts.select("a", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    return rays.union(centres.select(block, F.col("a").alias("id"), F.col("a").alias("root"), F.array().cast("array<bigint>").alias("partners")))


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        if held and held[0].column(key)[0].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def _closest(left: np.ndarray, right: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Positions of the pairs that are among the `PARTNERS` most similar ones of either member."""
    member, pair = np.concatenate((left, right)), np.tile(np.arange(len(left)), 2)
    order = np.lexsort((-equal[pair], member))
    member = member[order]
    rank = np.arange(len(member)) - np.searchsorted(member, member)
    return np.unique(pair[order[rank < PARTNERS]])


def _across(members: DataFrame, signatures: DataFrame, closest: bool) -> DataFrame:
    """Likely partners of one band's members in other components: all, or the `closest` of each member.

    Returns one row per block and member that has partners there or is one,
    and how many of the block's pairs were `left_out` as others were closer.
    """

    def compare(batches):
        for group in _groups(batches, "block"):
            roots, ids, sizes = (group[c].to_numpy() for c in ("root", "id", "n_shingles"))
            if (roots == roots[0]).all():
                continue
            signatures = _signatures(group["signature"])
            band = group["band"][0].as_py()
            before = band % BANDS * BAND_HASHES  # a pair counts in the first band it shares
            found = []
            for i in range(len(ids) - 1):
                near = 100 * np.minimum(sizes[i + 1 :], sizes[i]) >= LIMIT_PERCENT * np.maximum(sizes[i + 1 :], sizes[i])
                others = i + 1 + np.flatnonzero(near & (roots[i + 1 :] != roots[i]))  # sets of unlike size share too little
                live, equal = _likely(np.broadcast_to(signatures[i], (len(others), HASHES)), signatures[others])
                live = others[live]
                earlier = (signatures[live, :before] == signatures[i, :before]).reshape(len(live), before // BAND_HASHES, BAND_HASHES).all(2).any(1)
                found.append(np.stack((np.full(len(live), i), live, equal))[:, ~earlier])
            left, right, equal = np.concatenate(found, axis=1)
            likely = len(left)
            if closest:
                kept = _closest(left, right, equal)
                left, right, equal = left[kept], right[kept], equal[kept]
            order = np.lexsort((-equal, left))
            left, right = left[order], right[order]
            involved = np.unique(np.concatenate((left, right)))
            offsets = np.append(np.searchsorted(left, involved), len(left)).astype(np.int32)
            block, of_band, left_out = (pa.array(np.full(len(involved), value)) for value in (group["block"][0].as_py(), band, likely - len(left)))
            yield pa.RecordBatch.from_arrays(
                [block, pa.array(ids[involved]), pa.array(roots[involved]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[right])), of_band, left_out],
                names=["block", "id", "root", "partners", "band", "left_out"],
            )

    parts = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES))
    same = [F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"ids_{k}") for k in (0, 1))]
    counts = members.groupBy("band").agg(parts.alias("parts"), F.min("root").alias("low"), F.max("root").alias("high"), *same).where("low <> high")
    # Of bands with the same members only the first one has pairs that count.
    counts = counts.groupBy("n", "ids_0", "ids_1", "parts").agg(F.min_by("band", F.pmod("band", F.lit(BANDS))).alias("band")).select("band", "parts")
    mixed = members.join(counts, "band").join(signatures.drop("n_shingles"), "id").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    blocks = mixed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    block = F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other"))
    blocks = blocks.select(block.alias("block"), "band", "id", "root", "n_shingles", "signature").repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(compare, "block bigint, id bigint, root bigint, partners array<bigint>, band bigint, left_out bigint")


def _linked_in_blocks(partners: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join the components of each block's members, verified on full sets.

    A block gets each member's set once, however many partners it has, and
    leaves out pairs whose components it has already joined.
    """

    def verify(batches):
        for group in _groups(batches, "block"):
            with_set = group["shingles"].is_valid()
            full = group.filter(with_set)
            sets = {i: s.values.to_numpy().view(np.uint64) for i, s in zip(full["id"].to_pylist(), full["shingles"])}
            group = group.filter(pc.invert(with_set))
            ids, roots = group["id"].to_pylist(), group["root"].to_pylist()
            root_of, above, links = dict(zip(ids, roots)), {r: r for r in roots}, []

            def top(node: int) -> int:
                while above[node] != node:
                    above[node] = node = above[above[node]]
                return node

            for a, partners in zip(ids, group["partners"].to_pylist()):
                for b in partners:
                    here, there = top(root_of[a]), top(root_of[b])
                    if here != there:
                        few, many = sorted((sets[a], sets[b]), key=len)
                        shared = int((many[np.minimum(many.searchsorted(few), len(many) - 1)] == few).sum())
                        if 100 * shared >= LIMIT_PERCENT * (len(few) + len(many) - shared):
                            above[here] = there
                            links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    # The wide sets go straight to their blocks, and only those that have one.
    placed = sets.join(bounded_broadcast(partners.select("block", "id")), "id")
    rows = partners.select("block", "id", "root", "partners").unionByName(placed, allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(verify, "a bigint, b bigint")


def group_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to its group of near-duplicates.

    Returns `id_col`, `n_shingles` (distinct five-word shingles; a shorter text
    counts as one), `component_id` (the least id of the group) and `kept` (true
    for that row). Texts are linked when they share at least 75 % of their
    joint shingles, and groups follow links. Rows without words link with
    nothing. Rows with a null id stay outside all groups and are kept; rows
    that repeat an id form one group.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "near_duplicates")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        write_table(rows, f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sketches = saved(_sketches(df, id_col, text_col), "sketches")
    worded = sketches.where("n_shingles > 0 and id is not null")
    classes = worded.groupBy("set_a", "set_b").agg(F.min("id").alias("id"))
    # One class for each id, so that a single shuffle of the wide rows both joins them and drops their copies.
    chosen = classes.groupBy("id").agg(F.min(F.struct("set_a", "set_b")).alias("set")).select("id", "set.*")
    firsts = worded.join(chosen, ["set_a", "set_b", "id"]).dropDuplicates(["set_a", "set_b", "id"])
    signatures = saved(firsts.select("id", "n_shingles", "signature"), "signatures")

    width = 2 * BAND_HASHES
    # A band is a hash, cut to leave room for the band's number as its remainder. Counting and joining share one shuffle.
    hashes = (F.shiftright(F.xxhash64(F.substring("signature", k * width + 1, width)), 6) * BANDS + k for k in range(BANDS))
    bands = signatures.select("id", F.explode(F.array(*hashes)).alias("band")).repartition("band")
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(bands.join(shared, "band"), "members")
    # Most texts share no band with another. They are left out where they are read, not after a shuffle of them all.
    wanted = bounded_broadcast(saved(members.select("id").distinct(), "wanted"))
    signatures = saved(signatures.join(wanted, "id", "left_semi"), "member_signatures")
    sets = saved(_full_sets(df, id_col, text_col, wanted), "sets")

    pairs = members.where("id <> least").groupBy(F.col("id").alias("b")).agg(F.min("least").alias("a")).select("a", "b")
    stars = saved(_stars(saved(_likely_pairs(pairs, signatures), "pairs")), "partners_0")
    links = saved(_linked_in_blocks(stars, sets), "links_0")
    roots = connected_components(links, f"{path}/components_0")
    members = members.join(signatures.select("id", "n_shingles"), "id")
    for step, closest in enumerate((True, False), 1):
        rooted = members.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        partners = saved(_across(rooted, signatures, closest), f"partners_{step}")
        links = saved(_linked_in_blocks(partners, sets), f"links_{step}").union(roots.select("node", "root"))
        members = members.join(partners.where("left_out > 0").select("band").distinct(), "band", "left_semi")
        roots = connected_components(links, f"{path}/components_{step}")

    grouped = classes.join(roots.withColumnRenamed("node", "id"), "id", "left").select("set_a", "set_b", F.coalesce("root", "id").alias("component_id"))
    # Written first, so that the join can split the rows of one large class.
    grouped = saved(grouped, "grouped")
    rows = sketches.drop("signature").join(grouped, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    rows = rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
    result = new_run_dir(spark, "near_duplicate_groups")
    write_table(rows.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))), result)
    clear_run_dir(spark, path)
    return spark.read.parquet(result)

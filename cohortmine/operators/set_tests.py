"""Itemsets that go with a group of subjects, corrected for the number of sets tested.

A set's p-value is the chance that as many baskets, drawn at random, include as many of the
group's.  With thousands of sets some p-values are small by luck, and overlapping sets are lucky
together.  So membership in the group is shuffled many times, and a p-value is held against the
smallest one of all sets in each shuffle.

Work is cut into parts of the baskets, blocks of shuffles and chunks of the itemsets.  A part is
kept as one bit per item and basket, so that the baskets holding a set are the common bits of its
items.  Every task counts its own, by bits or by a matrix product.  Shuffles depend on seeds and the
baskets alone, so all tasks see the same ones, also when a task runs again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmine.functions.columns import row_count
from cohortmine.operators.itemsets import extend_itemsets
from cohortmine.session import materialize

# Baskets of a part, shuffles of a block and itemsets of a chunk.
PART_BASKETS = 100_000
BLOCK_SHUFFLES = 250
CHUNK_SETS = 20_000
# Itemsets whose counts are summed over all parts in one task, and baskets in one matrix product.
SUMMED_SETS = 1_000
PRODUCT_BASKETS = 2_000
# Itemsets whose bits are counted at once.
COUNTED_SETS = 1_000
SMALLEST = 1e-300


def upper_tail(n_all: int, n_group: int, n_drawn: int, counts: np.ndarray) -> np.ndarray:
    """Chance that ``n_drawn`` of ``n_all`` baskets include at least ``counts`` of the group's ``n_group``.

    Chances below 1e-300 are 0.
    """
    low, high = max(0, n_drawn - (n_all - n_group)), min(n_drawn, n_group)
    share = n_group / n_all
    deviation = (n_drawn * share * (1 - share)) ** 0.5
    # Further from the mean no chance reaches the smallest number, or adds to those of ``counts``.
    furthest = int(np.abs(counts - n_drawn * share).max(initial=0) + 12 * deviation) + 100
    reach = min(int(60 * deviation) + 1000, furthest)
    low, high = max(low, int(n_drawn * share) - reach), min(high, int(n_drawn * share) + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((n_group - k) * (n_drawn - k)) - np.log((k + 1) * (n_all - n_group - n_drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(logs - logs.max())
    tails = np.cumsum(weights[::-1])[::-1]
    tails = np.append(tails / tails[0], 0.0)
    tails[tails < SMALLEST] = 0.0
    return tails[np.clip(counts - low, 0, len(tails) - 1)]


def deal_baskets(baskets: DataFrame, n_all: int) -> DataFrame:
    """Parts of the baskets, turned on their side: ``part, item, n_baskets, held``.

    ``baskets`` has the columns ``items, in_group``.  ``held`` has a bit for each basket of the part, set
    if it has the item; without an item, if it is the group's.
    """
    n_parts = -(-n_all // PART_BASKETS)
    # Baskets with equal items are alike, so they are dealt by their number among their like.
    alike = baskets.groupBy("items").agg(row_count().alias("n"), F.count_if("in_group").alias("own"))
    alike = alike.select("items", "own", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    part = F.pmod(F.xxhash64("items", F.col("copy").cast("int")), F.lit(n_parts)).cast("int").alias("part")
    dealt = alike.select(part, "items", (F.col("copy") <= F.col("own")).alias("in_group"))

    def turn(rows: pa.Table) -> pa.Table:
        lists, own = rows["items"].to_pylist(), rows["in_group"].to_numpy()
        order = np.array(sorted(range(len(lists)), key=lists.__getitem__))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        flat = rows["items"].combine_chunks().flatten().dictionary_encode()
        holds = np.zeros((len(flat.dictionary) + 1, len(lists)), bool)
        holds[flat.indices.to_numpy(), np.repeat(place, [len(x) for x in lists])] = True
        holds[-1] = own[order]
        return pa.table(
            {
                "part": pa.array([rows["part"][0].as_py()] * len(holds), pa.int32()),
                "item": pa.concat_arrays([flat.dictionary, pa.nulls(1, flat.dictionary.type)]),
                "n_baskets": pa.array([len(lists)] * len(holds), pa.int64()),
                "held": pa.array([bits.tobytes() for bits in np.packbits(holds, axis=1)], pa.binary()),
            }
        )

    item = baskets.schema["items"].dataType.elementType.simpleString()
    return materialize(dealt.groupBy("part").applyInArrow(turn, f"part int, item {item}, n_baskets long, held binary"))


class _Part:
    """The bits of a part's baskets, with the places of the items of some sets among them."""

    def __init__(self, columns: pd.DataFrame, sets: list):
        own = columns["item"].isna().to_numpy()
        self.n_baskets = int(columns["n_baskets"].iloc[0])
        held = [np.frombuffer(bits, np.uint8) for bits in columns["held"]]
        self.group = held[int(np.flatnonzero(own)[0])]
        # The last two rows stand for an item that no basket here has and for "no further item".
        self.bits = np.stack([*held, np.zeros_like(self.group), np.full_like(self.group, 255)])
        known = {item: row for row, item in enumerate(columns["item"]) if not own[row]}
        self.places = np.full((len(sets), max(map(len, sets))), len(held) + 1)
        for row, items in zip(self.places, sets):
            row[: len(items)] = [known.get(item, len(held)) for item in items]

    def holding(self, sets: slice = slice(None), at: slice = slice(None)) -> np.ndarray:
        """Bits of the baskets (columns, eight a byte) that hold all of a set (row)."""
        bits, places = self.bits[:, at], self.places[sets]
        held = bits[places[:, 0]]
        for column in places.T[1:]:
            held &= bits[column]
        return held


def _chunked(itemsets: DataFrame, n_sets: int) -> tuple[DataFrame, int]:
    n_chunks = -(-n_sets // CHUNK_SETS)
    return itemsets.withColumn("chunk", F.pmod(F.xxhash64("itemset"), F.lit(n_chunks)).cast("int")), n_chunks


def _every(n: int) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def count_holders(dealt: DataFrame, itemsets: DataFrame, n_parts: int) -> DataFrame:
    """Baskets of ``deal_baskets`` that hold each itemset: ``itemset, support_count, n_group``."""
    sets, n_chunks = _chunked(itemsets.select("itemset"), itemsets.count())

    def count(columns: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        if not len(columns) or not len(sets):
            return pd.DataFrame({"itemset": [], "n": [], "own": []})
        part, n, own = _Part(columns, list(sets["itemset"])), [], []
        for at in range(0, len(sets), COUNTED_SETS):
            held = part.holding(slice(at, at + COUNTED_SETS))
            n.append(np.bitwise_count(held).sum(axis=1, dtype=np.int64))
            own.append(np.bitwise_count(held & part.group).sum(axis=1, dtype=np.int64))
        return pd.DataFrame({"itemset": sets["itemset"], "n": np.concatenate(n), "own": np.concatenate(own)})

    keys = ["part", "chunk"]
    left = dealt.withColumn("chunk", _every(n_chunks)).groupBy(*keys)
    right = sets.withColumn("part", _every(n_parts)).groupBy(*keys)
    kind = itemsets.schema["itemset"].dataType.simpleString()
    counted = left.cogroup(right).applyInPandas(count, f"itemset {kind}, n long, own long")
    return counted.groupBy("itemset").agg(F.sum("n").alias("support_count"), F.sum("own").alias("n_group"))


def held_itemsets(dealt: DataFrame, n_all: int, n_parts: int, min_support: float, max_size: int) -> DataFrame:
    """Sets of 1 to ``max_size`` items that the share ``min_support`` of all baskets holds, as ``count_holders`` gives them."""
    candidates = materialize(dealt.where(F.col("item").isNotNull()).select(F.array("item").alias("itemset")).distinct())
    found = None
    for size in range(1, max_size + 1):
        if candidates.isEmpty():
            break
        level = count_holders(dealt, candidates, n_parts).where(F.col("support_count") / F.lit(n_all) >= min_support)
        level = materialize(level)
        found = level if found is None else found.union(level)
        if size < max_size:
            candidates = materialize(extend_itemsets(level.select("itemset")))
    return found


def smallest_shuffled_p(
    dealt: DataFrame, itemsets: DataFrame, n_all: int, n_group: int, n_shuffles: int, seed: int = 0
) -> np.ndarray:
    """The smallest p-value of all ``itemsets`` in each of ``n_shuffles`` shuffles, ascending.

    ``dealt`` comes from ``deal_baskets``; ``itemsets`` has ``itemset, support_count``.
    """
    n_blocks = -(-n_shuffles // BLOCK_SHUFFLES)
    n_parts = -(-n_all // PART_BASKETS)
    sizes = dict(dealt.where(F.col("item").isNull()).select("part", "n_baskets").collect())
    sizes = [sizes.get(part, 0) for part in range(n_parts)]
    sets, n_chunks = _chunked(itemsets.select("itemset", "support_count"), itemsets.count())
    left = dealt.withColumn("block", _every(n_blocks)).withColumn("chunk", _every(n_chunks))
    right = sets.withColumn("part", _every(n_parts)).withColumn("block", _every(n_blocks))

    def count(key: tuple, columns: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        part, block, chunk = map(int, key)
        if not len(columns) or not len(sets):
            return pd.DataFrame({"chunk": [], "block": [], "nth": [], "support_count": [], "counts": []})
        sets = sets.iloc[sorted(range(len(sets)), key=lambda i: tuple(sets["itemset"].iloc[i]))]
        own = _Part(columns, list(sets["itemset"]))
        shuffles = range(block * BLOCK_SHUFFLES, min(n_shuffles, (block + 1) * BLOCK_SHUFFLES))
        labels = np.zeros((len(shuffles), own.n_baskets), bool)
        for row, shuffle in zip(labels, shuffles):
            in_part = np.random.default_rng([seed, shuffle]).multivariate_hypergeometric(sizes, n_group)[part]
            row[np.random.default_rng([seed, shuffle, part]).permutation(own.n_baskets)[:in_part]] = True
        # Sums of ones are exact up to 16 million.
        counts = np.zeros((len(sets), len(shuffles)), np.float32)
        step = -(-PRODUCT_BASKETS // 8)
        for at in range(0, -(-own.n_baskets // 8), step):
            some = labels[:, 8 * at : 8 * (at + step)].astype(np.float32)
            held = np.unpackbits(own.holding(at=slice(at, at + step)), axis=1, count=some.shape[1])
            counts += held.astype(np.float32) @ some.T
        return pd.DataFrame(
            {"chunk": chunk, "block": block, "nth": np.arange(len(sets)), "support_count": sets["support_count"].to_numpy(), "counts": [c.tobytes() for c in counts.astype(np.int32)]}
        )

    keys = ["part", "block", "chunk"]
    counted = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        count, "chunk int, block int, nth int, support_count long, counts binary"
    )

    def smallest(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        least = None
        for n_drawn, parts in rows.groupby(["nth", "support_count"])["counts"]:
            total = np.sum([np.frombuffer(c, np.int32) for c in parts], axis=0, dtype=np.int64)
            p = upper_tail(n_all, n_group, int(n_drawn[1]), total)
            least = p if least is None else np.minimum(least, p)
        return pd.DataFrame({"shuffle": int(key[1]) * BLOCK_SHUFFLES + np.arange(len(least)), "p": least})

    found = counted.groupBy("chunk", "block", F.floor(F.col("nth") / SUMMED_SETS)).applyInPandas(smallest, "shuffle int, p double")
    # One number per shuffle.
    return np.sort([row["p"] for row in found.groupBy("shuffle").agg(F.min("p").alias("p")).collect()])


def group_itemsets(
    baskets: DataFrame, min_support: float = 0.1, max_size: int = 10, n_shuffles: int = 3000, seed: int = 0
) -> DataFrame:
    """Test each itemset of enough baskets for being more frequent in a group than by chance.

    ``baskets`` has two columns: distinct items, ascending, and whether the basket is the
    group's.  Returns ``itemset, n_group, n_other, p_value, adjusted_p`` for every set that
    the share ``min_support`` of all baskets holds.  ``adjusted_p`` is the chance that any set gets so
    small a p-value when membership is shuffled, estimated to about ``0.5 / sqrt(n_shuffles)``.
    """
    baskets = materialize(baskets.toDF("items", "in_group"))
    n_all, n_group = baskets.agg(F.count("*"), F.count_if("in_group")).first()
    item = baskets.schema["items"].dataType.simpleString()
    result = f"itemset {item}, n_group long, n_other long, p_value double, adjusted_p double"
    dealt = deal_baskets(baskets, n_all) if n_all else None
    itemsets = held_itemsets(dealt, n_all, -(-n_all // PART_BASKETS), min_support, max_size) if n_all else None
    if itemsets is None:
        return baskets.sparkSession.createDataFrame([], result)
    least = smallest_shuffled_p(dealt, itemsets, n_all, n_group, n_shuffles, seed) if not itemsets.isEmpty() else np.zeros(0)

    def test(batches):
        for batch in batches:
            pairs = zip(batch["n_group"], batch["n_group"] + batch["n_other"])
            p = np.array([upper_tail(n_all, n_group, drawn, np.array([k]))[0] for k, drawn in pairs])
            # Equal chances can differ in their last digits.
            yield batch.assign(p_value=p, adjusted_p=np.searchsorted(least, p * (1 + 1e-9), side="right") / max(1, len(least)))

    found = itemsets.select("itemset", "n_group", (F.col("support_count") - F.col("n_group")).alias("n_other"))
    return found.mapInPandas(test, result)

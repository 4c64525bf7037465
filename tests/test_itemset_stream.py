"""Itemsets of a stream of baskets equal those mined from all baskets, after every batch."""

from __future__ import annotations

import os
import random

from cohortmine.operators.baskets import transactions
from cohortmine.operators.itemsets import frequent_itemsets
from cohortmine.streaming.itemsets import frequent_itemsets_stream


def rows(df) -> list[tuple]:
    return sorted((tuple(r.itemset), r["size"], r.support_count, round(r.support, 12)) for r in df.collect())


def test_stream_equals_mining_after_every_batch(spark, scratch):
    rng = random.Random(5)
    root, landed = f"{scratch}/itemset-stream", []
    # Items 0 to 3 are common at first, 4 to 8 later; 1 and 2 drop out and return.
    for number, common in enumerate([range(4), range(4, 9), range(4, 9), range(1, 3)]):
        batch = [([i for i in range(9) if rng.random() < (0.9 if i in common else 0.15)] * 2,) for _ in range(20 + 15 * number)]
        batch += [(None,), ([],), ([3, None],)]
        landed += batch
        spark.createDataFrame(batch, "items array<int>").coalesce(2).write.mode("append").parquet(f"{root}/landing")
        found = frequent_itemsets_stream(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/table", max_size=4)
        expected = frequent_itemsets(transactions(spark.createDataFrame(landed, "items array<int>")), max_size=4)
        assert rows(found) == rows(expected)

    # A stop after a batch was written but before the checkpoint knew of it: the batch runs again.
    for name in ("3", ".3.crc"):
        os.remove(f"{root}/checkpoint/commits/{name}")
    again = frequent_itemsets_stream(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/table", max_size=4)
    assert rows(again) == rows(expected)

"""Turning scores into probabilities: exact isotonic regression of labels on scores.

The best function that never falls pools neighbouring scores whose positive rates are out of
order. Pooling inside ranges of scores first is allowed, because what is pooled there stays
together in the end; only the blocks that are left, which rise inside each range, then have to be
pooled across ranges. Rates are fractions that add up to the rows of a model, so n rows leave at
most about n^(2/3) blocks, and on real labels far fewer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.prefix import global_rank

#: Distinct scores that are pooled together first.
RANGE_SCORES = 20_000


def pooled(rows: Sequence[int], positives: Sequence[int]) -> np.ndarray:
    """Pools neighbouring entries until the positive rate rises from block to block; returns the
    number of the first entry of each entry's block. Rates are compared as exact fractions."""
    blocks: list[tuple[int, int, int]] = []
    for first, (n, hits) in enumerate(zip(map(int, rows), map(int, positives))):
        while blocks and blocks[-1][2] * n >= hits * blocks[-1][1]:
            first, more, more_hits = blocks.pop()
            n, hits = n + more, hits + more_hits
        blocks.append((first, n, hits))
    firsts = np.array([b[0] for b in blocks], np.int64)
    return np.repeat(firsts, np.diff(np.append(firsts, len(rows))))


def isotonic(points: DataFrame, by: str, score: str, rows: str, positives: str, range_scores: int = RANGE_SCORES) -> DataFrame:
    """Adds ``probability`` to a table with one row for each ``by`` and distinct ``score``.

    It is the function of the score that never falls as the score rises and is nearest to the
    labels in the sum of squares over all rows. ``rows`` and ``positives`` count the rows at the
    score. ``by`` and ``score`` are not null.
    """
    ranked = global_rank(points, [F.col(by), F.col(score)], "__rank").withColumn("__range", F.expr(f"__rank div {range_scores}"))

    def pool(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("__first")
        return block.assign(__block=block["__first"].to_numpy()[pooled(block["__rows"], block["__hits"])])[["__by", "__first", "__block"]]

    kind = f"__by {dict(points.dtypes)[by]}, __first long, __block long"
    entries = ranked.select(
        F.col(by).alias("__by"), "__range", F.col("__rank").alias("__first"), F.col(rows).alias("__rows"), F.col(positives).alias("__hits")
    )
    inside = entries.groupBy("__by", "__range").applyInPandas(pool, kind)
    held = entries.join(inside, ["__by", "__first"])
    blocks = held.groupBy("__by", "__block").agg(F.sum("__rows").alias("__rows"), F.sum("__hits").alias("__hits")).withColumnRenamed("__block", "__first")
    across = blocks.groupBy("__by").applyInPandas(pool, kind)
    final = blocks.join(across, ["__by", "__first"])
    rates = final.groupBy("__by", "__block").agg((F.sum("__hits") / F.sum("__rows")).alias("probability"))
    rates = final.join(rates, ["__by", "__block"]).select("__by", F.col("__first").alias("__block"), "probability")
    by_rank = inside.join(rates, ["__by", "__block"]).select(F.col("__first").alias("__rank"), "probability")
    return ranked.join(by_rank, "__rank").drop("__rank", "__range")

"""Hard negatives for contrastive training, found with a secondary sort.

Anchors are scored against all vectors, block by block.  What can matter to an anchor travels
as the sort key (anchor, descending score, id), with positives ahead of negatives of the same
score.  Spark partitions these keys by anchor and sorts them in the shuffle.  An iterator then
reads each partition once: a positive opens a window of scores, and each negative that follows
goes to the windows it fits, so no anchor's candidates are ever held together.

Two things keep the shuffle small and lose nothing.  The best positives of each anchor are
found first, from the best of each block.  With their scores known, a block sends only its
first few negatives for each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.operators.topn import top_n

#: Components in a block of vectors (2 MB), whatever their length.
BLOCK_CELLS = 1 << 18
BLOCK = "ids binary, labels binary, windows array<array<bigint>>, width int, vectors binary"
MINED = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
         "positive_score bigint, negative_score bigint")
POSITIVE, NEGATIVE = 0, 1


def usable_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``(id, label, vector, anchor)`` with components ``floor(scale * x)``, one row for each id.

    Rows without id, label or vector take no part, nor do vectors with a null or non-finite
    component or a scaled length of 2^25 or more, whose products would not be exact.  Of rows
    that share an id the smallest (by label, then vector) counts.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                          scaled.alias("vector"), is_anchor.alias("anchor"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (length < 2.0 ** 50))
    whole = F.transform("vector", lambda x: F.floor(x)).alias("vector")
    return rows.groupBy("id").agg(F.min(F.struct("label", whole, "anchor")).alias("row")).select("id", "row.*")


def blocks(vectors: DataFrame) -> DataFrame:
    """Rows ``(id, label, vector, windows)`` packed into blocks in id order; shorter vectors end in zeros."""
    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            width = max(map(len, pdf["vector"]), default=0)
            size = max(1, BLOCK_CELLS // max(1, width))
            pdf = pdf.sort_values("id")
            for at in range(0, len(pdf), size):
                part = pdf.iloc[at:at + size]
                m = np.zeros((len(part), width), "<i8")
                for i, v in enumerate(part["vector"]):
                    m[i, :len(v)] = v
                yield pd.DataFrame({"ids": [part["id"].to_numpy("<i8").tobytes()], "labels": [part["label"].to_numpy("<i8").tobytes()],
                                    "windows": [[list(w) for w in part["windows"]]], "width": [width], "vectors": [m.tobytes()]})

    return vectors.select("id", "label", "vector", "windows").mapInPandas(pack, BLOCK)


def _unpacked(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], "<i8")
    return ids, np.frombuffer(block["labels"], "<i8"), np.frombuffer(block["vectors"], "<i8").reshape(len(ids), -1).astype(float)


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` highest ``allowed`` scores are; of equal ones the first count."""
    at = np.flatnonzero(allowed)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], -n)[-n]]
    return at[np.argsort(-scores[at], kind="stable")[:n]]


def scored(rows: DataFrame, anchors: DataFrame, choose: Callable[..., np.ndarray]):
    """An RDD of ``(anchor, score, id)``: of every block of ``rows``, those that ``choose`` picks for an anchor.

    Every block of anchors meets every block of rows: the anchors are queries against the whole table.
    """
    def score(pairs) -> Iterator[tuple[int, int, int]]:
        for pair in pairs:
            ids, labels, vectors = _unpacked(pair["r"])
            anchor_ids, anchor_labels, anchor_vectors = _unpacked(pair["a"])
            width = min(vectors.shape[1], anchor_vectors.shape[1])
            for anchor, label, windows, v in zip(anchor_ids, anchor_labels, pair["a"]["windows"], anchor_vectors):
                scores = vectors[:, :width] @ v[:width]
                for i in choose(scores, (labels == label) & (ids != anchor), labels != label, windows):
                    yield int(anchor), int(scores[i]), int(ids[i])

    return rows.select(F.struct("*").alias("r")).crossJoin(anchors.select(F.struct("*").alias("a"))).rdd.mapPartitions(score)


def negatives_of_windows(keys: Iterable[tuple], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Rows of ``MINED`` from the sorted keys ``(anchor, -score, kind, id)`` of whole anchors."""
    anchor, windows = None, []
    for (at, score, kind, row), _ in keys:
        score = -score
        if at != anchor:
            anchor, windows = at, []
        if kind == POSITIVE:
            windows.append([row, score, 0])
            continue
        for window in windows:
            positive, best, found = window
            if found < negatives and low * best <= 100 * score <= high * best:
                window[2] += 1
                yield anchor, positive, found + 1, row, best, score


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives``
    best rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.  A score is
    the inner product of two vectors with components ``floor(scale * x)``.  Higher scores come
    first, of equal ones the smaller id.  An anchor without positives or without fitting negatives
    has no rows.  For the rows that take no part see ``usable_vectors``.
    """
    if high > 100:
        raise ValueError("negatives above their positive come before it in the sort")
    spark = vectors.sparkSession
    rows = saved(usable_vectors(vectors, is_anchor, scale), "usable-vectors")
    no_windows = F.array().cast("array<bigint>").alias("windows")
    packed = saved(blocks(rows.select("*", no_windows)), "vector-blocks")
    anchors = rows.where("anchor").drop("anchor")

    same = scored(packed, blocks(anchors.select("*", no_windows).hint("rebalance")),
                  lambda scores, same, other, windows: _best(scores, same, positives))
    best = top_n(spark.createDataFrame(same, "id bigint, score bigint, positive bigint"), ["id"],
                 [F.desc("score"), F.asc("positive")], positives)
    best = saved(best, "anchor-positives")

    def fitting(scores: np.ndarray, same: np.ndarray, other: np.ndarray, windows: list[int]) -> np.ndarray:
        return np.unique(np.concatenate([_best(scores, other & (low * p <= 100 * scores) & (100 * scores <= high * p), negatives)
                                         for p in windows]))

    windows = best.groupBy("id").agg(F.collect_set("score").alias("windows"))
    other = scored(packed, blocks(anchors.join(windows, "id").hint("rebalance")), fitting)
    keys = (best.rdd.map(lambda r: ((r["id"], -r["score"], POSITIVE, r["positive"]), None))
            .union(other.map(lambda r: ((r[0], -r[1], NEGATIVE, r[2]), None))))
    ordered = keys.repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                                      lambda key: portable_hash((key[0],)))
    return spark.createDataFrame(ordered.mapPartitions(lambda part: negatives_of_windows(part, negatives, low, high)), MINED)

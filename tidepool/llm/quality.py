"""Quality rules whose thresholds are learned: an isolation forest on text statistics.

Two fixed rules reject a text at once: fewer than ``MIN_WORDS`` words, or over
``MAX_REPEATED_PERCENT`` percent of the words inside 5-word windows that the text
holds more than once.  All other texts are judged by how quickly random splits of
their statistics set them apart from the rest.  The forest is fitted on a bounded,
hash-drawn sample (``trees * sample_size`` rows); every text is scored, and the cut is
set from all labelled texts so that at most ``max_good_loss`` of the good ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.store import saved

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

STATISTICS = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, n_lines bigint, n_capitals bigint, n_exclamations bigint")

#: Rates of symbols, exclamation marks, capitals, repeated words and repeated lines that prose may show.
ALLOWANCES = (0.05, 0.05, 0.2, 0.15, 0.3)

#: Words hashed together; bounds the arrays of a task whatever the length of a text.
WORDS_AT_ONCE = 400_000


def repeated_words(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text, the words covered by 5-word windows that occur at least twice in it.

    ``hashes`` holds the word hashes of all texts one after the other.
    """
    n, text = len(hashes), np.repeat(np.arange(len(lengths)), lengths)
    if n < WINDOW:
        return np.zeros(len(lengths), np.int64)
    with np.errstate(over="ignore"):
        keys = text[: n - WINDOW + 1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for k in range(WINDOW):
            keys = (keys ^ hashes[k: n - WINDOW + 1 + k]) * np.uint64(0xBF58476D1CE4E5B9)
            keys ^= keys >> np.uint64(29)
    starts = np.flatnonzero(text[: n - WINDOW + 1] == text[WINDOW - 1:])
    order = starts[np.argsort(keys[starts])]
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, order[again], 1)
    np.add.at(change, order[again] + WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(text[covered], minlength=len(lengths))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.int64()) for c in STATISTICS.split(", ")])

    def flush(rows: list, hashes: list) -> pa.RecordBatch:
        lengths = np.array([len(h) for h in hashes], np.int64)
        again = repeated_words(np.concatenate(hashes), lengths)
        rows = [(*r[:5], int(a), *r[5:]) for r, a in zip(rows, again)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    for batch in batches:
        rows: list[tuple] = []
        hashes: list[np.ndarray] = []
        held = 0
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py() or ""
            raw = text.encode()
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            chars = len(text) - sum(map(text.count, SPACES)) if words else 0
            capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            rows.append((doc_id, len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                         len(lines), capitals, text.count("!")))
            hashes.append(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
            held += len(words)
            if held >= WORDS_AT_ONCE:
                yield flush(rows, hashes)
                rows, hashes, held = [], [], 0
        if rows:
            yield flush(rows, hashes)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each whole text, one row per row of
    ``docs``.  A null text has no words, so all its counts are 0.

    Words are runs of anything but ASCII white space; a repeated line is one with a
    word that equals an earlier line.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_statistics, STATISTICS)


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """How far each rule's rate exceeds what ordinary prose shows (columns: symbols and
    exclamation marks per word, capitals per character, repeated words, repeated lines).

    Below the allowance a rate is 0: a heading or one repeated line in a short text
    must not set it apart.  The added constants keep rates of tiny texts steady.
    """
    words, chars, lines = s["n_words"] + 10.0, s["word_chars"] + 50.0, s["n_lines"] + 10.0
    rates = np.column_stack([s["n_symbols"] / words, s["n_exclamations"] / words, s["n_capitals"] / chars,
                             s["n_repeat_words"] / words, s["n_dup_lines"] / lines])
    return np.clip(rates - ALLOWANCES, 0.0, 0.5)


def mean_path(n: np.ndarray) -> np.ndarray:
    """Mean length of an unsuccessful search in a random binary tree of ``n`` leaves."""
    n = np.maximum(n, 1).astype(np.float64)
    return np.where(n <= 2, np.maximum(n - 1, 0), 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n)


class IsolationForest:
    """Trees of random splits; texts on short paths are unlike the rest."""

    def __init__(self, rows: np.ndarray, trees: int, sample_size: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        rows = rng.permutation(rows)
        self.size = min(sample_size, max(len(rows), 1))
        depth = int(np.ceil(np.log2(max(self.size, 2))))
        parts = [rows[i * self.size: (i + 1) * self.size] for i in range(min(trees, len(rows) // self.size))]
        self.trees = [self._grow(part, depth, rng) for part in parts]

    @staticmethod
    def _grow(rows: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Nodes in arrays: feature (-1 for a leaf), split value, left child (the right one follows), path length."""
        feature, value, child, length = [-1], [0.0], [0], [0.0]
        todo = [(0, rows, 0)]
        while todo:
            at, part, level = todo.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            open_ = np.flatnonzero(high > low)
            if level >= depth or not len(open_):
                length[at] = level + float(mean_path(np.array(len(part))))
                continue
            f = int(rng.choice(open_))
            split = float(rng.uniform(low[f], high[f]))
            left = part[:, f] <= split
            feature[at], value[at], child[at] = f, split, len(feature)
            for side in (part[left], part[~left]):
                todo.append((len(feature), side, level + 1))
                feature.append(-1), value.append(0.0), child.append(0), length.append(0.0)
        return np.array(feature), np.array(value), np.array(child), np.array(length)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly between 0 and 1; 0 if there was nothing to learn from."""
        if not self.trees:
            return np.zeros(len(rows))
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, child, length in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := feature[at] >= 0).any():
                right = rows[every, np.maximum(feature[at], 0)] > value[at]
                at = np.where(inner, child[at] + right, at)
            total += length[at]
        return 2.0 ** (-total / len(self.trees) / max(float(mean_path(np.array(self.size))), 1e-9))


def _as_arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names if n != "doc_id"}


def quality_verdicts(docs: DataFrame, labels: DataFrame, trees: int = 100, sample_size: int = 256,
                     max_good_loss: float = 0.002, seed: int = 7) -> DataFrame:
    """``text_statistics`` with ``base_failed``, ``anomaly`` and ``kept`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are left out).  The
    cut is the lowest anomaly above which no more than ``max_good_loss`` of the good
    texts that pass the fixed rules lie.  Without a good label nothing is rejected but
    by the fixed rules.  Repeated ids get the label of each of their rows.
    """
    stats = saved(text_statistics(docs), "text-statistics")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    # a hash below the share gives about twice the rows wanted, so no task sorts or sends more than its part
    share = 2.0 * trees * sample_size / max(stats.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", "n_words", "word_chars", F.lit(seed)), F.lit(1 << 31))
    sample = (stats.where((F.col("n_words") >= MIN_WORDS) & (draw < int(min(share, 1.0) * (1 << 31))))
              .orderBy(draw, "doc_id", "n_words", "word_chars").limit(trees * sample_size).toPandas())
    forest = IsolationForest(features({c: sample[c].to_numpy() for c in sample.columns}), trees, sample_size, seed)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                anomaly = np.round(forest.score(features(_as_arrays(batch))), 4)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anomaly)],
                                                 names=[*batch.schema.names, "anomaly"])

    judged = saved(stats.mapInArrow(scored, STATISTICS + ", anomaly double").withColumn("base_failed", failed),
                   "text-anomalies")
    good = labels.where("quality = 1").select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    # anomalies are rounded to four digits, so this table has 10,001 rows at most
    counts = (judged.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
              .groupBy("anomaly").count().orderBy(F.desc("anomaly")).collect())
    cut, lost, total = 1.0, 0, sum(r["count"] for r in counts)
    for r in counts:
        cut = r["anomaly"]
        lost += r["count"]
        if lost > max_good_loss * total:
            break
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= F.lit(cut)))

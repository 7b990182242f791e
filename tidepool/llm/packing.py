"""Documents packed into training sequences, planned as a configuration linear program.

A configuration says how many pieces of each length share a sequence.  Its linear program
- as few sequences as possible that cover all pieces - is solved by multiplicative
weights: lengths that are covered less than others gain weight, and a knapsack dynamic
program finds the configuration of the greatest weight.  The program sees lengths in
classes of ``CLASS`` ids, each as long as its longest.  Its configurations are then filled with
pieces at their exact lengths; the short pieces and what rounding down leaves over go where
they fit best.

The plan depends on the histogram of lengths only, which has one count for each length up
to the capacity, however large the corpus.  Pieces find their places through their rank
among pieces of their length, which is counted per partition and never gathers a length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.llm.tokens import encoder

CAPACITY = 4096
END_ID = 1
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Width of a length class, and weight updates of the linear program.
CLASS = 16
UPDATES = 600
#: Share of all ids in the short pieces that are kept back to fill what configurations leave open.
FILLERS = 0.1

#: Lengths with the number of pieces of each in a sequence; room left; number of such sequences.
Group = tuple[tuple[tuple[int, int], ...], int, int]


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
           with_ids: bool = False) -> DataFrame:
    """Each document's ids, then ``end_id``, cut every ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` of the ids as little-endian unsigned 32-bit numbers and,
    if asked for, ``ids``.  Null and empty texts have one piece that holds the end id.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())] + ([("ids", pa.list_(pa.int32()))] if with_ids else []))
    end, own_encoder = np.array([end_id], "<u4"), encoder(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = own_encoder().encode
        for batch in batches:
            names = batch.column(0)
            for first, ids, offsets in encode(batch.column(1)):
                rows = []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    own = np.concatenate([ids[a:b], end])
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        row = (names[first + i].as_py(), piece, start, len(part), zlib.crc32(part.tobytes()))
                        rows.append((*row, part.astype("<i4")) if with_ids else row)
                if rows:
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, PIECES + ", ids array<int>" * with_ids))


def best_configuration(sizes: np.ndarray, weights: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size make the greatest weight that fits (unbounded knapsack).
    ``sizes`` rise."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        options = value[room - sizes[:fits[room]]] + weights[:fits[room]]
        k = int(options.argmax())
        value[room], taken[room] = options[k], k
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while taken[room] >= 0:
        counts[taken[room]] += 1
        room -= int(sizes[taken[room]])
    return counts


def linear_program(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often each is used, rounded down; no size is used more than it occurs."""
    covered, found = np.zeros(len(sizes)), {}
    share = counts / max(float(sizes @ counts) / capacity, 1.0)  # pieces of each size in a mean sequence
    for step in range(1, UPDATES + 1):
        lead = covered / (share * step)
        pattern = best_configuration(sizes, sizes * np.exp(-2.0 * np.minimum(lead - lead.min(), 50.0)), capacity)
        covered += pattern
        found.setdefault(pattern.tobytes(), [pattern, 0])[1] += 1
    left, used = counts.copy(), []
    scale = float((counts / np.maximum(covered, 1e-9))[covered > 0].max())
    for pattern, times in sorted(found.values(), key=lambda x: -x[1]):
        own = pattern > 0
        n = min(int(times * min(scale, sizes @ counts / capacity / UPDATES)), int((left[own] // pattern[own]).min()))
        if n > 0:
            left -= n * pattern
            used.append((pattern, n))
    return used


def best_fit(lengths: np.ndarray, left: np.ndarray, groups: list[Group], capacity: int) -> list[Group]:
    """Add the pieces left, longest first, each to the fullest sequence with room for it.
    Equal sequences are handled together, so the work does not grow with their number."""
    by_room: dict[int, list[Group]] = {}
    for group in groups:
        by_room.setdefault(group[1], []).append(group)
    rooms = sorted(by_room)

    def put(held: tuple, room: int, times: int) -> None:
        if times:
            if room not in by_room:
                insort(rooms, room)
                by_room[room] = []
            by_room[room].append((held, room, times))

    for size, n in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        while n:
            k = bisect_left(rooms, size)
            if k == len(rooms):
                held, room, times = (), capacity, n
            else:
                held, room, times = by_room[rooms[k]].pop()
                if not by_room[room]:
                    del by_room[room], rooms[k]
            each = min(room // size, n)
            full = min(times, n // each)
            put(held + ((size, each),), room - each * size, full)
            if held:
                put(held, room, times - full)
            n -= full * each
    return [group for same in by_room.values() for group in same]


def plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Group]:
    """Groups of equal sequences that use each piece once.  ``lengths`` rise.

    A place of a configuration takes the longest piece of at most its class, and the last place the
    longest that fits, so classes cost no room.  The shortest pieces, ``FILLERS`` of all ids, and what
    the linear program leaves over go where they fit best."""
    left = dict(zip(lengths.tolist(), counts.tolist()))
    long = np.cumsum(lengths * counts) >= FILLERS * float(lengths @ counts)
    classes, member = np.unique(-(-lengths[long] // CLASS), return_inverse=True)
    totals = np.bincount(member, weights=counts[long]).astype(np.int64)
    present, groups = lengths[long].tolist(), []
    for pattern, times in linear_program(classes, totals, capacity // CLASS) if capacity >= CLASS * classes[-1] else []:
        slots = np.repeat(CLASS * classes, pattern)[::-1].tolist()
        while times and present:
            held: dict[int, int] = {}
            room = capacity
            for i, most in enumerate(slots, 1):
                k = bisect_right(present, room if i == len(slots) else most) - 1
                while k >= 0 and held.get(present[k], 0) == left[present[k]]:
                    k -= 1
                if k >= 0:
                    held[present[k]] = held.get(present[k], 0) + 1
                    room -= present[k]
            if not held:
                break
            n = min(times, *(left[size] // k for size, k in held.items()))  # sequences that can be alike
            for size, k in held.items():
                left[size] -= n * k
                if not left[size]:
                    present.remove(size)
            groups.append((tuple(held.items()), room, n))
            times -= n
    return best_fit(lengths, np.array([left[size] for size in lengths.tolist()]), groups, capacity)


def places(groups: list[Group]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: first rank, first sequence, pieces a sequence and offset of the first of them."""
    found: dict[int, list] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for held, _, times in groups:
        offset = 0
        for size, each in held:
            rank = ranks.setdefault(size, 0)
            found.setdefault(size, []).append((rank, sequence, each, offset))
            ranks[size] = rank + each * times
            offset += each * size
        sequence += times
    return {size: tuple(np.array(c, np.int64) for c in zip(*rows)) for size, rows in found.items()}


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
         with_ids: bool = False) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece goes.

    Sequences hold at most ``capacity`` ids and have no gaps.  Rows that repeat an id are
    documents of their own.  An empty table gives an empty result.
    """
    cut = saved(pieces(docs, tokenizer, capacity, end_id, with_ids).withColumn("part", F.spark_partition_id()), "pieces")
    counts = saved(cut.groupBy("length", "part").count(), "piece-lengths")
    histogram = counts.groupBy("length").agg(F.sum("count").alias("n")).orderBy("length").collect()
    lengths = np.array([r["length"] for r in histogram], np.int64)
    where = places(plan(lengths, np.array([r["n"] for r in histogram], np.int64), capacity)) if histogram else {}
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = cut.withColumn("rank", rank).join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                first, at, each, start = where[int(n)]
                k = np.searchsorted(first, rank[own], side="right") - 1
                more = rank[own] - first[k]
                sequence[own], offset[own] = at[k] + more // each[k], start[k] + more % each[k] * n
            columns = [batch.column(c) for c in batch.schema.names if c != "rank"]
            names = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)],
                                             names=[*names, "sequence_id", "offset"])

    columns = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
    schema = PIECES + ", ids array<int>" * with_ids + ", sequence_id bigint, offset bigint"
    return ranked.select(*columns, "rank").mapInArrow(run, schema)

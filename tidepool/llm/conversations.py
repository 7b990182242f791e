"""Repair of damaged conversations with the fewest edits.

A sound conversation may open with a system turn and then alternates user and assistant turns,
ending with the assistant.  Turns are kept, given another role, deleted, or inserted empty; the
cheapest such edits are found by dynamic programming over the roles that may come next.

Spark numbers the turns, finds their faults and reduces each turn to two characters, its role
and its fault.  The program needs nothing else, so even a conversation with a large share of
all turns is a short text for it, and the texts themselves stay spread over all tasks.  The
backward pass keeps its cost vectors only at every n-th turn, n being the square root of the
length; the forward pass computes those between two checkpoints again and takes the first
edit, in the order of their initials, that keeps the cost at its least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from math import inf, isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.store import saved
from tidepool.operators.scans import running_many

#: The role that comes next, by the last one's initial; before the first turn that is "".
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns whose marks and edits lie in one row.
BLOCK = 4096
NO_ID = -(1 << 63)
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def _with_inserts(costs: dict[str, float]) -> dict[str, float]:
    """Least costs if turns may be inserted first; more than two in a row never pay."""
    return {s: min(costs[s], INSERT + costs[NEXT[s]], 2 * INSERT + costs[NEXT[NEXT[s]]]) for s in costs}


@cache
def _options(last: str, role: str, fault: str) -> dict[str, tuple[int, str]]:
    """What may be done with a turn after one of role ``last``: the edit's initial with its cost and the role it leaves."""
    found = {"D": (DELETE, last)}
    if fault not in ("b", "d"):
        extra = TRUNCATED if fault == "t" else 0
        if role == NEXT[last] or last == "" and role == "s":
            found["K"] = extra, role
        found["R"] = REROLE + extra, NEXT[last]
    return found


def _before(role: str, fault: str, after: dict[str, float]) -> dict[str, float]:
    """Least costs from a turn on, by the role before it, given those ``after`` it."""
    return _with_inserts({s: min(cost + after[to] for cost, to in _options(s, role, fault).values()) for s in after})


def tight_edits(marks: str) -> Iterator[tuple[str, int]]:
    """The edits of each turn and their cost, and at last those after the final turn.

    ``marks`` has two characters for each turn: its role ("s", "u", "a", or "x" for others) and its
    fault ("b" blank, "d" duplicate, "t" truncated, "." none).  Edits are initials, those of
    inserted and changed turns followed by the new role: "IuKa" inserts a user turn and keeps one.
    """
    n = len(marks) // 2
    step = isqrt(n) + 1
    costs = _with_inserts({"": 0, "s": inf, "u": inf, "a": 0})
    kept = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = _before(marks[2 * i], marks[2 * i + 1], costs)
        if i % step == 0:
            kept[i] = costs
    last = ""
    for start in range(0, n, step):
        stop = min(start + step, n)
        costs = [kept[stop]]
        for i in range(stop - 1, start - 1, -1):
            costs.append(_before(marks[2 * i], marks[2 * i + 1], costs[-1]))
        for i in range(start, stop):
            now, after = costs.pop(), costs[-1]
            edits, least = "", now[last]
            while True:
                tight = {e: to for e, (cost, to) in _options(last, marks[2 * i], marks[2 * i + 1]).items()
                         if cost + after[to] == now[last]}
                if INSERT + now[NEXT[last]] == now[last]:
                    tight["I"] = NEXT[last]
                edit = min(tight)
                last = tight[edit]
                edits += edit if edit == "D" else edit + last
                if edit != "I":
                    break
            yield edits, least - after[last]
    end = kept[n][last]
    edits = ""
    for _ in range(end // INSERT):
        last = NEXT[last]
        edits += "I" + last
    yield edits, end


def _edit_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``(conv, parts)`` to rows ``(conv, block, edits, counts...)``, the edits of turns separated by spaces."""
    for pdf in batches:
        rows = []
        for conv, parts in zip(pdf["conv"], pdf["parts"]):
            marks = "".join(parts)
            edits, before, n = tight_edits(marks), "", len(marks) // 2
            for block in range(n // BLOCK + 1):
                found, counts = [], dict.fromkeys(COUNTS, 0)
                for i in range(block * BLOCK, min((block + 1) * BLOCK, n + 1)):
                    edit, cost = next(edits)
                    found.append(edit)
                    counts["cost"] += cost
                    if i < n:
                        role, fault = marks[2 * i], marks[2 * i + 1]
                        counts["illegal"] += i > 0 and before + role not in ("su", "ua", "au")
                        for name in COUNTS[:3]:
                            counts[name] += name[0] == fault
                        before = role
                rows.append({"conv": conv, "block": block, "edits": " ".join(found)} | counts)
                if len(rows) == 1000:
                    yield pd.DataFrame(rows)
                    rows = []
        if rows:
            yield pd.DataFrame(rows)


def marked_turns(turns: DataFrame) -> DataFrame:
    """``(conv, place, turn, role, text, marks)``: the turns of each conversation numbered from 0, with their marks.

    Turns are in order of ``turn`` (nulls first), then role and text.
    """
    t = turns.select(F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv"), F.col("turn").cast("bigint").alias("turn"),
                     *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    stretch = F.coalesce(F.floor(F.col("turn") / 1000), F.lit(NO_ID))
    t = saved(running_many(t, ["conv"], ["turn", "role", "text"], [(None, "place", "count")], block=stretch)
              .withColumn("place", F.col("place") - 1), "numbered-turns")
    first = (t.groupBy("conv", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("place"))
             .select("conv", "place", F.lit(True).alias("first")))
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(end == "", "b").when(F.col("first").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise(".")
    role = F.substring("role", 1, 1)
    marks = F.concat(F.when(role.isin("s", "u", "a"), role).otherwise("x"), fault)
    return t.join(first, ["conv", "place"], "left").select("conv", "place", "turn", "role", "text", marks.alias("marks"))


def find_edits(marked: DataFrame) -> DataFrame:
    """``(conv, block, edits, blank, duplicate, truncated, illegal, cost)`` of the turns in each block."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    joined = lambda c: F.array_join(F.transform(F.array_sort(c), lambda x: x["marks"]), "")
    parts = (marked.groupBy("conv", block).agg(joined(F.collect_list(F.struct("place", "marks"))).alias("marks"))
             .groupBy("conv").agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "marks"))), lambda x: x["marks"]).alias("parts")))
    # marks are short for the work they make, so their size must not decide how many tasks share it
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks, "conv").mapInPandas(_edit_blocks, "conv bigint, block bigint, edits string, " + ", ".join(c + " bigint" for c in COUNTS))


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv, place, step, role, text)``: the turns of the repaired conversations, in order of place and step."""
    each = edits.select("conv", "block", F.posexplode(F.split("edits", " ")).alias("i", "edit"))
    each = each.select("conv", (F.col("block") * BLOCK + F.col("i")).alias("place"), "edit")
    roles = lambda e: F.when(F.substring(e, 2, 1) == "u", "user").otherwise("assistant")
    made = F.transform(F.filter(F.regexp_extract_all("edit", F.lit("[DIKR][sua]?"), 0), lambda e: ~e.startswith("D")), lambda e: F.struct(
        F.when(e.startswith("K"), F.col("role")).otherwise(roles(e)).alias("role"),
        F.when(e.startswith("I"), "").otherwise(F.col("text")).alias("text")))
    return (each.join(marked, ["conv", "place"], "left").select("conv", "place", F.posexplode(made).alias("step", "made"))
            .select("conv", "place", "step", "made.*"))


def _digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each conversation's lines, which come in order, joined by newlines."""
    conv, digest = None, None
    for pdf in batches:
        done = []
        for at, line in zip(pdf["conv"], pdf["line"]):
            if digest is not None and at == conv:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = at, hashlib.sha256()
            digest.update(line.encode("utf-8"))
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as one space.
    ``conversations`` lists the ids to report, also of conversations that have no turns left: their
    counts are 0, their audit is empty and their digest is that of an empty text.  Rows without
    an id form one conversation.  ``gaps`` counts the turn numbers missing between the first and the
    last; a turn counts by its first fault as ``blank``, ``duplicate`` or ``truncated``; ``illegal`` counts
    neighbours that may not follow each other.  ``audit`` has the initials of the edits (Delete, Insert,
    Keep, Rerole), and ``repaired_sha256`` is of the repaired ``role:text`` lines.
    """
    marked = saved(marked_turns(turns), "marked-turns")
    edits = saved(find_edits(marked), "conversation-edits")
    gaps = marked.select("conv", "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "edits"))), lambda x: x["edits"]), "")
    totals = edits.groupBy("conv").agg(*[F.sum(c).alias(c) for c in COUNTS],
                                       F.regexp_replace(letters, "[^DIKR]", "").alias("audit"))
    lines = repaired_turns(marked, edits).select("conv", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = (lines.repartition("conv").sortWithinPartitions("conv", "place", "step").select("conv", "line")
               .mapInPandas(_digests, "conv bigint, repaired_sha256 string"))
    ids = conversations.select(F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv")).distinct()
    report = ids.join(gaps, "conv", "left").join(totals, "conv", "left").join(digests, "conv", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return report.select(F.when(F.col("conv") != NO_ID, F.col("conv")).alias("conv_id"), count("gaps"), *map(count, COUNTS),
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

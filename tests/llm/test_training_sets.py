"""Hard negatives, conversation repair and additive fingerprints against brute force, with odd rows."""

import hashlib
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import conversations
from tidepool.llm.conversations import marked_turns, find_edits, repair_report, repaired_turns, tight_edits
from tidepool.llm.multisets import as_text, combined, compare_versions, fingerprint, likeness, without
from tidepool.llm.negatives import hard_negatives, negatives_of_windows

VECTORS = "vec_id bigint, embedding array<float>, label int, rank string, score string"  # the last two clash with results


def plain_hard_negatives(rows, is_anchor, positives=5, negatives=5):
    usable = {}
    for i, v, label in sorted((r[:3] for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
                               and all(x is not None and abs(x) < 1e4 for x in r[1])), key=lambda r: (r[0], r[2], r[1])):
        usable.setdefault(i, (label, [math.floor(256 * x) for x in v]))
    found = []
    for a in filter(is_anchor, usable):
        label, v = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for best, p, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scores if other != label and 80 * -best <= 100 * -s <= 100 * -best]
            found += [(a, p, k + 1, i, -best, -s) for k, (s, i) in enumerate(fits[:negatives])]
    return sorted(found)


def test_hard_negatives_match_a_full_search(spark):
    r = random.Random(1)
    rows = [(i, [r.choice([-0.5, 0.25, 0.5, 0.75]) for _ in range(4)], 0 if r.random() < 0.4 else r.randint(1, 4), "x", "y") for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.5], i % 2, "x", "y") for i in range(60)]  # many ties
    rows += [(None, [0.5] * 4, 1, "x", "y"), (400, None, 1, "x", "y"), (410, [0.5] * 4, None, "x", "y"), (420, [0.5, None, 0.1, 0.1], 1, "x", "y"),
             (430, [0.5, float("nan"), 0.1, 0.1], 1, "x", "y"), (440, [float("inf")] * 4, 1, "x", "y"), (450, [1e30] * 4, 1, "x", "y"),
             (460, [0.5, 0.5], 1, "x", "y"), (470, [], 1, "x", "y"), (480, [-0.5] * 4, 77, "x", "y"), rows[0], (10, [0.75] * 4, 3, "x", "y")]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 10 == 0)
    want = plain_hard_negatives(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    one = spark.createDataFrame([(0, [1.0], 1, "", "")], VECTORS)
    assert hard_negatives(one, F.lit(True)).collect() == []


def test_windows_are_read_from_a_stream_of_keys():
    def keys():
        yield (7, -100, 0, 1), None
        for i in range(10 ** 6):  # only as many as are needed stay in the windows
            yield (7, -90, 1, i), None
    assert [x[3] for x in negatives_of_windows(keys(), 3, 80, 100)] == [0, 1, 2]


def cheapest(marks):
    """The least cost and the first of the cheapest edits, by trying them all."""
    n, follows, found = len(marks) // 2, {"": "u", "s": "u", "u": "a", "a": "u"}, {}

    def best(i, last, inserted):
        if (i, last, inserted) not in found:
            ways = [(0, "")] if i == n and last in ("", "a") else []
            add = lambda cost, edit, rest: ways.append((cost + rest[0], edit + rest[1]))
            if inserted < 3:
                add(2, "I", best(i, follows[last], inserted + 1))
            if i < n:
                role, fault = marks[2 * i], marks[2 * i + 1]
                add(3, "D", best(i + 1, last, 0))
                if fault not in "bd":
                    add(2 + (fault == "t"), "R", best(i + 1, follows[last], 0))
                    if role == follows[last] or (last == "" and role == "s"):
                        add(int(fault == "t"), "K", best(i + 1, role, 0))
            found[i, last, inserted] = min(ways, default=(math.inf, ""))
        return found[i, last, inserted]

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_the_first_of_them():
    r = random.Random(2)
    for _ in range(1500):
        marks = "".join(r.choice("suaxua") + r.choice("...bdt") for _ in range(r.randint(0, 12)))
        edits = list(tight_edits(marks))
        assert (sum(cost for _, cost in edits), re.sub("[a-z]", "", "".join(e for e, _ in edits))) == cheapest(marks), marks


# Invented chat turns with every fault.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", " \t\n"),
         (2, None, "assistant", "Early."), (2, 3, None, "No role."), (2, 4, "user", None), (3, None, "user", "Why?"),
         (None, 1, "user", "Nobody's."), (4, 0, "user", "Q? "), (4, 1, "assistant", "A."), (4, 1 << 40, "tool", "x" * 5000 + ".")]


def plain_report(turns):
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, marks, illegal = set(), "", 0
    for i, (_, role, text) in enumerate(turns):
        stripped = text.strip(" \t\n\v\f\r")
        fault = "b" if not stripped else "d" if (role, text) in seen else "." if stripped[-1] in ".!?" else "t"
        seen.add((role, text))
        marks += (role[:1] if role[:1] in tuple("sua") else "x") + fault
        illegal += i > 0 and turns[i - 1][1][:1] + role[:1] not in ("su", "ua", "au")
    cost, audit = cheapest(marks)
    lines, at, last = [], 0, ""
    for edit in audit:
        new = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        if edit == "I":
            lines.append((new, ""))
        else:
            _, role, text = turns[at]
            at += 1
            if edit == "D":
                continue
            lines.append((role if edit == "K" else new, text))
        last = lines[-1][0][0]
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[marks[1::2].count(f) for f in "bdt"], illegal, cost, audit,
            hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest())


@pytest.mark.parametrize("block", [3, 4096])
def test_repair_report_matches_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)  # so short conversations have several blocks
    r = random.Random(4)
    text = lambda: r.choice(["Yes.", "No", "Why?", "", "ok. ", "Tide pools!", "Kelp"])
    turns = TURNS + [(100 + i % 9, r.choice([None, *range(30)]), r.choice(["user", "assistant", "assistant", "system", "tool", ""]), text()) for i in range(150)]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, place int").repartition(4)
    got = {x[0]: tuple(x)[1:] for x in repair_report(df, df.select("conv_id").union(spark.range(98, 100).toDF("conv_id"))).collect()}
    assert got == {c: plain_report([t for t in turns if t[0] == c]) for c in {*[t[0] for t in turns], 98, 99}}
    assert got[99] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_a_repaired_conversation_needs_no_repair(spark):
    df = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    marked = marked_turns(df)
    mended = repaired_turns(marked, find_edits(marked))
    roles = mended.groupBy("conv").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "step", "role"))), lambda x: F.substring(x["role"], 1, 1)), "").alias("r"))
    assert all(re.fullmatch("(s?(ua)+)?", x["r"]) for x in roles.collect())


def plain_fingerprint(text):
    lanes = [0] * 128
    for p in filter(None, re.split(r"(?<=[.!?\n])(?=[^.!?\n])", text or "")):
        for k, part in enumerate((p, "2" + p)):
            h = xxhash.xxh64(part.encode(), seed=42).intdigest()
            for i in range(64):
                lanes[64 * k + 2 * (i % 32) + i // 32] += 1 if h >> i & 1 else -1
    return [(x + (1 << 15)) % (1 << 16) - (1 << 15) for x in lanes]


def test_fingerprints_match_a_plain_sum(spark):
    texts = ["", None, "One.", "One. Two! Three?\nFour", "ü。𝄞 x.\n\n...", "same.\n" * 40000, "word " * 3000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprint(F.col("text")).alias("f"), as_text(fingerprint(F.col("text"))).alias("s"))
    for row in df.collect():
        assert row["f"] == plain_fingerprint(row["text"])
        assert row["s"] == "".join(f"{x % 65536:04x}" for x in row["f"])


def test_fingerprints_add_up_in_any_order(spark):
    a, b = "Kelp grows.\nTides turn.\n", "Crabs hide.\nGulls cry.\n"
    fp = lambda t: fingerprint(F.lit(t))
    row = spark.range(1).select(
        (fp(a + b) == fp(b + a)).alias("order"), (combined(fp(a), fp(b)) == fp(a + b)).alias("sum"), (without(fp(a + b), fp(b)) == fp(a)).alias("rest"),
        (fp(a) == fp(a + a)).alias("repeated"), likeness(fp(a), fp(a)).alias("same"), likeness(fp(a), fp(b)).alias("other"),
        likeness(fp(a), fp(a + b)).alias("half"), likeness(fp(""), fp(a)).alias("none"), likeness(fp(""), fp("")).alias("empty")).first()
    assert row["order"] and row["sum"] and row["rest"] and not row["repeated"]
    assert row["same"] == row["empty"] == 1 and row["none"] == 0 and row["other"] < 0.3 and abs(row["half"] - 0.5 ** 0.5) < 0.3


def test_likeness_estimates_the_passages_in_common(spark):
    r = random.Random(5)
    rows, kept = [], []
    for i in range(60):
        own = [f"sentence {i} {k} {r.random()}." for k in range(30)]
        share = r.randint(0, 30)
        rows.append((i, " ".join(own), " ".join(own[:share] + [f"new {i} {k} {r.random()}." for k in range(30 - share)]), None, "x"))
        kept.append(share / 30)
    got = compare_versions(spark.createDataFrame(rows, "doc_id int, text string, edited string, next string, fingerprint string")).orderBy("doc_id").collect()
    errors = [abs(x["near_edited"] - k) for x, k in zip(got, kept)]
    assert sum(errors) / len(errors) < 0.08 and max(errors) < 0.35 and all(x["near_next"] == 0 for x in got)


def test_versions_with_odd_rows(spark):
    schema = "doc_id bigint, text string, edited string, next string"
    assert compare_versions(spark.createDataFrame([], schema)).collect() == []
    got = compare_versions(spark.createDataFrame([(None, None, "", None), (1, "a", "a", "b"), (1, "a", "a", "b")], schema)).collect()
    assert [(x["doc_id"], x["n_chars"], x["near_edited"]) for x in got] == [(None, 0, 1.0), (1, 1, 1.0), (1, 1, 1.0)]
    assert got[1]["edited_sha256"] == hashlib.sha256(b"a").hexdigest()

"""Fingerprints that add up: a text's is the sum of those of its passages.

A passage is a sentence or a line.  Its hash gives a vector of ``LANES`` signs, and a text's
fingerprint is the sum of its passages' vectors, each lane modulo 2^16.  So texts of the same
passages in any order have equal fingerprints, a passage can be added or taken away without
reading the rest, and the angle between two fingerprints tells how many passages two texts
share.  All of it is column expressions on the row that holds the text: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
#: Between the end of a sentence or line and what follows it.
PASSAGE_END = r"(?<=[.!?\n])(?=[^.!?\n])"
#: Lowest bits of the two counters that share a 64-bit integer, which no text can overflow.
PAIR = 0x0000000100000001


def _signed(lane: Column) -> Column:
    """A number modulo 2^16 as one from -2^15 to 2^15 - 1."""
    return F.pmod(lane + (1 << 15), F.lit(1 << 16)) - (1 << 15)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as ``LANES`` integers; that of a null or empty text is all zeros."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")
    hashes = F.transform(passages, lambda p: F.array(F.xxhash64(p), F.xxhash64(F.concat(F.lit("2"), p))))
    # counter i of a hash counts its bits i and i + 32; the last one counts passages
    bits = lambda h: F.array(*[F.shiftrightunsigned(h[k], i).bitwiseAND(F.lit(PAIR)) for k in range(LANES // 64) for i in range(32)],
                             F.lit(1).cast("bigint"))

    def lanes(ones: Column) -> Column:
        halves = F.flatten(F.transform(F.slice(ones, 1, LANES // 2), lambda n: F.array(n.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(n, 32))))
        return F.transform(halves, lambda n: _signed(2 * n - ones[LANES // 2]))

    zeros = F.array_repeat(F.lit(0).cast("bigint"), LANES // 2 + 1)
    return F.aggregate(hashes, zeros, lambda total, h: F.zip_with(total, bits(h), lambda n, bit: n + bit), lanes)


def combined(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of ``a`` and ``b`` together."""
    return F.zip_with(a, b, lambda x, y: _signed(x + y))


def without(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of ``a`` once those of ``b`` are taken away."""
    return F.zip_with(a, b, lambda x, y: _signed(x - y))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1: the cosine of the angle between them.

    It estimates the cosine of the two texts' passage counts, with a standard error of about
    0.09.  Equal fingerprints have 1, also those of empty texts.
    """
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda s, v: s + v)
    cosine = F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string, four hexadecimal digits for each lane."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(F.pmod(x, F.lit(1 << 16))), 4, "0")), ""))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited version, and how alike they and the next text are.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``next``; other columns are ignored, and null texts
    count as empty.  Every row gives one row, also where ids are null or repeated.
    """
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "edited", "next")}
    prints = versions.select("doc_id", F.length(text["text"]).cast("bigint").alias("n_chars"), F.sha2(text["edited"], 256).alias("edited_sha256"),
                             *[fingerprint(t).alias(c) for c, t in text.items()])
    return prints.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"),
                         as_text(F.col("edited")).alias("edited_fingerprint"),
                         likeness(F.col("text"), F.col("edited")).alias("near_edited"),
                         likeness(F.col("text"), F.col("next")).alias("near_next"))

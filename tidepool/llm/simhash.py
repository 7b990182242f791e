"""Near-duplicate texts by SimHash, found through Golay-code keys.

A text's 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits.  If two
fingerprints differ in at most two bits, one segment is equal in both, and the segment
after it differs in two bits at most.  The perfect Golay code [23, 12] gives keys for
the latter: every 23-bit word lies within three bits of exactly one codeword, and two
words that differ in two bits have a neighbour in common, so the codewords of a word
and of its one-bit neighbours - six at most - include one that the other word has too.
Each key joins an equal segment (21 bits or more) and a codeword index (12 bits).

Fingerprints that share a key are compared.  A key with more than ``MAX_COMPARED``
fingerprints is not: its members are joined on their one-bit neighbours instead.  Such a
key holds at most 65 fingerprints, all within two bits of each other, so a large group of
close fingerprints costs 65 rows each and loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.store import saved

MAX_BITS = 2
MAX_COMPARED = 8
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # shift and width
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator of the binary Golay code
GENERATOR = 0b110001110101
#: Shingles hashed together, which bounds a task's arrays whatever the length of a text.
SHINGLES_AT_ONCE = 100_000


def _remainders() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every 23-bit word's division by the generator, as two tables for
    its upper and lower bits, and the error of up to three bits for each remainder."""
    def remainder(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= GENERATOR << bit - 11
        return x

    single = np.array([remainder(1 << i) for i in range(23)], np.int64)
    tables = np.zeros((2, 4096), np.int64)
    for i in range(23):
        part, bit = divmod(i, 12)
        tables[part, np.arange(4096) >> bit & 1 == 1] ^= single[i]
    error = np.zeros(2048, np.int64)
    for i in range(23):
        for j in range(i, 23):
            for k in range(j, 23):
                flips = {i, j, k}
                error[np.bitwise_xor.reduce(single[list(flips)])] = sum(1 << f for f in flips)
    return tables, error


_TABLES, _ERROR = _remainders()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 data bits of the codeword within three bits of each 23-bit word."""
    remainder = _TABLES[0, words & 4095] ^ _TABLES[1, words >> 12]
    return (words ^ _ERROR[remainder]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` pairs: up to 18 keys for each of the fingerprints."""
    prints = prints.astype(np.int64)
    parts = [prints >> shift & (1 << width) - 1 for shift, width in SEGMENTS]
    rows, keys = [], []
    for i, equal in enumerate(parts):
        near, width = parts[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        flips = np.array([0, *(1 << b for b in range(width))], np.int64)
        index = np.sort(codeword_index(near[:, None] ^ flips), axis=1)
        first = np.ones(index.shape, bool)
        first[:, 1:] = index[:, 1:] != index[:, :-1]
        row, column = np.nonzero(first)
        rows.append(row)
        keys.append((i << 34) | (equal[row] << 12) | index[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of a text: a bit is set if over half of the shingle hashes have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text of
    fewer words than a shingle has one shingle, and a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle_words - 1:] or [len(joined)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        pairs = zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], "<u8")
        # sums of up to 255 rows fit a byte, which keeps the bit table small
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > len(ends)).tolist()))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``, one row per row of ``docs``; the 64 bits as a signed number."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, fingerprint bigint"))


def _keyed(prints: DataFrame) -> DataFrame:
    schema = pa.schema([("fingerprint", pa.int64()), ("key", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            rows, keys = golay_keys(own)
            yield pa.RecordBatch.from_arrays([pa.array(own[rows]), pa.array(keys)], schema=schema)

    return prints.mapInArrow(run, "fingerprint bigint, key bigint")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within two bits of each other.

    ``prints`` has distinct values of ``fingerprint``.  Every pair at most two bits
    apart is linked, directly or through fingerprints that are as close.
    """
    keys = saved(_keyed(prints), "fingerprint-keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = saved(keys.join(shared, "key"), "fingerprint-keys")
    few = keys.where(F.col("n") <= MAX_COMPARED)
    a, b = few.select("key", F.col("fingerprint").alias("a")), few.select("key", F.col("fingerprint").alias("b"))
    compared = (a.join(b, "key").where("a < b").select("a", "b")
                .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint") for i in range(64)])
    crowd = keys.where(F.col("n") > MAX_COMPARED).select("fingerprint").distinct()
    middles = crowd.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = middles.groupBy("middle").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = middles.join(least, "middle").where("a != b").select("a", "b")
    return compared.union(crowded)


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Texts whose fingerprints differ in at most two bits are linked; ``component_id`` is
    the smallest id that can be reached over links, the text's own included.  Null and
    empty texts have fingerprint 0 and are linked like any others.  Rows with equal ids
    stay separate rows; a null id is never the smallest.
    """
    own = saved(fingerprints(docs, shingle_words), "fingerprints")
    prints = saved(own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    joined = connected_components(close_pairs(prints.select("fingerprint")))
    group = F.coalesce("component", "fingerprint")
    grouped = saved(prints.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "least", group.alias("component")), "fingerprint-groups")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = saved(grouped.join(least, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return own.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the text with the
    smallest id stays.  Of rows that repeat that id one stays; rows without an id have
    nothing to be told apart by, so all of them stay."""
    found = near_duplicates(docs, shingle_words)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))

"""Token ids in compressed files: canonical Huffman codes, decodable from many places.

Code lengths come from the counts of all ids in the corpus and are limited, so that one
table lookup decodes an id.  A file holds sections of about a million ids.  Each section
notes the bit at which every ``BLOCK``-th id starts, so its blocks are decoded side by side.

Layout, numbers little-endian: ``MAGIC``; number of code lengths (u4); the code length of
each id (u1).  Then for each section: documents, ids, bytes of code (u8 each); document
ids (i8, the least number for null); ids of each document (u8); first bit of each block
(u8); the codes, highest bit first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.files import create, opened
from tidepool.llm.store import saved
from tidepool.llm.tokens import encoder
from tidepool.session import job_dir

MAGIC = b"TIDS1\n"
MAX_LENGTH = 18
BLOCK = 256
SECTION = 1 << 20
NO_ID = -(1 << 63)


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package-merge; 0 for ids that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need more than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins, packages, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(limit):
        both = np.concatenate([coins, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(coins))
        both = both[rank]
        packages = both[0:len(both) // 2 * 2:2] + both[1:len(both) // 2 * 2:2]
    take, bits = 2 * len(coins) - 2, np.zeros(len(coins), np.uint8)
    for level in reversed(levels):  # of each level the cheapest items; coins among them are the rarest ids
        own = int(level[:take].sum())
        bits[:own] += 1
        take = 2 * (take - own)
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes that rise with length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)).tolist():
        if n := int(lengths[i]):
            code <<= n - last
            codes[i], last = code, n
            code += 1
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The first bit of every block, and the codes of all ids one after the other."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    if not len(ids):
        return ends, b""
    starts, code = ends - size, codes[ids]
    word, over = starts >> 6, (starts & 63) + size - 64
    first = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64), code << np.maximum(-over, 0).astype(np.uint64))
    out = np.zeros(int(ends[-1] + 63 >> 6), np.uint64)
    change = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[change]] = np.bitwise_or.reduceat(first, change)
    split = np.flatnonzero(over > 0)
    out[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
    return starts[::BLOCK], out.astype(">u8").tobytes()


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Id and code length for each value of the next bits, and how many bits those are."""
    width = max(int(lengths.max(initial=1)), 1)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (width - lengths[order].astype(np.int64))
    ids, size = np.zeros(1 << width, np.uint32), np.ones(1 << width, np.uint8)
    ids[:spans.sum()], size[:spans.sum()] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return ids, size, width


def decode_ids(bits: np.ndarray, code: bytes, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """``n`` ids; all blocks take one step at a time together."""
    symbol, size, width = table
    raw = np.frombuffer(code + bytes(4), np.uint8).astype(np.uint32)
    ahead = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    out, at, mask = np.zeros((len(bits), BLOCK), np.uint32), bits.astype(np.int64), (1 << width) - 1
    for step in range(min(BLOCK, n)):
        if step == n - (len(bits) - 1) * BLOCK:  # the last block has ended
            at = at[:-1]
        value = ahead[at >> 3] >> (32 - width - (at & 7)).astype(np.uint32) & mask
        out[:len(at), step] = symbol[value]
        at = at + size[value]
    return out.reshape(-1)[:n]


def id_type(tokenizer: str, end_id: int) -> str:
    """The smallest of two and four bytes that holds all ids of a tokenizer file."""
    return "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``(doc_id, ids)``: the ids of each text, then ``end_id``, in the bytes of ``id_type``."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
    kind = id_type(tokenizer, end_id)
    end, own_encoder = np.array([end_id], kind).tobytes(), encoder(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = own_encoder().encode
        for batch in batches:
            for first, ids, offsets in encode(batch.column(1)):
                ids = ids.astype(kind)
                own = [ids[a:b].tobytes() + end for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(own)], pa.array(own, pa.binary())],
                                                 schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id bigint, ids binary"))


def count_ids(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the whole table; at most one row per id reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            for at in range(0, len(ids), SECTION):
                own = np.bincount(ids[at:at + SECTION], minlength=len(total))
                own[:len(total)] += total
                total = own
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the ids of all texts in ascending order of ``doc_id`` (null first) below ``folder``.

    Returns ``(part, path, n_tokens)`` per file; files are in order of ``part``.  Null and
    empty texts have only the end id; an empty table has no files.
    """
    tokens = saved(token_table(docs, tokenizer, end_id), "token-ids")
    kind = id_type(tokenizer, end_id)
    lengths = code_lengths(count_ids(tokens, kind))
    codes = canonical_codes(lengths)

    def section(names: list, ids: list) -> bytes:
        flat, width = np.frombuffer(b"".join(ids), kind), np.dtype(kind).itemsize
        each = np.array([len(i) // width for i in ids], "<u8")
        blocks, code = encode_ids(flat, lengths, codes)
        named = np.array([NO_ID if n is None else n for n in names], "<i8")
        return (struct.pack("<3Q", len(ids), len(flat), len(code)) + named.tobytes() + each.tobytes()
                + blocks.astype("<u8").tobytes() + code)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        total = held = part = 0
        names, ids = [], []
        for batch in batches:
            for name, own, of in zip(*(batch.column(c) for c in range(3))):
                if file is None:
                    part, (path, file) = of.as_py(), create(folder, ".tids")
                    file.write(MAGIC + struct.pack("<I", len(lengths)) + lengths.tobytes())
                names.append(name.as_py())
                ids.append(own.as_py())
                held += len(ids[-1]) // np.dtype(kind).itemsize
                if held >= SECTION:
                    file.write(section(names, ids))
                    names, ids, total, held = [], [], total + held, 0
        if file is not None:
            if ids:
                file.write(section(names, ids))
            file.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_tokens": total + held}])

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.select("doc_id", "ids", F.spark_partition_id().cast("bigint").alias("part"))
    return saved(files.mapInArrow(run, "part bigint, path string, n_tokens bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` per document of the files; ``start`` counts the ids of all documents before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with opened(row["path"]) as file:
                    if file.read(len(MAGIC)) != MAGIC:
                        raise ValueError(f"{row['path']} is no token file")
                    table = decoding_table(np.frombuffer(file.read(struct.unpack("<I", file.read(4))[0]), np.uint8))
                    while head := file.read(24):
                        n_docs, n_ids, n_bytes = struct.unpack("<3Q", head)
                        names = np.frombuffer(file.read(8 * n_docs), "<i8")
                        ends = np.cumsum(np.frombuffer(file.read(8 * n_docs), "<u8").astype(np.int64))
                        blocks = np.frombuffer(file.read(8 * -(-n_ids // BLOCK)), "<u8")
                        ids = decode_ids(blocks, file.read(n_bytes), n_ids, table)
                        starts = np.concatenate([[0], ends[:-1]])
                        own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(names, mask=names == NO_ID), pa.array(start + starts), pa.array(own, pa.binary())],
                            names=["doc_id", "start", "ids"])
                        start += int(ends[-1])

    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    listed = saved(files.select("path", F.coalesce(before, F.lit(0)).alias("start")), "token-files")
    spread = listed.repartition(max(listed.count(), 1), "path")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def token_file_summary(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write token files, read them back and give ``(doc_id, start, n_tokens, ids_crc32)`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [i.as_py() for i in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(i) >> 2 for i in ids], pa.int64()),
                 pa.array([zlib.crc32(i) for i in ids], pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = write_token_files(docs, tokenizer, end_id, job_dir(docs.sparkSession, "token-archive"))
    return read_token_files(files).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

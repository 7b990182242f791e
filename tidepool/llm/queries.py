"""The corpus operators as jobs over a folder of tables, with their production settings.

Each takes ``(spark, data_dir)`` and returns its full result over the whole table.
"""

from __future__ import annotations

import os
from importlib.resources import files as package_files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.huffman import token_file_summary
from tidepool.llm.licenses import file_licenses
from tidepool.llm.packing import PIECES, pack
from tidepool.llm.phrases import contamination
from tidepool.llm.pseudonyms import pseudonymize
from tidepool.llm.quality import quality_verdicts
from tidepool.llm.simhash import near_duplicates
from tidepool.llm.urls import url_verdicts
from tidepool.llm.warc import read_warc, write_warc
from tidepool.llm.wordpiece import token_counts
from tidepool.session import job_dir
from tidepool.sources.inline import inline_table
from tidepool.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret behind the pseudonyms: PSEUDONYM_KEY, or a fixed key for trial runs."""
    return os.environ.get("PSEUDONYM_KEY", "trial-key")


def private_data_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms, and how many there were."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return pseudonymize(docs, pseudonym_key())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return pack(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_file()).select(
        *[c.split()[0] for c in PIECES.split(", ")], "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return quality_verdicts(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                            read_table(spark, data_dir, "labels", ["doc_id", "quality"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it is in."""
    found = near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and which items it nearly repeats."""
    return contamination(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                         read_table(spark, data_dir, "benchmark", ["item_id", "text"]), with_near=True)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document written to compressed files and read back, as counts and checksums."""
    return token_file_summary(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer_file(), end_id=2)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    first, later = word_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), first, later)


def word_pieces(model: str) -> tuple[set[str], set[str]]:
    """The pieces of a sentencepiece model that start a word, without their mark "▁", and those that continue one.

    The mark alone is a piece too, here an empty one.  A "▁" in the text itself can be met
    anywhere in a word, so pieces with the mark also continue words.
    """
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model)
    real = [m.id_to_piece(i) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
    return {p[1:] for p in real if p[0] == "▁"}, set(real)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, as the records found there."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return read_warc(write_warc(pages, job_dir(spark, "warc-archive"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_verdicts(spark: SparkSession, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Whether each page may be used, by the standing rules and over the aliases in ``links``."""
    rules = inline_table(spark, [("net", "/", "block"), ("example.net", "/en/", "allow"),
                                 ("example.com", "/de/", "block"), ("org", "/fr/", "allow")],
                         "host STRING, path STRING, verdict STRING")
    return url_verdicts(pages, links, rules)


def source_licenses(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The licence of each file, by its own notice or a licence file in a directory above."""
    notices = [("MIT", "Released under the MIT License."),
               ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
               ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
               ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
               ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
               ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
               ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
               ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007")]
    return file_licenses(files, inline_table(spark, notices + license_texts(), "license STRING, text STRING"))


def license_texts() -> list[tuple[str, str]]:
    """``(license, text)`` of the standard licence texts and file headers in ``license_texts``."""
    texts = sorted((f.name, f.read_text("utf-8")) for f in package_files("tidepool.llm").joinpath("license_texts").iterdir())
    return [(name.removesuffix(".txt").removesuffix(".header"), text) for name, text in texts]

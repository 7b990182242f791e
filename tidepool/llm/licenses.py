"""Licences of files: notices found by text similarity, or inherited from a directory.

A passage is a notice if its TF-IDF cosine to a licence template is at least ``MIN_COSINE``.
Short templates, such as notices and file headers, are compared with the lines of a file and
with windows of the template's length anywhere in it; the long texts with whole licence files.
The words that a template shares with a passage bound their cosine, so only passages that share
enough of them are compared.  A file without a notice has the licence of the nearest directory
above it that holds a licence file.  Everything is DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidepool.llm.store import saved

MIN_COSINE = 0.8
#: Templates of up to so many words are looked for anywhere in a file.
SHORT_WORDS = 300
LICENSE_FILE = r"(?i)^(licen[sc]e|copying)([-._].*)?$"


def terms(text: Column) -> Column:
    """Words in lower case: runs of ASCII letters and digits."""
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def template_weights(templates: DataFrame) -> DataFrame:
    """``(template, license, term, weight, size, idf, n_words)``: TF-IDF weights, the template's norm and its length."""
    listed = templates.select(F.xxhash64("license", "text").alias("template"), "license", terms(F.col("text")).alias("w")).distinct()
    words = (listed.select("template", "license", F.size("w").alias("n_words"), F.explode("w").alias("term"))
             .groupBy("template", "license", "n_words", "term").count())
    idf = F.log1p(F.lit(float(listed.count())) / F.count(F.lit(1)).over(Window.partitionBy("term")))
    return (words.withColumn("idf", idf).withColumn("weight", frequency(F.col("count")) * F.col("idf"))
            .withColumn("size", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("template"))))
            .select("template", "license", "term", "weight", "size", "idf", "n_words"))


def frequency(count: Column) -> Column:
    """What a word's count weighs: less than in proportion, or "the" and "of" would decide in long texts."""
    return 1 + F.log(count)


def _patterns(weights: list[Row]) -> list[tuple[int, int, list[str], list[str], int]]:
    """``(template, n_words, terms, needed, enough)`` of each template.  A passage that has none of its
    ``needed`` words, or fewer than ``enough`` of its words, has a cosine below ``MIN_COSINE``."""
    own: dict[tuple[int, int], list[Row]] = {}
    for r in weights:
        own.setdefault((r["template"], r["n_words"]), []).append(r)
    made = []
    for (template, n_words), rows in sorted(own.items()):
        least = (MIN_COSINE ** 2 - 1e-6) * sum(r["weight"] ** 2 for r in rows)
        # any order would do, but the words left for the end are rare in prose
        rows.sort(key=lambda r: (r["idf"], len(r["term"]), r["term"]))
        reached = list(accumulate(r["weight"] ** 2 for r in rows))
        most = accumulate(sorted((r["weight"] ** 2 for r in rows), reverse=True))
        made.append((template, n_words, [r["term"] for r in rows],
                     [r["term"] for r, x in zip(rows, reached) if x >= least], 1 + sum(x < least for x in most)))
    return made


def _listed(words: Iterable[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _passages(files: DataFrame, patterns: list[tuple[int, int, list[str], list[str], int]]) -> DataFrame:
    """``(path, template, words)``: the passages of each file that may be like a template."""
    def column(some: list[tuple[int, int, list[str], list[str], int]]) -> Column:
        return F.array(*[F.struct(F.lit(t).cast("bigint").alias("template"), F.lit(n).alias("n"), _listed(all_).alias("terms"),
                                  _listed(needed).alias("needed"), F.lit(enough).alias("enough"))
                         for t, n, all_, needed, enough in some])

    def like(words: Column, p: Column) -> Column:
        return F.arrays_overlap(words, p["needed"]) & (F.size(F.array_intersect(p["terms"], words)) >= p["enough"])

    def windows(p: Column) -> Column:
        last = F.greatest(F.size("w") - p["n"], F.lit(0))
        starts = F.sequence(F.lit(0), last, F.greatest(F.floor(p["n"] / 8).cast("int"), F.lit(1)))
        # headers start with a line, and those that differ in a word only are told apart where they start
        return F.concat(F.transform(starts, lambda at: F.slice("w", at + 1, p["n"])),
                        F.transform("lines", lambda _, i: F.slice(F.flatten(F.slice("lines", i + 1, p["n"])), F.lit(1), p["n"])))

    read = files.select("path", "text", terms(F.col("text")).alias("w"))
    filled = F.filter(F.transform(F.split("text", "\n"), terms), lambda words: F.size(words) > 0)
    parts = []
    for short in (True, False):
        some = [p for p in patterns if (p[1] <= SHORT_WORDS) == short]
        if not some:
            continue
        known = F.array_intersect("w", _listed(sorted({t for p in some for t in p[2]})))
        likely = (read if short else read.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))).withColumn("known", known)
        likely = likely.select("path", "w", filled.alias("lines"), F.explode(F.filter(column(some), lambda p: like(F.col("known"), p))).alias("p"))
        p = F.col("p")
        found = F.array("w")
        if short:
            found = F.concat(windows(p), "lines")
            found = F.array_distinct(F.filter(found, lambda words: like(words, p)))
        parts.append(likely.select("path", p["template"].alias("template"), F.explode(found).alias("words")))
    return reduce(DataFrame.union, parts)


def notices(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``(path, license, cosine)``: the best notice in each file that has one.

    A word that no template holds weighs as much as one that a single template holds.
    """
    weights = saved(template_weights(templates), "license-terms")
    rows = weights.collect()  # words of the templates only
    if not rows:
        return files.select("path", F.lit(None).cast("string").alias("license"), F.lit(None).cast("double").alias("cosine")).where("false")
    known = weights.select("term", "idf").distinct()
    rare = math.log1p(len({r["template"] for r in rows}))
    key = ["path", "template", "passage"]
    counted = (_passages(files, _patterns(rows)).select("path", "template", F.xxhash64("words").alias("passage"), "words").distinct()
               .select(*key, F.explode("words").alias("term")).groupBy(*key, "term").count().join(known, "term", "left")
               .withColumn("own", frequency(F.col("count")) * F.coalesce("idf", F.lit(rare))))
    counted = saved(counted.select(*key, "term", "own"), "license-passages")
    cosine = F.round(F.sum(F.col("own") * F.col("weight")) / F.sqrt(F.sum(F.col("own") * F.col("own"))) / F.max("size"), 6)
    return (counted.join(weights.select("template", "term", "weight", "size"), ["template", "term"], "left")
            .groupBy(*key).agg(cosine.alias("cosine")).where(F.col("cosine") >= MIN_COSINE)
            .join(weights.select("template", "license").distinct(), "template")
            .groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("b")).select("path", "b.license", "b.cosine"))


def directory(file: Column) -> Column:
    """The path without its last part; empty for a file at the top."""
    return F.regexp_replace(file, "/?[^/]*$", "")


def file_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``(path, license, cosine, inherited_from)`` for each row of ``files(path, text)``.

    ``inherited_from`` is the directory whose licence file decides, null for a file with a notice
    of its own.  Without either, and for null paths, the licence is null.  Of several licence
    files in a directory the one nearest to its template counts; rows that share a path share
    the best notice among them.  ``templates`` has ``license`` and ``text``.
    """
    own = saved(notices(files.select("path", "text").where("path is not null"), templates), "license-notices")
    name = F.regexp_extract("path", "[^/]*$", 0)
    given = (own.where(name.rlike(LICENSE_FILE)).groupBy(directory(F.col("path")).alias("dir"))
             .agg(F.max(F.struct("cosine", "license")).alias("b")).select("dir", F.col("b.license").alias("given")))
    given = saved(given, "license-directories")
    # each directory once, however many files it has, with all the directories above it
    parts = F.split("own_dir", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/")))
    nearest = (files.select(directory(F.col("path")).alias("own_dir")).where("own_dir is not null").distinct()
               .select("own_dir", F.explode(F.array_distinct(above)).alias("dir")).join(given, "dir")
               .groupBy("own_dir").agg(F.max(F.struct(F.length("dir").alias("n"), "dir", "given")).alias("b"))
               .select("own_dir", "b.dir", "b.given"))
    nearest = saved(nearest, "license-directories")
    return (files.select("path").join(own, "path", "left").withColumn("own_dir", directory(F.col("path")))
            .join(nearest, "own_dir", "left")
            .select("path", F.coalesce("license", "given").alias("license"), "cosine",
                    F.when(F.col("license").isNull(), F.col("dir")).alias("inherited_from")))

"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds one posting (term, document, position) for each corpus word that a
benchmark item uses; other words can never be part of a match.  A passage is looked up from
its rarest terms.  A posting of one, less the term's place in the item, tells where the item
would start; documents in which two such terms agree on that, give or take a few words,
are candidates.  There the postings of all the item's terms are compared: in a row for exact
matches, and with a few of them changed or moved for near ones.

Common words are looked at only in candidates, so what Spark shuffles is small beside the
corpus.  Everything is DataFrame operations, and no document and no term is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.store import saved

WINDOW_WORDS = 10
#: A near match has so many words of an item in a row, and of ``NEAR_WORDS`` consecutive words all
#: but ``NEAR_MISSING`` (fewer in shorter items) at most ``NEAR_SHIFT`` positions from their place.
SEED_WORDS, NEAR_WORDS, NEAR_MISSING, NEAR_SHIFT = 5, 20, 3, 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Two words of a near match differ by at most twice ``NEAR_SHIFT`` in where they put its start.
BAND = 2 * NEAR_SHIFT + 1


def words(text: Column) -> Column:
    """Words in lower case (A-Z only): runs of ASCII letters, digits and anything that is not ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def item_words(items: DataFrame) -> DataFrame:
    """``(item, item_id, w)``: the numbered items with their words.  Texts that share an id stay apart,
    as a phrase must lie in one of them."""
    listed = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).distinct()
    return saved(listed.select(F.monotonically_increasing_id().alias("item"), "item_id", "w"), "item-words")


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``(row, position, term_id, doc_id)`` of the corpus words in ``vocabulary(term, term_id)``.

    ``row`` numbers the rows of ``docs``, as ids may repeat or be null.  The empty term stands for the end
    of a document: its posting gives the word count, also of texts without words, and alone has the ``doc_id``.
    """
    d = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                    F.concat(words(F.col("text").cast("string")), F.array(F.lit(""))).alias("w"))
    return (d.select("row", "doc_id", F.posexplode("w").alias("position", "term")).join(vocabulary, "term")
            .select("row", "position", "term_id", F.when(F.col("term") == "", F.col("doc_id")).alias("doc_id")))


def index_items(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The word count ``(row, doc_id, n_words)`` of each row of ``docs``, the postings of the items'
    words in them, and the words ``(item, size, place, term_id)`` of the items."""
    terms = listed.select("item", F.size("w").alias("size"), F.posexplode("w").alias("place", "term"))
    end = docs.sparkSession.createDataFrame([("",)], "term string")
    vocabulary = saved(terms.select("term").union(end).distinct()
                       .select("term", F.monotonically_increasing_id().alias("term_id")), "item-vocabulary")
    end_id = vocabulary.where("term = ''").first()["term_id"]
    index = saved(build_index(docs, vocabulary), "phrase-index")
    sizes = index.where(F.col("term_id") == end_id).select("row", "doc_id", F.col("position").cast("bigint").alias("n_words"))
    postings = index.where(F.col("term_id") != end_id).drop("doc_id")
    return sizes, postings, saved(terms.join(vocabulary, "term").drop("term"), "item-terms")


def rarest(terms: DataFrame, counts: DataFrame, window: int, n: int) -> DataFrame:
    """``(item, size, place, term_id)``: the words that are among the ``n`` rarest of some ``window`` consecutive ones."""
    listed = terms.join(counts, "term_id", "left").groupBy("item", "size").agg(F.array_sort(F.collect_list(
        F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term_id"))).alias("w"))
    length = F.least(F.col("size"), F.lit(window))
    starts = listed.select("item", "size", "w", length.alias("length"), F.explode(F.sequence(F.lit(1), F.col("size") - length + 1)).alias("at"))
    by_count = F.array_sort(F.transform(F.slice("w", F.col("at"), F.col("length")), lambda x: F.struct(x["n"], x["place"], x["term_id"])))
    return starts.select("item", "size", F.explode(F.slice(by_count, 1, n)).alias("r")).select("item", "size", "r.place", "r.term_id").distinct()


def candidates(postings: DataFrame, marks: DataFrame) -> DataFrame:
    """``(row, item, band)``: where two of the words in ``marks`` (the only one of items of one word)
    put the start of the item within ``BAND`` positions: from ``(band - 1) * BAND`` to ``(band + 1) * BAND - 1``."""
    band = F.floor((F.col("position") - F.col("place")) / BAND)
    near = postings.join(marks, "term_id").select("row", "item", "size", "place", F.explode(F.array(band, band + 1)).alias("band"))
    return (near.groupBy("row", "item", "band").agg(F.min("place").alias("a"), F.max("place").alias("z"), F.max("size").alias("size"))
            .where("a < z or size = 1").select("row", "item", "band"))


def met_words(postings: DataFrame, terms: DataFrame, where: DataFrame) -> DataFrame:
    """``(row, item, size, place, shift)``: words of the items that stand in the documents at or near the
    candidate places ``where``; ``shift`` is the position at which the item would start."""
    shift = F.col("position") - F.col("place")
    # both sides grow with the corpus, so the join is the same at every size
    met = postings.hint("merge").join(where.join(terms, "item"), ["row", "term_id"])
    return (met.where(shift.between((F.col("band") - 2) * BAND, (F.col("band") + 2) * BAND))
            .select("row", "item", "size", "place", shift.alias("shift")).distinct())


def find_runs(met: DataFrame) -> DataFrame:
    """``(row, item, size, shift, first, last)``: the positions of each maximal run of an item's words in a document."""
    order = Window.partitionBy("row", "item", "shift").orderBy("place")
    return (met.withColumn("run", F.col("place") - F.row_number().over(order)).groupBy("row", "item", "shift", "run")
            .agg(F.max("size").alias("size"), (F.min("place") + F.col("shift")).alias("first"), (F.max("place") + F.col("shift")).alias("last"))
            .drop("run"))


def find_near(met: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(row, item)``: items of which a passage occurs with few words changed or inserted, around one of the
    runs ``seeds``."""
    words_near = met.join(seeds.select("row", "item", F.col("shift").alias("seed")).distinct(), ["row", "item"])
    words_near = words_near.where(F.abs(F.col("shift") - F.col("seed")) <= NEAR_SHIFT).select("row", "item", "seed", "size", "place").distinct()
    ahead = Window.partitionBy("row", "item", "seed").orderBy("place").rangeBetween(0, NEAR_WORDS - 1)
    size = F.least("size", F.lit(NEAR_WORDS))
    enough = size - F.floor(size * NEAR_MISSING / NEAR_WORDS)
    return words_near.withColumn("n", F.count(F.lit(1)).over(ahead)).where(F.col("n") >= enough).select("row", "item").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, with_near: bool = False) -> DataFrame:
    """How much of each row of ``docs`` is benchmark text.

    Columns: ``doc_id``; ``n_words``; ``n_hit``, its words inside an occurrence of ``window``
    consecutive item words; ``n_items``, the items these come from; ``items_sha256``, a digest of
    their sorted, comma-joined ids; ``contaminated``.  An item with fewer words than ``window`` has to
    occur as a whole.  Null and empty texts have no words and are clean.  Items that share an id
    count once; an item with a null id counts as a hit but not among the items.

    ``with_near`` adds ``near_items``: the sorted, comma-joined ids of the items of which a passage
    occurs with few words changed or inserted, or none.  The other columns are of exact matches only.
    """
    listed = item_words(items)
    sizes, postings, terms = index_items(docs, listed)
    counts = saved(postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    marks = rarest(terms, counts, window, 2)
    if with_near:  # of so many words, two are left when the allowed number is missing
        marks = marks.union(rarest(terms, counts, NEAR_WORDS, NEAR_MISSING + 2)).distinct()
    where = saved(candidates(postings, saved(marks, "item-marks")), "passage-candidates")
    met = saved(met_words(postings, terms, where), "passage-words")
    runs = saved(find_runs(met), "passage-runs")
    long = lambda words: F.col("last") - F.col("first") + 1 >= F.least("size", F.lit(words))

    ids = listed.select("item", "item_id")
    matches = runs.where(long(window))
    reach = F.max("last").over(Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    hits = (matches.select("row", "first", "last").distinct()
            .withColumn("new", F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(reach, F.lit(-1)))))
            .groupBy("row").agg(F.sum("new").alias("n_hit")))
    found = matches.join(ids, "item").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    result, near = sizes.join(saved(hits.join(found, "row"), "contaminated"), "row", "left"), []
    if with_near:
        close = find_near(met, runs.where(long(SEED_WORDS))).join(ids, "item").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("near"))
        result, near = result.join(saved(close, "near-items"), "row", "left"), [F.concat_ws(",", "near").alias("near_items")]
    return result.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(F.coalesce("items", F.array())).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), *near)

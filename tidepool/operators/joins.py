"""Joins: strategy hints, outer joins with defaults, co-groups, lookups and products.

Without a hint Spark broadcasts a side only below its own threshold in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strategy names accepted by ``hinted_join`` and the Spark hint each one maps to.
# "first" is the left input, "second" the right one.
STRATEGIES = {
    "automatic": (None, None),
    "broadcast first": ("left", "broadcast"),
    "broadcast second": ("right", "broadcast"),
    "hash first": ("left", "shuffle_hash"),
    "hash second": ("right", "shuffle_hash"),
    "sort-merge": ("both", "merge"),
    "tiny": ("right", "broadcast"),   # right side declared small
    "huge": ("left", "broadcast"),    # right side declared large: broadcast the other one
}

# Sides an outer join must keep whole, which therefore cannot be broadcast.
_PRESERVED = {"left": {"left"}, "left_outer": {"left"}, "right": {"right"}, "right_outer": {"right"},
              "full": {"left", "right"}, "full_outer": {"left", "right"}, "outer": {"left", "right"}}


def hinted_join(left: DataFrame, right: DataFrame, on, how: str = "inner",
                strategy: str = "automatic") -> DataFrame:
    """Join with one of the named strategies.

    Broadcasting the side an outer join preserves is rejected with ``ValueError``
    (Spark would silently ignore such a hint).
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; choose from {sorted(STRATEGIES)}")
    side, hint = STRATEGIES[strategy]
    if hint == "broadcast" and side in _PRESERVED.get(how, set()):
        raise ValueError(f"cannot broadcast the {side} side of a {how} join: it is the preserved side")
    if side in ("left", "both"):
        left = left.hint(hint)
    if side in ("right", "both"):
        right = right.hint(hint)
    return left.join(right, on=on, how=how)


def outer_join_with_defaults(left: DataFrame, right: DataFrame, on: str, how: str,
                             left_defaults: dict[str, object], right_defaults: dict[str, object],
                             key_out: str | None = None) -> DataFrame:
    """Outer join where a *missing record* (not a null value) takes the defaults.

    A marker column on each side tells a missing record from a null value; the
    key is coalesced from both sides.
    """
    lk, rk = F.col("__l." + on), F.col("__r." + on)
    lj = left.withColumn("__lm", F.lit(True)).alias("__l")
    rj = right.withColumn("__rm", F.lit(True)).alias("__r")
    j = lj.join(rj, lk == rk, how)
    cols = [F.coalesce(lk, rk).alias(key_out or on)]
    for c, d in left_defaults.items():
        cols.append(F.when(F.col("__lm").isNull(), F.lit(d)).otherwise(F.col("__l." + c)).alias(c))
    for c, d in right_defaults.items():
        cols.append(F.when(F.col("__rm").isNull(), F.lit(d)).otherwise(F.col("__r." + c)).alias(c))
    return j.select(*cols)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str,
            left_order: str, right_order: str) -> DataFrame:
    """One row per key found on either side, with both sides' records as arrays.

    Each side is grouped separately (records sorted by ``*_order``), then the two
    grouped tables are fully joined; a missing side is an empty array.
    """
    def grouped(df, name, order):
        fields = [order] + [c for c in df.columns if c != order]
        packed = F.struct(*[F.col(c) for c in fields])
        g = df.groupBy(F.col(key).alias("__k")).agg(F.sort_array(F.collect_list(packed)).alias(name))
        # restore the record's own field order after sorting by the order field
        restore = F.transform(F.col(name), lambda r: F.struct(*[r[c].alias(c) for c in df.columns]))
        return g.withColumn(name, restore)

    lg = grouped(left, left_name, left_order).alias("__a")
    rg = grouped(right, right_name, right_order).alias("__b")
    j = lg.join(rg, F.col("__a.__k") == F.col("__b.__k"), "full")
    empty_l = F.array().cast(lg.schema[left_name].dataType)
    empty_r = F.array().cast(rg.schema[right_name].dataType)
    return j.select(F.coalesce(F.col("__a.__k"), F.col("__b.__k")).alias(key),
                    F.coalesce(F.col("__a." + left_name), empty_l).alias(left_name),
                    F.coalesce(F.col("__b." + right_name), empty_r).alias(right_name))


def first_match_lookup(lookup: DataFrame, key: Column, order: str, values: list[str]) -> DataFrame:
    """Reduce a lookup list to its first entry (smallest ``order``) per ``key``.

    Returns columns ``__key`` and ``values``.  This is a partial aggregate, so a
    key listed very often is combined before the shuffle.
    """
    first = F.min(F.struct(F.col(order), *[F.col(v) for v in values])).alias("__first")
    g = lookup.groupBy(key.alias("__key")).agg(first)
    return g.select("__key", *[F.col("__first." + v).alias(v) for v in values])


#: Rows up to which a side declared small is shipped to every task.
SMALL_ROWS = 100_000


def cross_pairs(left: DataFrame, right: DataFrame, small: str | None = None) -> DataFrame:
    """Cartesian product.  It is what the caller asked for, so its output grows with
    ``len(left) * len(right)``.

    ``small`` ("left" or "right") declares a side small: it is shipped to every task if it has at
    most ``SMALL_ROWS`` rows.  Otherwise both sides are cut into strips, and each pair of strips
    is a cell of a grid that any task can take, so neither side has to fit in memory.
    """
    if small not in (None, "left", "right"):
        raise ValueError(f"the small side is 'left' or 'right', not {small!r}")
    side = {"left": left, "right": right}.get(small)
    if side is not None and side.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        return (F.broadcast(left) if small == "left" else left).crossJoin(F.broadcast(right) if small == "right" else right)
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strips = max(1, round(tasks ** 0.5))
    strip = lambda df: F.pmod(F.xxhash64(*df.columns), F.lit(strips))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(strips - 1).cast("bigint")))
    rows = left.select("*", strip(left).alias("__row"), every.alias("__column"))
    columns = right.select("*", strip(right).alias("__column"), every.alias("__row"))
    return rows.hint("merge").join(columns, ["__row", "__column"]).select(*left.columns, *right.columns)

"""Join strategies, outer-join defaults, co-groups, lookups and products."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators import joins
from tidepool.operators.joins import cogroup, cross_pairs, first_match_lookup, hinted_join, outer_join_with_defaults


@pytest.fixture()
def sides(spark):
    left = spark.createDataFrame([(10, "buoy"), (11, "anchor"), (12, "winch")], "id int, name string")
    right = spark.createDataFrame([(7.5, 11), (40.0, 12), (3.25, 99)], "amount double, id int")
    return left, right


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("strategy,expect", [
    ("broadcast first", "BuildLeft"), ("broadcast second", "BuildRight"),
    ("hash first", "ShuffledHashJoin"), ("hash second", "ShuffledHashJoin"), ("sort-merge", "SortMergeJoin"),
    ("tiny", "BuildRight"), ("huge", "BuildLeft")])
def test_every_strategy_gives_the_same_pairs(spark, sides, strategy, expect):
    left, right = sides
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        j = hinted_join(left, right, "id", "inner", strategy)
        assert expect in plan_of(j)
        assert sorted(r["id"] for r in j.collect()) == [11, 12]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_broadcasting_the_preserved_side_is_rejected(sides):
    left, right = sides
    with pytest.raises(ValueError):
        hinted_join(left, right, "id", "left", "broadcast first")
    with pytest.raises(ValueError):
        hinted_join(left, right, "id", "full", "broadcast second")
    with pytest.raises(ValueError):
        hinted_join(left, right, "id", "inner", "no such strategy")


def test_outer_joins_default_missing_records_not_null_values(spark):
    stock = spark.createDataFrame([("rope", 40), ("lamp", None), ("flag", 2)], "name string, pieces int")
    shelves = spark.createDataFrame([("rope", "B2"), ("lamp", "C1"), ("oar", "A9")], "name string, shelf string")
    full = outer_join_with_defaults(shelves, stock, "name", "full", {"shelf": "none"}, {"pieces": 0})
    got = {r["name"]: (r["shelf"], r["pieces"]) for r in full.collect()}
    # a null value is not a missing record
    assert got == {"rope": ("B2", 40), "lamp": ("C1", None), "flag": ("none", 2), "oar": ("A9", 0)}


def test_cogroup_keeps_both_sides_and_empty_arrays(spark):
    crews = spark.createDataFrame([(5, "gull"), (6, "tern")], "id int, boat string")
    trips = spark.createDataFrame([(71, "gull"), (70, "gull"), (72, "skua")], "trip int, boat string")
    g = cogroup(crews, trips, "boat", "a", "p", "id", "trip")
    got = {r["boat"]: ([x["id"] for x in r["a"]], [x["trip"] for x in r["p"]]) for r in g.collect()}
    assert got == {"gull": ([5], [70, 71]), "tern": ([6], []), "skua": ([], [72])}


def test_first_match_lookup_keeps_smallest_order(spark):
    lk = spark.createDataFrame([(4, "GULL", 9), (8, "gull", 1), (2, "Tern", None)], "seq int, name string, months int")
    got = {r["__key"]: r["months"] for r in first_match_lookup(lk, F.lower("name"), "seq", ["months"]).collect()}
    assert got == {"gull": 9, "tern": None}


def test_cross_pairs_give_the_whole_product(spark):
    a = spark.range(3).withColumnRenamed("id", "l")
    b = spark.range(4).withColumnRenamed("id", "r")
    assert cross_pairs(a, b).distinct().count() == 12
    same = spark.createDataFrame([(1,), (1,), (None,)], "l int")
    assert cross_pairs(same, b).count() == 12


@pytest.mark.parametrize("small", ["left", "right"])
def test_a_small_side_is_shipped_to_every_task(spark, monkeypatch, small):
    a, b = spark.range(30).toDF("l"), spark.range(40).toDF("r")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    declared = cross_pairs(a, b, small=small)
    assert "BroadcastNestedLoopJoin Build" + small.capitalize() in plan(declared) and declared.distinct().count() == 1200
    monkeypatch.setattr(joins, "SMALL_ROWS", 20)  # now neither side is small
    grid = cross_pairs(a, b, small=small)
    assert "SortMergeJoin" in plan(grid) and "Broadcast" not in plan(grid) and grid.distinct().count() == 1200
    with pytest.raises(ValueError):
        cross_pairs(a, b, small="middle")


@pytest.mark.parametrize("how,strategy", [("left", "broadcast second"), ("left", "hash second"),
                                          ("right", "broadcast first"), ("right", "hash first"),
                                          ("full", "sort-merge"), ("left", "automatic")])
def test_outer_joins_under_allowed_strategies(spark, sides, how, strategy):
    left, right = sides
    got = sorted((r["id"], r["name"], r["amount"]) for r in hinted_join(left, right, "id", how, strategy).collect())
    want = sorted((r["id"], r["name"], r["amount"]) for r in left.join(right, "id", how).collect())
    assert got == want

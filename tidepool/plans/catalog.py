"""Catalogue jobs joining products to category weights and labels.

Both tables are fixed-size catalogues; joins use outer-join defaults that
apply when a *record* is missing, not when a value is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import outer_join_with_defaults
from tidepool.sources.tables import read_table


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "categories")


def product_category_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with a known category: points plus the category's weight."""
    c = categories(spark, data_dir).select("category", F.col("weight").alias("cw"))
    j = products(spark, data_dir).join(c, "category")
    return j.select("product", "category", (F.col("points") + F.col("cw")).alias("score"))


PRODUCT_CATEGORY_POINTS_SQL = """
SELECT p.product, p.category, p.points + c.weight AS score FROM products p JOIN categories c ON p.category = c.category
"""


def product_category_weighted(spark: SparkSession, data_dir: str, min_weight: float = 0.1) -> DataFrame:
    """Per product: points times category weight, where that weight exceeds ``min_weight``."""
    c = categories(spark, data_dir).where(F.col("weight") > min_weight).select("category", F.col("weight").alias("cw"))
    j = products(spark, data_dir).join(c, "category")
    return j.select("product", "category", (F.col("points") * F.col("cw")).alias("score"))


PRODUCT_CATEGORY_WEIGHTED_SQL = """
SELECT p.product, p.category, p.points * c.weight AS score
FROM products p JOIN categories c ON p.category = c.category WHERE c.weight > 0.1
"""


def product_category_labels_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its category label, or '-1' when the category row is missing
    (categories right-joined to products)."""
    c = categories(spark, data_dir).select("category", "label").withColumn("__m", F.lit(True))
    p = products(spark, data_dir).select("product", "category")
    j = c.join(p, "category", "right")
    return j.select("product", "category",
                    F.when(F.col("__m"), F.col("label")).otherwise(F.lit("-1")).alias("label"))


PRODUCT_CATEGORY_LABELS_RIGHT_SQL = """
SELECT p.product, p.category, CASE WHEN c.category IS NULL THEN '-1' ELSE c.label END AS label
FROM categories c RIGHT JOIN products p ON c.category = p.category
"""


def category_product_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and categories fully joined; missing sides take -1 defaults."""
    p = products(spark, data_dir).select("category", "product", "points")
    c = categories(spark, data_dir).select("category", "label")
    j = outer_join_with_defaults(p, c, "category", "full", {"product": "-1", "points": -1}, {"label": "-1"})
    return j.select("category", "product", F.col("points").cast("int").alias("points"), "label")


CATEGORY_PRODUCT_FULL_SQL = """
SELECT coalesce(p.category, c.category) AS category,
       CASE WHEN p.category IS NULL THEN '-1' ELSE p.product END AS product,
       CASE WHEN p.category IS NULL THEN -1 ELSE p.points END::INTEGER AS points,
       CASE WHEN c.category IS NULL THEN '-1' ELSE c.label END AS label
FROM products p FULL JOIN categories c ON p.category = c.category
"""

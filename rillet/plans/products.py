"""Jobs over order lines reported by two channels (``product_orders``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.joins import bounded_broadcast
from rillet.operators.pairs import count_pairs
from rillet.operators.partitioning import partition_custom, with_partition_id
from rillet.operators.routing import union_all_checked, union_distinct_sql
from rillet.tables import read_table

# Products whose numbers of buyers are broadcast (a name and a number each); beyond it they are shuffled.
MAX_BROADCAST_PRODUCTS = 200_000
# Pairs of alike products that are broadcast (two names and a number each); beyond it they are shuffled.
MAX_BROADCAST_PAIRS = 1_000_000
COLUMNS = ["seq", "channel", "user_id", "product", "amount"]


def product_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_orders")


def channel_streams(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stream A: channel ``a`` with amount > 2.  Stream B: channel ``b`` with amount > 1."""
    p = product_orders(spark, base_dir).select(*COLUMNS)
    a = p.filter((F.col("channel") == "a") & (F.col("amount") > 2))
    b = p.filter((F.col("channel") == "b") & (F.col("amount") > 1))
    return a, b


def product_orders_union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both filtered streams merged, duplicates kept, after checking that their types match."""
    a, b = channel_streams(spark, base_dir)
    return union_all_checked(a, b)


def product_orders_union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL ``UNION`` of the two filtered streams registered as views: distinct order lines."""
    a, b = channel_streams(spark, base_dir)
    return union_distinct_sql(spark, {"orders_a": a, "orders_b": b}, ["user_id", "product", "amount"])


def product_basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which two products the same users buy, and how much more often than chance (``lift``).

    A user bought a product if one of their lines for it has an amount above 0.
    """
    bought = product_orders(spark, base_dir).where("amount > 0").select("user_id", "product").distinct()
    users = bought.agg(F.count_distinct("user_id")).first()[0]
    buyers = bounded_broadcast(bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")), MAX_BROADCAST_PRODUCTS)
    a = buyers.select(F.col("product").alias("item_a"), F.col("n").alias("buyers_a"))
    b = buyers.select(F.col("product").alias("item_b"), F.col("n").alias("buyers_b"))
    lift = F.col("together") * F.lit(float(users)) / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return count_pairs(bought, "user_id", "product").join(a, "item_a").join(b, "item_b").select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("together").alias("users"), lift.alias("lift"))


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` products per buyer that they have not bought, judged by what buyers of the same products also buy.

    Two products are as alike as the cosine of their sets of buyers.  A product's score is the sum of its likeness to
    each product that the user bought.
    """
    bought = product_orders(spark, base_dir).where("amount > 0").select("user_id", "product").distinct()
    buyers = bounded_broadcast(bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")), MAX_BROADCAST_PRODUCTS)
    a = buyers.select(F.col("product").alias("item_a"), F.col("n").alias("n_a"))
    b = buyers.select(F.col("product").alias("item_b"), F.col("n").alias("n_b"))
    cosine = F.col("together") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    # Decimals add up to the same sum in any order, so ties stay ties.
    alike = count_pairs(bought, "user_id", "product").join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", cosine.cast("decimal(18,17)").alias("likeness"))
    both_ways = alike.select(F.inline(F.array(
        F.struct(F.col("item_a").alias("product"), F.col("item_b").alias("other"), "likeness"),
        F.struct(F.col("item_b").alias("product"), F.col("item_a").alias("other"), "likeness"))))
    # Each product also leads to itself, which marks what a user owns.
    itself = buyers.select("product", F.col("product").alias("other"), F.lit(0).cast("decimal(18,17)").alias("likeness"))
    leads = bounded_broadcast(both_ways.unionByName(itself), MAX_BROADCAST_PAIRS)
    # A user's products sit together before they are joined, so that the many offers need no shuffle of their own.
    offers = bought.repartition("user_id").join(leads, "product").select(
        "user_id", F.col("other").alias("product"), "likeness", (F.col("other") == F.col("product")).alias("owned"))
    scored = (offers.groupBy("user_id", "product")
              .agg(F.round(F.sum("likeness"), 6).cast("double").alias("score"), F.bool_or("owned").alias("owned"))
              .where("not owned and score > 0"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "product", "score")


def partition_custom_by_key(spark: SparkSession, base_dir: str, num_partitions: int = 8) -> DataFrame:
    """Place each order line in partition ``user_id mod n`` and report the partition it sits in."""
    p = product_orders(spark, base_dir).select("seq", "user_id")
    placed = partition_custom(p, F.pmod(F.col("user_id"), F.lit(num_partitions)).cast("int"), num_partitions)
    return with_partition_id(placed, "partition")


# ------------------------------------------------------------- DuckDB SQL ---

UNION_ALL_SQL = """
SELECT seq, channel, user_id, product, amount FROM product_orders WHERE channel = 'a' AND amount > 2
UNION ALL
SELECT seq, channel, user_id, product, amount FROM product_orders WHERE channel = 'b' AND amount > 1
"""

UNION_DISTINCT_SQL = """
SELECT user_id, product, amount FROM product_orders WHERE channel = 'a' AND amount > 2
UNION
SELECT user_id, product, amount FROM product_orders WHERE channel = 'b' AND amount > 1
"""

CUSTOM_PARTITION_SQL = """
SELECT seq, user_id, CAST(user_id % 8 AS INTEGER) AS partition FROM product_orders
"""

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product FROM product_orders WHERE amount > 0),
n AS (SELECT product, count(*) AS buyers FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS users,
       count(*) * (SELECT count(DISTINCT user_id) FROM b) / CAST(any_value(nx.buyers) * any_value(ny.buyers) AS DOUBLE) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.product < y.product
JOIN n nx ON nx.product = x.product JOIN n ny ON ny.product = y.product
GROUP BY x.product, y.product
"""

RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product FROM product_orders WHERE amount > 0),
n AS (SELECT product, count(*) AS buyers FROM b GROUP BY product),
l AS (
  SELECT x.product, y.product AS other, count(*) / sqrt(any_value(nx.buyers) * any_value(ny.buyers)) AS likeness
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.product <> y.product
  JOIN n nx ON nx.product = x.product JOIN n ny ON ny.product = y.product
  GROUP BY ALL
), s AS (
  SELECT b.user_id, l.other AS product, round(sum(l.likeness), 6) AS score FROM b JOIN l ON l.product = b.product GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product) AS INTEGER) AS rank, product, score
FROM s ANTI JOIN b USING (user_id, product) WHERE score > 0 QUALIFY rank <= 5
"""

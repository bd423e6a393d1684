"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.orders import ORDER_KEYS
from tillroll.session import materialize

# Products of one basket that a row pairs with the rest of it; larger baskets are split.
ROW_PRODUCTS = 200


def products_bought_together(clean: DataFrame, min_pct: float = 1, row_products: int = ROW_PRODUCTS) -> DataFrame:
    """Pairs of products found together in at least ``min_pct`` percent of baskets.

    A basket holds the sale lines with a positive quantity of one order; a product
    counts once in it. Both products of such a pair are at least as frequent as the
    pair, so rarer ones leave before pairs are formed, and no more than
    100 / ``min_pct`` times the mean basket size stay. Baskets travel as lists, in rows
    that pair a few hundred products each, so a huge basket spreads over tasks.

    ``product_a`` comes first in code-point order. Confidences are the share of baskets
    with one product that hold the other; ``lift`` compares the pair with chance.
    """
    keys = [F.col(k).alias(f"k{n}") for n, k in enumerate(ORDER_KEYS)]
    held = materialize(clean.where(~F.col("IsReturn") & (F.col("Quantity") > 0))
                       .select(*keys, F.col("StockCode").alias("product")).distinct())
    key = ["k0", "k1", "k2"]
    baskets = held.select(*key).distinct().count()
    frequent = materialize(held.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
                           .where(100 * F.col("baskets") >= min_pct * F.lit(baskets)))
    lists = (held.join(frequent.select("product"), "product").groupBy(*key)
             .agg(F.array_sort(F.collect_list("product")).alias("products")).where(F.size("products") > 1)
             .select("products", F.explode(F.sequence(
                 F.lit(1), F.size("products"), F.lit(row_products))).alias("first")))
    firsts = lists.repartition(F.xxhash64("products", "first")).select(
        "products", F.posexplode(F.slice("products", F.col("first"), row_products)).alias("at", "product_a"),
        "first")
    pairs = (firsts.select("product_a", F.explode(F.slice(
        "products", F.col("first") + F.col("at") + 1, F.size("products"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
        .where(100 * F.col("baskets_both") >= min_pct * F.lit(baskets)))
    for side in ("a", "b"):
        pairs = pairs.join(frequent.select(F.col("product").alias(f"product_{side}"),
                                           F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    both, one, other = (F.col(f"baskets_{c}").cast("double") for c in ("both", "a", "b"))
    return pairs.select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_both",
                        (both / one).alias("confidence_ab"), (both / other).alias("confidence_ba"),
                        (both * baskets / (one * other)).alias("lift"))

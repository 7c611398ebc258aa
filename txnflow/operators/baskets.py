"""Products that are bought in the same transaction more often than by chance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators.reports import accepted_messages


def products_bought_together(parsed: DataFrame, support: Decimal = Decimal("0.001")) -> DataFrame:
    """Pairs of products that at least a share ``support`` of all transactions have in common.

    Input is ``parse_records`` output. The products of a transaction are the distinct names over all
    its accepted records; transactions without a named product don't count. ``lift`` is how much
    more often a pair occurs than if products were chosen independently.

    A frequent pair consists of frequent products, so rare ones are dropped before pairs are
    formed. With k products in a transaction on average, k / ``support`` products at most are
    frequent, however large the table is; that also bounds what is broadcast.
    """
    names = F.array_distinct(F.filter(F.col("transaction_items.product_name"), lambda name: name.isNotNull()))
    bought = accepted_messages(parsed).select(F.lower("transaction_id").alias("id"), F.explode(names).alias("product")).distinct().checkpoint()
    n = bought.select("id").distinct().count()
    least = F.lit(support * n)
    frequent = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).checkpoint()
    baskets = bought.join(F.broadcast(frequent.select("product")), "product").groupBy("id").agg(F.array_sort(F.collect_list("product")).alias("products"))
    pairs = (
        baskets.select("products", F.posexplode("products").alias("at", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("transactions")).where(F.col("transactions") >= least)
    )
    for side in ("a", "b"):
        counts = frequent.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"transactions_{side}"))
        pairs = pairs.join(F.broadcast(counts), f"product_{side}")
    expected = F.col("transactions_a").cast("double") * F.col("transactions_b")
    return pairs.select("product_a", "product_b", "transactions", "transactions_a", "transactions_b", (F.col("transactions") * F.lit(float(n)) / expected).alias("lift"))

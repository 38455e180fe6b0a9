"""Inventory, cohort and revenue analytics over the shop tables.

Each function takes DataFrames and column-level knowledge of the shop schema
and returns a DataFrame; nothing is collected.  Aggregations run before joins
wherever the result allows it (stock per product, revenue per order, activity
per customer and month), so the joins move pre-reduced rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import month_index, month_start, round_ratio_half_up
from tessera.operators.rank import numbered

CANCELLED = "Cancelled"

# Spend needed for the next loyalty tier: Bronze -> 500, Silver -> 2000, Gold -> 5000.
TIER_THRESHOLDS = {"Bronze": 500, "Silver": 2000, "Gold": 5000}


def active_order(status_col: str = "order_status"):
    """An order counts as activity unless its status is missing or cancelled."""
    s = F.col(status_col)
    return s.isNotNull() & (s != F.lit(CANCELLED))


def stock_on_hand(stock: DataFrame) -> DataFrame:
    """Total non-null quantity per product over every stock row."""
    return stock.groupBy("product_id").agg(F.sum("quantity").alias("total_on_hand"))


def reorder_report(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Active products whose total stock is below their reorder level."""
    on_hand = stock_on_hand(stock)
    active = (products
              .filter((F.col("is_active") == F.lit(True)) & F.col("reorder_level").isNotNull())
              .select("product_id", "product_name", "reorder_level", "cost_price"))
    total = F.coalesce(F.col("total_on_hand"), F.lit(0)).cast("bigint")
    return (active.join(on_hand, "product_id", "left")
            .withColumn("total_on_hand", total)
            .filter(F.col("total_on_hand") < F.col("reorder_level"))
            .withColumn("reorder_qty",
                        (F.col("reorder_level") - F.col("total_on_hand")).cast("bigint"))
            .select("product_id", "product_name", "total_on_hand", "reorder_level",
                    "reorder_qty", "cost_price"))


def restock_cost(report: DataFrame) -> DataFrame:
    """Cost of restocking every product in a reorder report, and their count."""
    cost = F.col("reorder_qty").cast("decimal(20,0)") * F.col("cost_price")
    return report.agg(
        F.sum(cost).cast("decimal(38,2)").alias("total_restock_cost"),
        F.count(F.lit(1)).alias("product_count_needing_restock"))


def transfer_suggestions(products: DataFrame, stock: DataFrame,
                         warehouses: DataFrame) -> DataFrame:
    """Candidate moves from warehouses above a product's mean stock to those below.

    The mean is exact (sum and count over a window per product, rounded half
    away from zero to two decimals).  Stock is shuffled by product once: the
    surplus and deficit sides reuse that exchange and the pairing join needs
    no further shuffle.  Pairs per product are bounded by its stock rows.
    """
    per_product = Window.partitionBy("product_id")
    counted = stock.filter(F.col("quantity").isNotNull()).select("product_id", "warehouse_id",
                                                                 "quantity")
    mean = round_ratio_half_up(F.sum("quantity").over(per_product),
                               F.count("quantity").over(per_product), 2)
    rows = (counted.withColumn("avg_q", mean)
            .join(products.select("product_id", "product_name"), "product_id")
            .join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
            .withColumn("diff", F.col("quantity").cast("decimal(12,0)") - F.col("avg_q")))
    surplus = rows.filter(F.col("diff") > 0).select(
        "product_id", "product_name", F.col("warehouse_name").alias("from_warehouse"),
        F.col("diff").alias("surplus"))
    deficit = rows.filter(F.col("diff") < 0).select(
        "product_id", F.col("warehouse_name").alias("to_warehouse"),
        (-F.col("diff")).alias("need"))
    units = F.floor(F.least(F.col("surplus"), F.col("need"))).cast("int")
    return (surplus.join(deficit, "product_id")
            .select("product_id", "product_name", "from_warehouse", "to_warehouse",
                    units.alias("suggested_transfer_units"))
            .filter(F.col("suggested_transfer_units") > 0))


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Customers per registration month; unknown registration is its own row."""
    return (customers.groupBy(month_start("registration_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("total_customers")))


def active_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with at least one active order."""
    return (orders.filter(active_order())
            .select("customer_id", month_start("order_date").alias("month"))
            .distinct())


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each registration cohort active in each later month.

    Activity is reduced to one row per customer (the set of active months,
    bounded by the calendar), which comes out partitioned by customer and
    joins the cohort table without a second shuffle of the orders.
    """
    cohorts = (customers.filter(F.col("registration_date").isNotNull())
               .select("customer_id", month_start("registration_date").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers_in_cohort"))
    since = (month_index("month") - month_index("cohort_month")).cast("int")
    active = (_months_per_customer(orders).join(cohorts, "customer_id")
              .select("cohort_month", F.explode("months").alias("month"))
              .withColumn("months_since_signup", since)
              .filter(F.col("months_since_signup") >= 0)
              .groupBy("cohort_month", "months_since_signup")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort_month")
            .withColumn("retention_rate",
                        round_ratio_half_up("active_customers", "customers_in_cohort", 4)
                        .cast("decimal(10,4)"))
            .select("cohort_month", "months_since_signup", "active_customers",
                    "customers_in_cohort", "retention_rate"))


def _months_per_customer(orders: DataFrame) -> DataFrame:
    """Each customer's set of active months, one row per customer.

    The set is bounded by the number of calendar months, however many orders
    a customer places, so a very active customer cannot blow up one task.
    """
    return (orders.filter(active_order())
            .groupBy("customer_id")
            .agg(F.collect_set(month_start("order_date")).alias("months")))


def monthly_churn_as_written(orders: DataFrame) -> DataFrame:
    """Month-over-month activity where 'previous' counts only retained customers."""
    per_month = (_months_per_customer(orders)
                 .select(F.explode("months").alias("month"), "months")
                 .withColumn("retained",
                             F.array_contains("months", F.add_months("month", -1))))
    return (per_month.groupBy("month")
            .agg(F.count_if("retained").alias("active_previous_month"),
                 F.count(F.lit(1)).alias("active_current_month"))
            .withColumn("churn_count",
                        F.col("active_previous_month") - F.col("active_current_month"))
            .select("month", "active_previous_month", "active_current_month", "churn_count"))


def monthly_churn_lost(orders: DataFrame) -> DataFrame:
    """Customers active last month and absent this month, for every month.

    Each active (customer, month) contributes to its own month (current,
    retained) and to the next month (previous); a calendar built from the
    first and last active month fills the gaps with zeros.
    """
    per_customer = _months_per_customer(orders)
    events = (per_customer.select(F.explode("months").alias("m"), "months")
              .select(F.explode(F.array(
                  F.struct(F.col("m").alias("month"), F.lit(0).alias("prev"), F.lit(1).alias("cur"),
                           F.array_contains("months", F.add_months("m", -1)).cast("int")
                           .alias("ret")),
                  F.struct(F.add_months("m", 1).alias("month"), F.lit(1).alias("prev"),
                           F.lit(0).alias("cur"), F.lit(0).alias("ret")))).alias("e"))
              .select("e.*"))
    counts = events.groupBy("month").agg(
        F.sum("prev").cast("bigint").alias("previous_active"),
        F.sum("cur").cast("bigint").alias("current_active"),
        F.sum("ret").cast("bigint").alias("retained"))
    bounds = events.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence(
        F.add_months("lo", 1), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    zero = F.lit(0).cast("bigint")
    return (calendar.join(counts, "month", "left")
            .select("month",
                    F.coalesce("previous_active", zero).alias("previous_active"),
                    F.coalesce("current_active", zero).alias("current_active"),
                    F.coalesce("retained", zero).alias("retained"))
            .withColumn("lost", F.col("previous_active") - F.col("retained")))


def tier_upgrade_gap(customers: DataFrame) -> DataFrame:
    """Spend still needed for the next loyalty tier; Platinum and unknown tiers left out."""
    tier = F.col("loyalty_tier")
    target = F.lit(None).cast("int")
    for name, threshold in reversed(list(TIER_THRESHOLDS.items())):
        target = F.when(tier == F.lit(name), F.lit(threshold)).otherwise(target)
    gap = (target.cast("decimal(10,0)") - F.col("total_spent")).cast("decimal(13,2)")
    return (customers.filter(tier.isNotNull() & (tier != F.lit("Platinum")))
            .select("customer_id", "first_name", "last_name", "loyalty_tier", "total_spent",
                    gap.alias("amount_needed_for_upgrade")))


def product_pair_counts(items: DataFrame) -> DataFrame:
    """Line pairs of different products on the same order, per product pair.

    Lines are first reduced to (order, product, lines); a pair's count in an
    order is the product of its two line counts.  The self-join is per order,
    so its cost is bounded by order sizes; adaptive execution splits an
    oversized order's partition.
    """
    per_order = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    a = per_order.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    b = per_order.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    return (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.sum(F.col("na") * F.col("nb")).alias("times_bought_together")))


def product_pairs_top(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent product pairs, ties broken by the product ids."""
    from tessera.operators.relational import top_k
    return top_k(product_pair_counts(items),
                 [F.desc("times_bought_together"), F.asc("product_a"), F.asc("product_b")],
                 k, rank_col="rank")


def discount_revenue(items: DataFrame) -> DataFrame:
    """Revenue of discounted lines against the rest; a null discount is none."""
    kind = F.when(F.col("discount") > 0, F.lit("Discount Applied")).otherwise(F.lit("No Discount"))
    return (items.groupBy(kind.alias("discount_type"))
            .agg(F.sum("subtotal").cast("decimal(38,2)").alias("total_revenue")))


def warehouse_revenue(shipments: DataFrame, items: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Order revenue per shipping warehouse name, once per shipment row.

    Revenue is summed per order first; that aggregate comes out partitioned
    by ``order_id``, so joining the shipment rows to it shuffles only the
    shipments.  The final sum per warehouse name is combined map-side.
    """
    order_rev = items.groupBy("order_id").agg(F.sum("subtotal").alias("order_revenue"))
    shipped = (shipments.select("order_id", "warehouse_id")
               .join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id"))
    return (shipped.join(order_rev, "order_id")
            .groupBy("warehouse_name")
            .agg(F.sum("order_revenue").cast("decimal(38,2)").alias("revenue"))
            .filter(F.col("revenue").isNotNull()))


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with at least one order of any status (a semi-join)."""
    return (customers.join(orders.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "first_name", "last_name"))


def customer_order_history(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, active orders, first and last order and net revenue per customer."""
    order_rev = items.groupBy("order_id").agg(F.sum("subtotal").alias("order_revenue"))
    flagged = orders.select("order_id", "customer_id", "order_date",
                            active_order().alias("active"))
    revenue = (flagged.filter("active").join(order_rev, "order_id")
               .groupBy("customer_id").agg(F.sum("order_revenue").alias("revenue")))
    summary = flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("active").alias("active_orders"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    zero = F.lit(0).cast("bigint")
    return (customers.select("customer_id")
            .join(summary, "customer_id", "left")
            .join(revenue, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders", zero).alias("orders"),
                    F.coalesce("active_orders", zero).alias("active_orders"),
                    "first_order", "last_order",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def inventory_snapshot(counts: DataFrame, as_of: dt.date) -> DataFrame:
    """What the latest count up to the end of ``as_of`` found, per product and warehouse.

    Of several counts of a pair at the same time the largest quantity holds.
    """
    known = counts.filter(F.col("quantity").isNotNull()
                          & (F.col("counted_at") < F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")))
    latest = known.groupBy("product_id", "warehouse_id").agg(
        F.max(F.struct("counted_at", "quantity")).alias("latest"))
    return latest.select("product_id", "warehouse_id", "latest.quantity", "latest.counted_at")


def unshipped_queue(orders: DataFrame, items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Pending orders without a shipment, numbered by value (unknown last), then age."""
    waiting = (orders.filter(F.col("order_status") == "Pending")
               .join(shipments.select("order_id"), "order_id", "left_anti"))
    values = items.groupBy("order_id").agg(F.sum("subtotal").cast("decimal(38,2)").alias("value"))
    queue = waiting.join(values, "order_id", "left").select("order_id", "customer_id", "order_date", "value")
    order = [F.desc_nulls_last("value"), F.asc_nulls_last("order_date"), F.asc_nulls_last("order_id")]
    return numbered(queue, order).select("position", *queue.columns)


def churn_table(customers: DataFrame, orders: DataFrame, items: DataFrame, cutoff: dt.date,
                feature_months: int = 6, label_months: int = 3) -> DataFrame:
    """Spend, visits and discount use in the months before ``cutoff``, and who left after it.

    Orders from ``cutoff`` on only decide ``churn``, so the features cannot
    leak what the label tells.
    """
    day = F.lit(cutoff)
    start, end = (F.add_months(day, m).cast("timestamp_ntz") for m in (-feature_months, label_months))
    lines = items.groupBy("order_id").agg(F.sum("subtotal").alias("spend"),
                                          F.count_if(F.col("discount") > 0).alias("discounted"))
    before = F.col("order_date") < day.cast("timestamp_ntz")
    people = (orders.filter(active_order() & (F.col("order_date") >= start) & (F.col("order_date") < end))
              .join(lines, "order_id", "left").groupBy("customer_id")
              .agg(F.count_if(before).alias("visits"), F.count_if(~before).alias("later"),
                   F.sum(F.when(before, F.col("spend"))).alias("spend"),
                   F.sum(F.when(before, F.col("discounted"))).alias("discounted"))
              .filter("visits > 0"))
    return customers.select("customer_id").join(people, "customer_id").select(
        "customer_id",
        (F.coalesce(F.col("spend").cast("double"), F.lit(0.0)) / feature_months).alias("monthly_spend"),
        (F.col("visits") / feature_months).alias("visits_per_month"),
        F.coalesce("discounted", F.lit(0)).alias("discount_usage"),
        (F.col("later") == 0).cast("int").alias("churn"))


def allocate_stock(queue: DataFrame, items: DataFrame, snapshot: DataFrame, slice_orders: int = 10_000) -> DataFrame:
    """Stock given out to the lines of waiting orders, first in the queue first, and what is missing.

    ``queue`` has ``order_id`` and ``position``.  What earlier lines asked for is
    summed per stretch of the queue first, so a product that most orders want
    is spread over as many tasks as it has stretches.
    """
    stock = snapshot.groupBy("product_id").agg(F.greatest(F.sum("quantity"), F.lit(0)).alias("stock"))
    lines = (items.filter(F.col("quantity") >= 1).select("order_item_id", "order_id", "product_id", "quantity")
             .join(queue.select("order_id", "position"), "order_id")
             .withColumn("stretch", F.floor(F.col("position") / slice_orders)))
    earlier = lambda w: F.coalesce(F.sum("quantity").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = lines.groupBy("product_id", "stretch").agg(F.sum("quantity").alias("quantity")).select(
        "product_id", "stretch", earlier(Window.partitionBy("product_id").orderBy("stretch")).alias("asked"))
    within = earlier(Window.partitionBy("product_id", "stretch").orderBy("position", "order_item_id"))
    left = F.coalesce("stock", F.lit(0)) - F.col("asked") - F.col("within")
    return (lines.withColumn("within", within).join(stretches, ["product_id", "stretch"])
            .join(stock, "product_id", "left")
            .withColumn("allocated", F.greatest(F.lit(0), F.least(F.col("quantity"), left)).cast("long"))
            .select("order_item_id", "order_id", "product_id", "position", "quantity", "allocated",
                    (F.col("quantity") - F.col("allocated")).alias("missing")))

"""Workload queries the results measure, run directly on the order tables.

Both are classic decision-support queries.  Aggregation happens before joins
wherever the grouping allows it, so the large line table is reduced on the
map side before it is shuffled, and the joins see one row per order or part.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

TOP_ORDERS = 10


def _day(day: str | dt.datetime) -> F.Column:
    value = dt.datetime.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(value).cast("timestamp_ntz")


def _top_revenue_inputs(lineitem, orders, customer, segment, day):
    cutoff = _day(day)
    customers = customer.filter(F.col("c_mktsegment") == segment).select("c_custkey")
    open_orders = orders.filter(F.col("o_orderdate") < cutoff).select(
        "o_orderkey", "o_custkey", "o_orderdate"
    )
    lines = lineitem.filter(F.col("l_shipdate") > cutoff)
    return customers, open_orders, lines


def workload_top_revenue(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    segment: str = "MACHINERY",
    day: str = "1995-03-15 00:00:00",
) -> DataFrame:
    """The ten highest-revenue unshipped orders of one market segment.

    Revenue is the sum of ``l_extendedprice * (1 - l_discount)`` over the
    matching (customer, order, line) triples, grouped by (order, order date).
    Lines are summed per order before joining, and each order's revenue is
    multiplied by the number of matching customer rows (repeated rows count).
    Ties break by order date, then order key.
    """
    customers, open_orders, lines = _top_revenue_inputs(lineitem, orders, customer, segment, day)
    line_revenue = lines.groupBy("l_orderkey").agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("line_revenue")
    )
    customer_rows = customers.groupBy("c_custkey").agg(F.count(F.lit(1)).alias("copies"))
    segment_orders = open_orders.join(
        customer_rows, open_orders["o_custkey"] == customer_rows["c_custkey"]
    )
    joined = segment_orders.join(line_revenue, segment_orders["o_orderkey"] == line_revenue["l_orderkey"])
    revenue = joined.groupBy("l_orderkey", "o_orderdate").agg(
        F.sum(F.col("line_revenue") * F.col("copies")).alias("revenue")
    )
    top = revenue.orderBy(F.col("revenue").desc(), "o_orderdate", "l_orderkey").limit(TOP_ORDERS)
    return top.select("l_orderkey", "revenue", "o_orderdate")


class FragmentCounts:
    """Counts the rows of named parts of any query while the query itself runs once.

    Wrap the parts with ``watch``, build the query from what it returns, run it, then read
    ``counts``.  A part that the query uses twice is counted twice.
    """

    def __init__(self) -> None:
        self._watched: dict[str, Observation] = {}

    def watch(self, fragment: str, rows: DataFrame) -> DataFrame:
        """The same rows, counted under the given name."""
        if fragment in self._watched:
            raise ValueError(f"fragment {fragment!r} is watched already")
        self._watched[fragment] = Observation()
        return rows.observe(self._watched[fragment], F.count(F.lit(1)).alias("actual_rows"))

    def counts(self, spark: SparkSession) -> DataFrame:
        """``fragment, actual_rows`` for every watched part; waits until the query has run."""
        rows = [(fragment, held.get["actual_rows"]) for fragment, held in self._watched.items()]
        return spark.createDataFrame(rows, "fragment string, actual_rows bigint")


def fragment_cardinality(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    segment: str = "MACHINERY",
    day: str = "1995-03-15 00:00:00",
) -> DataFrame:
    """Actual row counts of the scan, join and group-by fragments of the top-revenue query.

    Join sizes are computed from per-key counts (lines per order, customer
    rows per customer key), so no fragment's pairs are ever materialised.
    """
    customers, open_orders, lines = _top_revenue_inputs(lineitem, orders, customer, segment, day)
    lines_per_order = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("n_lines"))
    customers_per_key = customers.groupBy("c_custkey").agg(F.count(F.lit(1)).alias("n_customers"))
    per_order = (
        open_orders.join(lines_per_order, open_orders["o_orderkey"] == lines_per_order["l_orderkey"], "left")
        .join(customers_per_key, open_orders["o_custkey"] == customers_per_key["c_custkey"], "left")
        .select(
            "o_orderkey",
            "o_orderdate",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
        )
    )
    joins = per_order.agg(
        F.sum("n_lines").alias("join_orders_lineitem"),
        F.sum("n_customers").alias("join_customer_orders"),
        F.sum(F.col("n_lines") * F.col("n_customers")).alias("join_all"),
        F.count_distinct(
            F.when((F.col("n_lines") > 0) & (F.col("n_customers") > 0), F.struct("o_orderkey", "o_orderdate"))
        ).alias("group_by"),
    )
    joins_long = joins.select(
        F.expr(
            "stack(4, 'join_orders_lineitem', join_orders_lineitem, 'join_customer_orders', "
            "join_customer_orders, 'join_all', join_all, 'group_by', group_by) as (fragment, actual_rows)"
        )
    )
    scans = [
        customers.agg(F.count(F.lit(1)).alias("actual_rows")).select(F.lit("scan_customer").alias("fragment"), "actual_rows"),
        open_orders.agg(F.count(F.lit(1)).alias("actual_rows")).select(F.lit("scan_orders").alias("fragment"), "actual_rows"),
        lines.agg(F.count(F.lit(1)).alias("actual_rows")).select(F.lit("scan_lineitem").alias("fragment"), "actual_rows"),
    ]
    result = reduce(DataFrame.unionByName, scans + [joins_long])
    return result.select(
        "fragment", F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint").alias("actual_rows")
    )


def workload_small_quantity(lineitem: DataFrame, part: DataFrame, brand: str = "Brand#19") -> DataFrame:
    """Yearly revenue lost if small-quantity lines of one brand's parts were dropped.

    A line is small when its quantity is below 20% of its part's mean
    quantity.  Lines are summed per part and quantity first, so that a much
    sold part is a few rows when its mean is taken.  Exactly one row; NULL
    when none qualify.
    """
    parts = part.filter(F.col("p_brand") == brand).select("p_partkey")
    lines = lineitem.select("l_partkey", "l_quantity", "l_extendedprice").join(
        parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi"
    )
    sums = lines.groupBy("l_partkey", "l_quantity").agg(
        F.count("l_quantity").alias("n"), F.sum("l_extendedprice").alias("price")
    )
    of_part = Window.partitionBy("l_partkey")
    mean = F.sum(F.col("l_quantity") * F.col("n")).over(of_part) / F.sum("n").over(of_part)
    small = sums.withColumn("mean", mean).filter(F.col("l_quantity") < F.lit(0.2) * F.col("mean"))
    return small.agg((F.sum("price") / 7.0).alias("avg_yearly"))

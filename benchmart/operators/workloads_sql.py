"""Reference SQL (DuckDB dialect) for the workload queries, default parameters."""

WORKLOAD_TOP_REVENUE = """
SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS revenue, o_orderdate
FROM customer, orders, lineitem
WHERE c_mktsegment = 'MACHINERY' AND c_custkey = o_custkey AND l_orderkey = o_orderkey
  AND o_orderdate < TIMESTAMP '1995-03-15 00:00:00' AND l_shipdate > TIMESTAMP '1995-03-15 00:00:00'
GROUP BY l_orderkey, o_orderdate
ORDER BY revenue DESC, o_orderdate, l_orderkey
LIMIT 10
"""

WORKLOAD_SMALL_QUANTITY = """
WITH brand_lines AS (
    SELECT l_partkey, l_quantity, l_extendedprice FROM lineitem, part
    WHERE p_partkey = l_partkey AND p_brand = 'Brand#19'
),
means AS (SELECT l_partkey, avg(l_quantity) AS avg_q FROM brand_lines GROUP BY l_partkey)
SELECT sum(l_extendedprice) / 7.0 AS avg_yearly
FROM brand_lines JOIN means USING (l_partkey)
WHERE l_quantity < 0.2 * avg_q
"""

FRAGMENT_CARDINALITY = """
WITH c AS (SELECT * FROM customer WHERE c_mktsegment = 'MACHINERY'),
o AS (SELECT * FROM orders WHERE o_orderdate < TIMESTAMP '1995-03-15 00:00:00'),
l AS (SELECT * FROM lineitem WHERE l_shipdate > TIMESTAMP '1995-03-15 00:00:00'),
j AS (SELECT l_orderkey, o_orderdate FROM c, o, l WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey)
SELECT 'scan_customer' AS fragment, count(*) AS actual_rows FROM c
UNION ALL SELECT 'scan_orders', count(*) FROM o
UNION ALL SELECT 'scan_lineitem', count(*) FROM l
UNION ALL SELECT 'join_orders_lineitem', count(*) FROM o JOIN l ON l_orderkey = o_orderkey
UNION ALL SELECT 'join_customer_orders', count(*) FROM c JOIN o ON c_custkey = o_custkey
UNION ALL SELECT 'join_all', count(*) FROM j
UNION ALL SELECT 'group_by', count(*) FROM (SELECT DISTINCT l_orderkey, o_orderdate FROM j)
"""

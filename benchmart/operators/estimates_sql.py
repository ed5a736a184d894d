"""Reference SQL (DuckDB dialect) for the estimation-error jobs."""

from benchmart.operators.model_sql import FACT_PROOF, INTEGER_VALUE
from benchmart.operators.ranking_sql import RANK_WRITEBACK
from benchmart.operators.reports_sql import TAG_DETAIL

_BUCKETS = """(VALUES ('<16x', -4), ('-8x', -3), ('-4x', -2), ('-2x', -1), ('=', 0),
                     ('+2x', 1), ('+4x', 2), ('+8x', 3), ('>16x', 4)) AS buckets(magnitude, ordinal)"""


def _decode(source: str) -> str:
    return f"""
WITH words AS (
    SELECT lower(engine) AS engine, lower(theorem) AS theorem,
           lower(string_split(proof, ' ')[2]) AS operation, string_split(proof, ' ')[3] AS magnitude,
           value AS count
    FROM ({source}) WHERE starts_with(proof, 'Mis-estimate')
)
SELECT w.engine, w.theorem, w.operation, w.magnitude,
       CAST(CASE WHEN b.ordinal IS NULL THEN error('unknown bucket') ELSE b.ordinal END AS INTEGER) AS ordinal,
       w.count
FROM words w LEFT JOIN {_BUCKETS} ON b.magnitude = w.magnitude
WHERE w.operation IN ('join', 'aggregate', 'sort', 'hash', 'scan')
""".replace("AS buckets(", "AS b(")


def _histogram(decoded: str) -> str:
    return f"""
WITH sums AS (
    SELECT engine, theorem, operation, magnitude, ordinal, CAST(sum(count) AS BIGINT) AS count
    FROM ({decoded}) GROUP BY ALL
)
SELECT *, CASE WHEN max(count) OVER (PARTITION BY engine, theorem, operation) > 0
               THEN count * 100.0 / max(count) OVER (PARTITION BY engine, theorem, operation) END AS height_pct
FROM sums ORDER BY engine NULLS LAST, theorem NULLS LAST, operation NULLS LAST, ordinal
"""


MISESTIMATE_DECODE = _decode(TAG_DETAIL)
MISESTIMATE_HISTOGRAM = _histogram(MISESTIMATE_DECODE)

MISESTIMATE_DIGEST = f"""
SELECT engine, theorem, operation,
       list({{'ordinal': ordinal, 'magnitude': magnitude, 'count': count}} ORDER BY ordinal DESC) AS buckets
FROM ({MISESTIMATE_HISTOGRAM}) WHERE count > 0 GROUP BY engine, theorem, operation
"""

ESTIMATION_HISTOGRAMS_ALL = _histogram(
    _decode(
        f"SELECT * REPLACE ({INTEGER_VALUE.format(col='value')} AS value) "
        f"FROM ({RANK_WRITEBACK}) WHERE component = 'PLAN'"
    )
)

PAGE_HISTOGRAMS = f"""
WITH fact AS (
    SELECT lower(engine) AS engine, lower(tag) AS tag, lower(theorem) AS theorem, proof, component,
           {INTEGER_VALUE.format(col='value')} AS value, coalesce(tag <> 'CONFIG', false) AS tagged
    FROM ({FACT_PROOF}) WHERE starts_with(proof, 'Mis-estimate')
),
grouped AS (
    SELECT 'engine_tag' AS grouping_name, engine, tag, NULL AS theorem, proof, value
    FROM fact WHERE tagged AND component = 'PLAN'
    UNION ALL
    SELECT 'engine_theorem', engine, NULL, theorem, proof, value FROM fact
    UNION ALL
    SELECT 'engine_tag_theorem', engine, tag, theorem, proof, value FROM fact WHERE tagged
),
sums AS (
    SELECT grouping_name, engine, tag, theorem, lower(string_split(proof, ' ')[2]) AS operation,
           string_split(proof, ' ')[3] AS magnitude, CAST(sum(value) AS BIGINT) AS count
    FROM grouped GROUP BY ALL
)
SELECT s.grouping_name AS "grouping", s.engine, s.tag, s.theorem, s.operation, s.magnitude,
       CAST(b.ordinal AS INTEGER) AS ordinal, s.count,
       s.count * 100.0 / nullif(max(s.count) OVER (
           PARTITION BY s.grouping_name, s.engine, s.tag, s.theorem, s.operation), 0) AS height_pct
FROM sums s JOIN {_BUCKETS.replace("AS buckets(", "AS b(")} ON b.magnitude = s.magnitude
WHERE s.operation IN ('join', 'aggregate', 'sort', 'hash', 'scan')
"""

_CLASSIFIED = """
WITH nodes AS (
    SELECT DISTINCT node_id, engine, engine_version, theorem, operation, estimated_rows, actual_rows
    FROM plan_nodes WHERE estimated_rows IS NOT NULL AND actual_rows IS NOT NULL
),
ea AS (SELECT *, greatest(estimated_rows, 1) AS e, greatest(actual_rows, 1) AS a FROM nodes)
SELECT *, CASE WHEN e > 16 * a THEN '>16x' WHEN e > 8 * a THEN '+8x' WHEN e > 4 * a THEN '+4x'
               WHEN e > 2 * a THEN '+2x' WHEN a > 16 * e THEN '<16x' WHEN a > 8 * e THEN '-8x'
               WHEN a > 4 * e THEN '-4x' WHEN a > 2 * e THEN '-2x' ELSE '=' END AS magnitude
FROM ea
"""

_MAGNITUDES = ["<16x", "-8x", "-4x", "-2x", "=", "+2x", "+4x", "+8x", ">16x"]

MISESTIMATE_CLASSIFY = f"""
WITH classified AS ({_CLASSIFIED}),
counts AS (
    SELECT engine, engine_version, theorem, operation,
           {", ".join(f'CAST(count_if(magnitude = {m!r}) AS BIGINT) AS "{m}"' for m in _MAGNITUDES)}
    FROM classified GROUP BY ALL
)
UNPIVOT counts ON {", ".join(f'"{m}"' for m in _MAGNITUDES)} INTO NAME magnitude VALUE count
"""

MISESTIMATE_ORIGINS = """
WITH nodes AS (
    SELECT DISTINCT node_id, run_id, depth, engine, engine_version, operation,
           greatest(estimated_rows, 1) AS e, greatest(actual_rows, 1) AS a
    FROM plan_nodes WHERE estimated_rows IS NOT NULL AND actual_rows IS NOT NULL
),
errors AS (SELECT *, CASE WHEN e > 2 * a THEN 'over' WHEN a > 2 * e THEN 'under' END AS error FROM nodes),
chained AS (SELECT *, lead(error) OVER (PARTITION BY run_id ORDER BY depth, node_id) AS below FROM errors)
SELECT engine, engine_version, operation, count(*) AS nodes,
       count(*) FILTER (WHERE error = 'over' AND below IS DISTINCT FROM 'over') AS over_origins,
       count(*) FILTER (WHERE error = 'over' AND below = 'over') AS over_inherited,
       count(*) FILTER (WHERE error = 'under' AND below IS DISTINCT FROM 'under') AS under_origins,
       count(*) FILTER (WHERE error = 'under' AND below = 'under') AS under_inherited
FROM chained GROUP BY ALL
"""

NODE_MEASUREMENTS = f"""
WITH nodes AS (
    SELECT DISTINCT node_id, engine, engine_version, theorem, operation, actual_rows FROM plan_nodes
),
rows_records AS (
    SELECT engine, engine_version, theorem, operation AS proof,
           coalesce(CAST(sum(actual_rows) AS VARCHAR), 'n/a') AS proof_value, 'Rows' AS proof_unit
    FROM nodes WHERE operation IN ('Join', 'Aggregate', 'Sort', 'Scan', 'Hash') GROUP BY ALL
),
magnitude_records AS (
    SELECT engine, engine_version, theorem, 'Mis-estimate ' || operation || ' ' || magnitude AS proof,
           CAST(count AS VARCHAR) AS proof_value, 'Magnitude' AS proof_unit
    FROM ({MISESTIMATE_CLASSIFY}) WHERE operation IN ('Join', 'Aggregate', 'Sort', 'Scan', 'Filter')
)
SELECT * FROM rows_records UNION ALL SELECT * FROM magnitude_records
"""

"""Reference SQL (DuckDB dialect) for the ranking jobs."""

from benchmart.operators.model_sql import FACT_PROOF, INTEGER_VALUE, STAGING

IV = INTEGER_VALUE.format(col="value")

RANKED_VALUES = f"""
WITH fact AS ({FACT_PROOF}),
buckets AS (
    SELECT DISTINCT theorem, engine, engine_version, proof,
           round_even(CAST({IV} AS DECIMAL(20,0)), -1) AS bucket
    FROM fact WHERE unit = 'Rows' AND component = 'PLAN'
)
SELECT *, DENSE_RANK() OVER (PARTITION BY theorem, proof ORDER BY bucket ASC NULLS LAST) AS rank
FROM buckets
"""

RANK_BUCKETED = f"""
SELECT DISTINCT theorem, engine, engine_version, proof, rank FROM ({RANKED_VALUES})
"""

RANK_WRITEBACK = f"""
WITH fact AS ({FACT_PROOF}),
best AS (
    SELECT theorem, engine, engine_version, proof, min(rank) AS rank
    FROM ({RANK_BUCKETED}) GROUP BY ALL
)
SELECT f.theorem, f.tag, f.component, f.engine, f.engine_version, f.proof, f.value, f.unit, b.rank
FROM fact f LEFT JOIN best b
  ON f.theorem IS NOT DISTINCT FROM b.theorem AND f.engine IS NOT DISTINCT FROM b.engine
 AND f.engine_version IS NOT DISTINCT FROM b.engine_version AND f.proof IS NOT DISTINCT FROM b.proof
"""

POINTS_LEADERBOARD = f"""
WITH best AS (
    SELECT theorem, engine, engine_version, proof,
           min(CASE WHEN bucket IS NOT NULL THEN rank END) AS best
    FROM ({RANKED_VALUES}) GROUP BY ALL
),
totals AS (
    SELECT engine, engine_version, proof AS operation,
           CAST(sum(coalesce(greatest(6 - best, 0), 0)) AS BIGINT) AS points
    FROM best GROUP BY ALL
)
SELECT *, CAST(RANK() OVER (PARTITION BY operation ORDER BY points DESC) AS INTEGER) AS rank FROM totals
"""

SUBMISSION_CONFLICTS = f"""
WITH staged AS ({STAGING}),
rows AS (
    SELECT theorem, engine, engine_version, proof, submitter,
           {INTEGER_VALUE.format(col="proof_value")} AS v
    FROM staged WHERE proof_unit = 'Rows'
)
SELECT theorem, engine, engine_version, proof, count(*) AS records,
       count(DISTINCT submitter) AS submitters, min(v) AS min_value, max(v) AS max_value
FROM rows GROUP BY ALL
HAVING count(DISTINCT v) >= 2
"""

ENGINE_COVERAGE = f"""
WITH fact AS ({FACT_PROOF}),
rows AS (SELECT * FROM fact WHERE unit = 'Rows' AND component = 'PLAN'),
total AS (SELECT count(DISTINCT theorem) AS n FROM rows)
SELECT engine, engine_version,
       count(DISTINCT CASE WHEN {IV} IS NOT NULL THEN theorem END) AS tests_run,
       any_value(total.n) AS tests_total,
       any_value(total.n) - count(DISTINCT CASE WHEN {IV} IS NOT NULL THEN theorem END) AS tests_missing
FROM rows, total GROUP BY engine, engine_version
"""

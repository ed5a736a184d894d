"""Reference SQL (DuckDB dialect) for the reports, with the pages' default parameters."""

from benchmart.operators.model_sql import DIM_ENGINE, DIM_THEOREM, FACT_PROOF, INTEGER_VALUE
from benchmart.operators.ranking_sql import RANK_WRITEBACK

IV = INTEGER_VALUE.format(col="value")

PLAN_LEADERBOARD = f"""
WITH fact AS ({FACT_PROOF}),
totals AS (
    SELECT engine, proof AS operation, sum({IV}) AS rows
    FROM fact WHERE component = 'PLAN' AND unit = 'Rows' GROUP BY ALL
)
SELECT engine, operation,
       CAST(RANK() OVER (PARTITION BY operation ORDER BY rows ASC NULLS LAST) AS INTEGER) AS rank
FROM totals ORDER BY operation NULLS LAST, rank
"""

TAG_SUMMARY = f"""
WITH fact AS ({FACT_PROOF}),
totals AS (
    SELECT engine, engine_version, proof, CAST(sum({IV}) AS BIGINT) AS value, unit
    FROM fact WHERE component = 'PLAN' AND lower(tag) = 'olap' GROUP BY ALL
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY proof ORDER BY value ASC NULLS LAST) AS INTEGER) AS rank
FROM totals
"""

TAG_SUMMARY_ENGINE = TAG_SUMMARY.replace("lower(tag) = 'olap'", "lower(tag) = 'olap' AND lower(engine) = 'quillon'")

TAG_SUMMARY_ALL = f"""
WITH fact AS ({FACT_PROOF}),
totals AS (
    SELECT lower(tag) AS tag_slug, engine, engine_version, proof,
           CAST(sum({IV}) AS BIGINT) AS value, unit
    FROM fact WHERE component = 'PLAN' AND tag IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY tag_slug, proof ORDER BY value ASC NULLS LAST) AS INTEGER) AS rank
FROM totals
"""

_ENGINE_SUMMARY_RANKED = f"""
WITH fact AS ({FACT_PROOF}),
totals AS (
    SELECT engine, engine_version, tag, proof, unit, CAST(sum({IV}) AS BIGINT) AS value
    FROM fact WHERE component = 'PLAN' GROUP BY ALL
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY tag, proof ORDER BY value DESC NULLS LAST) AS INTEGER) AS rank
FROM totals
"""

ENGINE_SUMMARY = f"""
SELECT tag, proof, value, rank, unit FROM ({_ENGINE_SUMMARY_RANKED})
WHERE lower(engine) = 'quillon' AND tag IS NOT NULL AND tag <> 'CONFIG'
"""

ENGINE_SUMMARY_VERSIONS = ENGINE_SUMMARY.replace("rank, unit FROM", "rank, unit, engine_version FROM", 1)

ENGINE_SUMMARY_ALL = f"""
SELECT lower(engine) AS engine_slug, tag, proof, value, rank, unit FROM ({_ENGINE_SUMMARY_RANKED})
WHERE engine IS NOT NULL AND tag IS NOT NULL AND tag <> 'CONFIG'
"""

TAG_DETAIL = f"""
SELECT engine, engine_version, theorem, proof, {IV} AS value, unit, rank
FROM ({RANK_WRITEBACK}) WHERE component = 'PLAN' AND lower(tag) = 'olap'
"""

ENGINE_TAG_DETAIL = f"""
SELECT r.value, r.unit, r.proof, d.description, r.theorem, r.rank
FROM ({RANK_WRITEBACK}) r LEFT JOIN ({DIM_THEOREM}) d ON r.theorem IS NOT DISTINCT FROM d.theorem
WHERE lower(r.engine) = 'quillon' AND lower(r.tag) = 'olap'
"""

ENGINE_TAG_VERSIONS = ENGINE_TAG_DETAIL.replace("r.rank\nFROM", "r.rank, r.engine_version\nFROM", 1)

THEOREM_DETAIL = f"""
SELECT r.value, r.unit, r.proof, d.description, r.engine, r.engine_version, r.rank
FROM ({RANK_WRITEBACK}) r LEFT JOIN ({DIM_THEOREM}) d ON r.theorem IS NOT DISTINCT FROM d.theorem
WHERE lower(r.theorem) = 'tpch-q03'
"""

THEOREM_PLANS = f"""
SELECT value AS plan, engine, engine_version FROM ({FACT_PROOF})
WHERE lower(theorem) = 'tpch-q03' AND component = 'PLAN' AND unit = 'Plan'
"""

THEOREM_TAGS = f"""
SELECT DISTINCT tag FROM ({FACT_PROOF})
WHERE lower(theorem) = 'tpch-q03' AND component = 'PLAN' AND tag IS NOT NULL
"""

THEOREMS_PER_COMPONENT = f"""
SELECT DISTINCT theorem FROM ({FACT_PROOF}) WHERE component = upper('plan')
ORDER BY theorem NULLS LAST
"""

REPORTABLE_THEOREMS = f"""
SELECT lower(theorem) AS slug FROM ({THEOREMS_PER_COMPONENT})
WHERE NOT starts_with(lower(theorem), 'config')
"""

TAGS_PER_COMPONENT = f"""
SELECT tag, count(DISTINCT theorem) AS theorem_count FROM ({FACT_PROOF})
WHERE component = upper('plan') AND tag IS NOT NULL AND tag <> 'CONFIG'
GROUP BY tag ORDER BY tag
"""


ARTICLE_INDEX = """
SELECT title, slug, strftime(publish_date, '%Y-%m-%d') AS publish_date
FROM articles ORDER BY publish_date DESC
"""

ARTICLE_TITLE = "SELECT title FROM articles WHERE slug = 'why-hash-joins-lie'"

TIER_RATINGS = f"""
WITH known AS (SELECT DISTINCT slug FROM ({DIM_ENGINE}))
SELECT r.engine, k.slug, r.tier, r.score
FROM engine_ratings r LEFT JOIN known k ON lower(r.engine) = k.slug
"""

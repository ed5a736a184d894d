"""Reference SQL (DuckDB dialect) for the row counts of the site's pages."""

from benchmart.operators.model_sql import FACT_PROOF
from benchmart.operators.reports_sql import ENGINE_SUMMARY_ALL, TAG_SUMMARY_ALL, TAGS_PER_COMPONENT

SITE_EXPORT = f"""
WITH fact AS MATERIALIZED (
    SELECT component, unit, tag, lower(tag) AS tag_slug, lower(theorem) AS test, lower(engine) AS engine FROM ({FACT_PROOF})
),
plan AS (SELECT * FROM fact WHERE component = 'PLAN'),
tag_pages AS (SELECT DISTINCT tag_slug FROM plan WHERE tag <> 'CONFIG'),
test_pages AS (SELECT DISTINCT test FROM plan WHERE NOT starts_with(test, 'config')),
engine_rows AS (SELECT engine_slug AS engine, lower(tag) AS tag_slug FROM ({ENGINE_SUMMARY_ALL})),
engine_tag_pages AS (SELECT DISTINCT engine, tag_slug FROM engine_rows),
tag_rows AS (SELECT tag_slug, count(*) AS n FROM ({TAG_SUMMARY_ALL}) GROUP BY ALL),
tag_facts AS (SELECT tag_slug, count(*) AS n FROM plan GROUP BY ALL),
engine_tag_facts AS (SELECT engine, tag_slug, count(*) AS n FROM fact GROUP BY ALL),
test_facts AS (
    SELECT test, count(*) AS n, count(*) FILTER (WHERE component = 'PLAN' AND unit = 'Plan') AS plans,
           count(DISTINCT tag) FILTER (WHERE component = 'PLAN') AS tags
    FROM fact GROUP BY ALL
)
SELECT '/components/plan' AS page, 'tags' AS dataset, count(*) AS row_count FROM ({TAGS_PER_COMPONENT})
UNION ALL SELECT '/components/plan', 'scores', 3
UNION ALL SELECT '/components/plan/tags/instrumentation', 'tiers', 6
UNION ALL SELECT '/components/plan/tags/instrumentation', 'features', coalesce(sum(len(engines)), 0)::BIGINT FROM engine_features
UNION ALL SELECT '/components/plan/tags/' || tag_slug, 'summary', n FROM tag_pages JOIN tag_rows USING (tag_slug)
UNION ALL SELECT '/components/plan/tags/' || tag_slug, 'detail', n FROM tag_pages JOIN tag_facts USING (tag_slug)
UNION ALL SELECT '/components/plan/theorems/' || test, 'detail', n FROM test_pages JOIN test_facts USING (test)
UNION ALL SELECT '/components/plan/theorems/' || test, 'plans', plans FROM test_pages JOIN test_facts USING (test)
UNION ALL SELECT '/components/plan/theorems/' || test, 'tags', tags FROM test_pages JOIN test_facts USING (test)
UNION ALL SELECT '/engines/' || engine || '/components/plan', 'summary', count(*) FROM engine_rows GROUP BY engine
UNION ALL SELECT '/engines/' || engine || '/components/plan/tags/' || tag_slug, 'summary', n
    FROM engine_tag_pages JOIN tag_rows USING (tag_slug)
UNION ALL SELECT '/engines/' || engine || '/components/plan/tags/' || tag_slug, 'detail', n
    FROM engine_tag_pages JOIN engine_tag_facts USING (engine, tag_slug)
UNION ALL SELECT '/blog', 'articles', count(*) FROM articles
UNION ALL SELECT '/blog/' || slug, 'title', count(*) FROM articles WHERE slug IS NOT NULL GROUP BY slug
"""

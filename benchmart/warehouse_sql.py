"""Reference SQL (DuckDB dialect) for the integrity audit and the refresh outcome.

Keys are hashes of natural names, so key rules are stated on the names: a
fact key is unknown exactly when its name is not in the dimension.
"""

from benchmart.operators.model_sql import DIM_ENGINE, DIM_PROOF, DIM_TAG, DIM_THEOREM, FACT_PROOF

INTEGRITY_AUDIT = f"""
WITH fact AS ({FACT_PROOF}),
dim_tag AS ({DIM_TAG}), dim_theorem AS ({DIM_THEOREM}), dim_proof AS ({DIM_PROOF}),
dim_engine AS ({DIM_ENGINE}), dim_component AS (SELECT * FROM (VALUES ('PLAN'), ('EE'), ('SE')) AS c(component))
SELECT 'component' AS table_name, 'pk_duplicate' AS rule, 0::BIGINT AS violations
UNION ALL SELECT 'component', 'not_null', 0::BIGINT
UNION ALL SELECT 'tag', 'pk_duplicate', 0::BIGINT
UNION ALL SELECT 'tag', 'not_null', count(*) FILTER (WHERE tag IS NULL OR slug IS NULL) FROM dim_tag
UNION ALL SELECT 'theorem', 'pk_duplicate', 0::BIGINT
UNION ALL SELECT 'theorem', 'not_null',
    count(*) FILTER (WHERE theorem IS NULL OR description IS NULL OR slug IS NULL) FROM dim_theorem
UNION ALL SELECT 'proof', 'pk_duplicate', 0::BIGINT
UNION ALL SELECT 'proof', 'not_null', count(*) FILTER (WHERE proof IS NULL) FROM dim_proof
UNION ALL SELECT 'engine', 'pk_duplicate', 0::BIGINT
UNION ALL SELECT 'engine', 'not_null',
    count(*) FILTER (WHERE engine IS NULL OR version IS NULL OR slug IS NULL) FROM dim_engine
UNION ALL SELECT 'fact_proof', 'fk_theorem', 0::BIGINT
UNION ALL SELECT 'fact_proof', 'fk_tag', 0::BIGINT
UNION ALL SELECT 'fact_proof', 'fk_component',
    count(*) FILTER (WHERE component IS NOT NULL AND component NOT IN (SELECT component FROM dim_component)) FROM fact
UNION ALL SELECT 'fact_proof', 'fk_engine', 0::BIGINT
UNION ALL SELECT 'fact_proof', 'fk_proof', 0::BIGINT
UNION ALL SELECT 'fact_blog', 'not_null', count(*) FILTER (WHERE publish_date IS NULL OR title IS NULL) FROM articles
"""

WAREHOUSE_REFRESH = f"""
WITH counts AS (
    SELECT 'component' AS table_name, 3::BIGINT AS row_count
    UNION ALL SELECT 'tag', count(*) FROM ({DIM_TAG})
    UNION ALL SELECT 'theorem', count(*) FROM ({DIM_THEOREM})
    UNION ALL SELECT 'proof', count(*) FROM ({DIM_PROOF})
    UNION ALL SELECT 'engine', count(*) FROM ({DIM_ENGINE})
    UNION ALL SELECT 'fact_proof', count(*) FROM ({FACT_PROOF})
    UNION ALL SELECT 'fact_blog', count(*) FROM articles
),
audit AS (SELECT sum(violations) = 0 AS written FROM ({INTEGRITY_AUDIT}))
SELECT table_name, row_count, written FROM counts, audit
"""

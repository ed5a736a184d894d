"""Reference SQL (DuckDB dialect) for newest submissions and changes between versions."""

from benchmart.operators.model_sql import INTEGER_VALUE

CURRENT_RESULTS = """
WITH newest AS (
    SELECT * REPLACE (upper(theorem) AS theorem) FROM proof_records
    QUALIFY rank() OVER (
        PARTITION BY engine, engine_version, upper(theorem) ORDER BY submitted_at DESC, file_source DESC
    ) = 1
)
SELECT DISTINCT engine, engine_version, submitter, file_source, components, tags, theorem,
       theorem_description, proof, proof_value, proof_unit, submitted_at
FROM newest
"""

VERSION_CHANGES = f"""
WITH figures AS (
    SELECT engine, engine_version, upper(theorem) AS theorem, proof, submitted_at,
           {INTEGER_VALUE.format(col="proof_value")} AS rows
    FROM proof_records
    WHERE proof_unit = 'Rows' AND list_contains(string_split(components, ','), 'PLAN')
),
latest AS (
    SELECT * FROM figures WHERE rows IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY engine, engine_version, theorem, proof ORDER BY submitted_at DESC, rows
    ) = 1
),
versions AS (
    SELECT engine, engine_version, min(submitted_at) AS first_at FROM proof_records GROUP BY ALL
),
pairs AS (
    SELECT l.engine, l.theorem, l.proof AS operation, l.engine_version,
           lag(l.engine_version) OVER w AS previous_version, l.rows, lag(l.rows) OVER w AS previous_rows
    FROM latest l JOIN versions v
      ON l.engine IS NOT DISTINCT FROM v.engine AND l.engine_version = v.engine_version
    WINDOW w AS (PARTITION BY l.engine, l.theorem, l.proof ORDER BY v.first_at, l.engine_version)
)
SELECT *, CAST(rows AS DOUBLE) / nullif(previous_rows, 0) AS ratio FROM pairs WHERE previous_rows IS NOT NULL
"""

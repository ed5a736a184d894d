"""Reference SQL (DuckDB dialect) for the star-schema jobs, over the input tables as views.

Tests run these over the same Parquet tables and compare them with the
DataFrame jobs.  Key values are engine-specific, so key columns are left out.
"""

# Integer reading of a measurement text: spaces trimmed, decimal rounded half away from zero.
INTEGER_VALUE = "TRY_CAST(TRY_CAST(trim({col}) AS DECIMAL(38,0)) AS BIGINT)"

STAGING = "SELECT * REPLACE (upper(theorem) AS theorem) FROM proof_records"

NORMALIZED_STAGING = STAGING

# Tags and components pair by position; the shorter list is padded with NULL.
FACT_PROOF = f"""
WITH staged AS ({STAGING}),
lists AS (
    SELECT *, coalesce(string_split(tags, ','), []) AS tag_list,
              coalesce(string_split(components, ','), []) AS component_list
    FROM staged
),
positions AS (
    SELECT lists.*, unnest(range(1, greatest(len(tag_list), len(component_list)) + 1)) AS i
    FROM lists
)
SELECT theorem, tag_list[i] AS tag, component_list[i] AS component, engine, engine_version,
       proof, proof_value AS value, proof_unit AS unit
FROM positions
"""

DIM_TAG = f"""
WITH staged AS ({STAGING})
SELECT DISTINCT unnest(string_split(tags, ',')) AS tag, lower(tag) AS slug FROM staged
"""

DIM_THEOREM = f"""
WITH staged AS ({STAGING})
SELECT theorem, max(theorem_description) AS description, lower(theorem) AS slug, 0 AS ordering
FROM staged GROUP BY theorem
"""

DIM_PROOF = f"WITH staged AS ({STAGING}) SELECT DISTINCT proof FROM staged"

DIM_ENGINE = f"""
WITH staged AS ({STAGING}),
seeded AS (SELECT DISTINCT engine, version FROM engine_roster),
observed AS (SELECT DISTINCT engine, engine_version AS version FROM staged)
SELECT engine, version, lower(engine) AS slug FROM seeded
UNION ALL
SELECT engine, version, lower(engine) AS slug FROM observed o
WHERE NOT EXISTS (SELECT 1 FROM seeded s
                  WHERE s.engine IS NOT DISTINCT FROM o.engine
                    AND s.version IS NOT DISTINCT FROM o.version)
"""

LIST_ENGINES = f"SELECT engine, slug FROM ({DIM_ENGINE})"
LIST_TAGS = f"SELECT slug, tag FROM ({DIM_TAG})"
LIST_THEOREMS = f"SELECT theorem, slug FROM ({DIM_THEOREM})"

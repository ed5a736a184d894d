"""Reference SQL (DuckDB dialect) for splitting plan texts into lines."""

PLAN_LINES = r"""
WITH plans AS (
    SELECT file_source, engine, engine_version, upper(theorem) AS theorem,
           string_split(proof_value, chr(10)) AS lines
    FROM proof_records WHERE proof_unit = 'Plan' AND proof_value IS NOT NULL
),
numbered AS (
    SELECT file_source, engine, engine_version, theorem, lines, unnest(range(1, len(lines) + 1)) AS i
    FROM plans
)
SELECT file_source, engine, engine_version, theorem, CAST(i - 1 AS INTEGER) AS line_no,
       i = 1 AS is_header,
       CASE WHEN i > 1 THEN substring(lines[i], 1, 20) END AS estimates,
       CASE WHEN i = 1 THEN regexp_replace(lines[i], '^\s+|\s+$', '', 'g')
            ELSE substring(lines[i], 21) END AS body
FROM numbered
"""

_NAMED_NODES = rf"""
WITH lines AS ({PLAN_LINES}),
nodes AS (
    SELECT *, regexp_replace(body, '^[ \x{{2500}}-\x{{257F}}]+', '') AS node FROM lines WHERE NOT is_header
),
named AS (
    SELECT *,
        coalesce(
            nullif(regexp_extract(node, '^(TABLE SCAN|TABLE SEEK|SORT|GROUP BY|AGGREGATE|PROJECT|FILTER)([^A-Za-z0-9_]|$)', 1), ''),
            CASE WHEN regexp_matches(node, '(^|[^A-Za-z0-9_])JOIN([^A-Za-z0-9_]|$)') THEN 'JOIN' ELSE 'OTHER' END
        ) AS operator,
        regexp_replace(node, '(^|[^A-Za-z0-9_])ON([^A-Za-z0-9_].*|$)', '\1', 's') AS before_condition
    FROM nodes WHERE node <> ''
)
"""

OPERATOR_USAGE = rf"""
{_NAMED_NODES}
SELECT engine, engine_version, theorem, operator,
       CASE WHEN operator IN ('JOIN', 'GROUP BY') THEN
           nullif(regexp_extract(before_condition, '(^|[^A-Za-z0-9_])(HASH|LOOP|MERGE|CROSS|SORT)([^A-Za-z0-9_]|$)', 2), '')
       END AS method,
       count(*) AS nodes,
       CAST(sum(CASE WHEN regexp_full_match(substring(estimates, 1, 10), ' *[0-9]+ *')
                THEN CAST(trim(substring(estimates, 1, 10)) AS BIGINT) END) AS BIGINT) AS estimated_rows,
       CAST(sum(CASE WHEN regexp_full_match(substring(estimates, 11, 10), ' *[0-9]+ *')
                THEN CAST(trim(substring(estimates, 11, 10)) AS BIGINT) END) AS BIGINT) AS actual_rows
FROM named GROUP BY ALL
"""

# The same nodes with a number for each plan, since repeated records are plans of their own.
_NUMBERED_NODES = _NAMED_NODES.replace("SELECT file_source,", "SELECT plan, file_source,").replace(
    "SELECT plan,", "SELECT row_number() OVER () AS plan,", 1
)

PLAN_SHAPES = rf"""
{_NUMBERED_NODES},
written AS (
    SELECT plan, theorem, engine, engine_version, line_no,
           concat_ws(' ', length(body) - length(node), operator,
               CASE WHEN operator IN ('JOIN', 'GROUP BY') THEN
                   nullif(regexp_extract(before_condition, '(^|[^A-Za-z0-9_])(HASH|LOOP|MERGE|CROSS|SORT)([^A-Za-z0-9_]|$)', 2), '')
               END,
               nullif(regexp_extract(node, '^TABLE (SCAN|SEEK) +([^ ]+)', 2), '')) AS text,
           CASE WHEN regexp_full_match(substring(estimates, 11, 10), ' *[0-9]+ *')
                THEN CAST(trim(substring(estimates, 11, 10)) AS BIGINT) END AS actual
    FROM named
),
plans AS (
    SELECT theorem, engine, engine_version, string_agg(text, chr(10) ORDER BY line_no) AS shape, sum(actual) AS actual
    FROM written GROUP BY plan, theorem, engine, engine_version
),
totals AS (SELECT theorem, shape, count(*) AS plans, CAST(min(actual) AS BIGINT) AS least_rows FROM plans GROUP BY ALL),
runners AS (
    SELECT theorem, shape,
           list({{'engine': engine, 'engine_version': engine_version}} ORDER BY engine NULLS FIRST, engine_version NULLS FIRST) AS engines
    FROM (SELECT DISTINCT theorem, shape, engine, engine_version FROM plans) GROUP BY ALL
)
SELECT t.theorem, t.shape, t.plans, r.engines, t.least_rows
FROM totals t JOIN runners r ON t.theorem IS NOT DISTINCT FROM r.theorem AND t.shape = r.shape
"""

"""Reference SQL (DuckDB dialect) for the reshaping jobs."""

from benchmart.operators.model_sql import DIM_ENGINE, DIM_THEOREM
from benchmart.operators.model_sql import INTEGER_VALUE
from benchmart.operators.reports_sql import (
    ENGINE_SUMMARY_VERSIONS,
    ENGINE_TAG_VERSIONS,
    PLAN_LEADERBOARD,
    TAG_DETAIL,
    TAG_SUMMARY,
    TAG_SUMMARY_ALL,
    THEOREM_DETAIL,
)

_OPS = ["join", "aggregate", "sort", "hash", "scan"]

LEADERBOARD_PODIUM = f"""
WITH board AS ({PLAN_LEADERBOARD}),
places AS (SELECT CAST(range AS INTEGER) AS place FROM range(1, 4))
SELECT p.place,
""" + ",\n".join(
    f"       coalesce(list_sort(list(b.engine) FILTER (WHERE b.operation = '{op.capitalize()}')), [])::VARCHAR[] AS \"{op}\""
    for op in _OPS
) + """
FROM places p LEFT JOIN board b ON b.rank = p.place AND b.engine IS NOT NULL
GROUP BY p.place ORDER BY p.place
"""


def _pivot(source: str, by: list[str], keep: list[str]) -> str:
    version = "engine_version IS NOT NULL, coalesce(engine_version, '')"
    order = f"({version}, value IS NOT NULL, coalesce(value, 0), rank IS NOT NULL, coalesce(rank, 0))"
    cells = []
    for op in _OPS:
        cells.append(f"arg_max_null(value, {order}) FILTER (WHERE lower(proof) = '{op}') AS {op}_value")
        cells.append(
            f"CAST(arg_max_null(rank, {order}) FILTER (WHERE lower(proof) = '{op}' AND unit = 'Rows') AS BIGINT) AS {op}_rank"
        )
    keys = keep + [f"lower({k}) AS {k}" for k in by]
    groups = keep + [f"lower({k})" for k in by]
    orders = [f"{k} NULLS LAST" for k in keep + by]
    return (
        f"SELECT {', '.join(keys)},\n       "
        + ",\n       ".join(cells)
        + f"\nFROM ({source}) GROUP BY {', '.join(groups)} ORDER BY {', '.join(orders)}"
    )


def _scorecard(source: str, keys: list[str]) -> str:
    return _pivot(source, ["engine"], keys)


SCORECARD = _scorecard(TAG_SUMMARY, [])
SCORECARDS_ALL_TAGS = _scorecard(TAG_SUMMARY_ALL, ["tag_slug"])


def _numeric(source: str) -> str:
    return f"SELECT * REPLACE ({INTEGER_VALUE.format(col='value')} AS value) FROM ({source})"


TAG_TEST_SCORECARD = _pivot(TAG_DETAIL, ["engine", "theorem"], [])
THEOREM_SCORECARD = _pivot(_numeric(THEOREM_DETAIL), ["engine"], [])
ENGINE_TAG_SCORECARD = _pivot(_numeric(ENGINE_TAG_VERSIONS), ["theorem"], [])
ENGINE_SCORECARD = _pivot(ENGINE_SUMMARY_VERSIONS, ["tag"], [])

MEDAL_STARS = f"""
SELECT *, CAST(CASE WHEN rank BETWEEN 1 AND 3 THEN 4 - rank ELSE 0 END AS INTEGER) AS stars
FROM ({TAG_DETAIL})
"""


def _short_label(col: str) -> str:
    """The compact label in integer arithmetic: halves round up, no floating point."""
    a = f"abs(CAST(coalesce({col}, 0) AS HUGEINT))"
    step = (
        f"(CASE WHEN {a} >= 1000000000000000 THEN 5 WHEN {a} >= 1000000000000 THEN 4 "
        f"WHEN {a} >= 1000000000 THEN 3 WHEN {a} >= 1000000 THEN 2 WHEN {a} >= 1000 THEN 1 ELSE 0 END)"
    )
    suffix = "['', 'K', 'M', 'G', 'T', 'P']"
    candidates = []
    for bump in (0, 1):
        s = f"least({step} + {bump}, 5)"
        div = f"CAST(power(10, 3 * {s}) AS HUGEINT)"
        tenths = f"(({a} * 10 + {div} // 2) // {div})"
        ones = f"(({a} + {div} // 2) // {div})"
        one_dec = (
            f"(CASE WHEN {tenths} % 10 = 0 THEN CAST({tenths} // 10 AS VARCHAR) "
            f"ELSE CAST({tenths} // 10 AS VARCHAR) || '.' || CAST({tenths} % 10 AS VARCHAR) END)"
        )
        no_dec = f"CAST({ones} AS VARCHAR)"
        for text, number in ((one_dec, f"{tenths} / 10"), (no_dec, ones)):
            label = f"({text} || {suffix}[{s} + 1])"
            candidates.append(
                f"CASE WHEN length({label}) <= 4 AND ({number} < 1000 OR {s} = 5) THEN {label} END"
            )
    body = f"coalesce({', '.join(candidates)})"
    return f"(CASE WHEN coalesce({col}, 0) < 0 THEN '-' || {body} ELSE {body} END)"


REPORT_LABELS = f"""
SELECT *, CASE WHEN value IS NULL THEN '-' ELSE format('{{:,}}', value) || ' rows' END AS long_label,
       {_short_label("value")} AS short_label
FROM ({TAG_SUMMARY})
"""

TIER_BOARD = """
WITH tiers(tier, position) AS (VALUES ('S', 0), ('A', 1), ('B', 2), ('C', 3), ('D', 4), ('F', 5))
SELECT t.tier, CAST(t.position AS INTEGER) AS position,
       coalesce(list_sort(list(r.engine) FILTER (WHERE r.engine IS NOT NULL)), [])::VARCHAR[] AS engines
FROM tiers t LEFT JOIN engine_ratings r ON r.tier = t.tier
GROUP BY t.tier, t.position ORDER BY t.position
"""

FEATURE_MATRIX = """
WITH numbered AS (
    SELECT feature, importance, engines, unnest(range(1, len(engines) + 1)) AS i
    FROM engine_features WHERE engines IS NOT NULL
)
SELECT feature, importance, CAST(i - 1 AS INTEGER) AS position, engines[i].engine AS engine,
       engines[i].status AS status, engines[i].comment AS comment,
       CAST(len(engines) AS INTEGER) AS engine_count
FROM numbered
"""

ENRICH_ENTITIES = f"""
WITH rows AS ({TAG_DETAIL}),
engines AS (
    SELECT slug, min({{'engine': engine, 'version': version}}) AS e FROM ({DIM_ENGINE}) GROUP BY slug
),
theorems AS (
    SELECT slug, min({{'theorem': theorem, 'description': description}}) AS t FROM ({DIM_THEOREM}) GROUP BY slug
)
SELECT
    CASE WHEN r.engine IS NULL OR r.engine = '' THEN NULL
         WHEN e.slug IS NULL THEN error('unknown engine ' || r.engine)
         ELSE {{'engine': e.e.engine, 'version': e.e.version, 'slug': e.slug}} END AS engine,
    r.engine_version,
    CASE WHEN r.theorem IS NULL OR r.theorem = '' THEN NULL
         WHEN t.slug IS NULL THEN error('unknown theorem ' || r.theorem)
         ELSE {{'theorem': t.t.theorem, 'description': t.t.description, 'slug': t.slug}} END AS theorem,
    r.proof, r.value, r.unit, r.rank
FROM rows r
LEFT JOIN engines e ON e.slug = CASE WHEN r.engine <> '' THEN lower(r.engine) END
LEFT JOIN theorems t ON t.slug = CASE WHEN r.theorem <> '' THEN lower(r.theorem) END
"""

"""Analysis of submitted query-plan texts.

A plan text is a header line followed by node lines whose first 20 characters
hold the estimate columns and whose rest is the node text, drawn as a tree
with box-drawing characters.  Lines and tokens are extracted with built-in
array and regex functions inside the JVM; token counts aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchmart.operators.layout import spread

ESTIMATE_WIDTH = 20

# Token classes of plan node texts (case-sensitive), as the plan highlighter
# knows them.
KEYWORDS = [
    "SCAN", "INNER", "JOIN", "OUTER", "LIMIT", "LEFT", "RIGHT", "SEMI", "ANTI", "FULL",
    "CROSS", "GROUP", "BY", "HASH", "LOOP", "MERGE", "AGGREGATE", "PROJECT", "ON",
    "WHERE", "TABLE", "SEEK", "SORT", "FILTER", "SIMPLE",
]
OPERATORS = [
    "=", "!=", "<=", ">=", "<", ">", "*", "-", "+", "AND", "OR", "NOT", "DISTINCT FROM", "CAST",
]
FUNCTIONS = ["SUM", "COUNT", "AVG", "MIN", "MAX", "PARTIALCOUNT", "PARTIALSUM", "EXTRACT"]
# Operators that a node text starts with; joins are named further inside.
LEADING_OPERATORS = ["TABLE SCAN", "TABLE SEEK", "SORT", "GROUP BY", "AGGREGATE", "PROJECT", "FILTER"]
METHODS = ["HASH", "LOOP", "MERGE", "CROSS", "SORT"]
# Runs of box-drawing characters (U+2500 to U+257F) that draw the plan tree.
BOX_DRAWING = r"[\u2500-\u257F]+"

_WORD = "A-Za-z0-9_"


def _alternation(tokens: list[str]) -> str:
    """Regex matching any token, longest first, not touching a word character."""
    ordered = sorted(tokens, key=len, reverse=True)
    escaped = "|".join(
        "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in token)
        for token in ordered
    )
    return f"(?<![{_WORD}])(?:{escaped})(?![{_WORD}])"


TOKEN_CLASSES = {
    "keyword": _alternation(KEYWORDS),
    "operator": _alternation(OPERATORS),
    "function": _alternation(FUNCTIONS),
    "lines": BOX_DRAWING,
}


def plan_lines(staging: DataFrame) -> DataFrame:
    """One row per line of every submitted plan text.

    Lines split on ``\\n`` only and are numbered from 0.  Line 0 is the header:
    no estimates, body trimmed of surrounding white space.  Other lines split
    after character 20 into estimates and body.
    """
    plans = spread(
        staging.filter((F.col("proof_unit") == "Plan") & F.col("proof_value").isNotNull()), "file_source"
    )
    exploded = plans.select(
        "file_source",
        "engine",
        "engine_version",
        "theorem",
        F.posexplode(F.split(F.col("proof_value"), "\n", -1)).alias("line_no", "line"),
    )
    header = F.col("line_no") == 0
    return exploded.select(
        "file_source",
        "engine",
        "engine_version",
        "theorem",
        F.col("line_no").cast("int").alias("line_no"),
        header.alias("is_header"),
        F.when(~header, F.substring("line", 1, ESTIMATE_WIDTH)).alias("estimates"),
        F.when(header, F.regexp_replace("line", r"^\s+|\s+$", "")).otherwise(
            F.expr(f"substring(line, {ESTIMATE_WIDTH + 1})")
        ).alias("body"),
    )


def _tokens_of(body, token_class: str, pattern: str):
    """Array of (token_class, token) structs for every match of one class."""
    label = F.lit(token_class).alias("token_class")
    matches = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))
    return F.transform(matches, lambda token: F.struct(label, token.alias("token")))


def plan_token_profile(lines: DataFrame) -> DataFrame:
    """Occurrences of keywords, operators, functions and box-drawing runs per engine.

    A token counts only where neither neighbouring character is an ASCII
    letter, digit or underscore (box-drawing runs are exempt); within a class
    matches run left to right without overlap, longest first.  Classes are
    counted independently.
    """
    bodies = lines.filter(~F.col("is_header") & F.col("body").isNotNull())
    tagged = [_tokens_of(F.col("body"), cls, pattern) for cls, pattern in TOKEN_CLASSES.items()]
    tokens = bodies.select("engine", F.explode(F.concat(*tagged)).alias("t"))
    return tokens.groupBy("engine", F.col("t.token_class").alias("token_class"), F.col("t.token").alias("token")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def _row_count(estimates: Column, first: int) -> Column:
    """Ten characters of the estimate columns as a number, or NULL if they hold anything else."""
    digits = F.trim(F.substring(estimates, first, ESTIMATE_WIDTH // 2))
    return F.when(digits.rlike(r"^[0-9]+\z"), digits).try_cast("bigint")


def _node_text(body: Column) -> Column:
    """What follows the spaces and tree lines that a line starts with."""
    return F.regexp_replace(body, r"^[ ─-╿]+", "")


def _operator(node: Column) -> Column:
    leading = F.regexp_extract(node, f"^{_alternation(LEADING_OPERATORS)}", 0)
    return F.when(leading != "", leading).when(node.rlike(_alternation(["JOIN"])), "JOIN").otherwise("OTHER")


def _method(node: Column, operator: Column) -> Column:
    """The method of a join or grouping, where one is named before the condition (the word ``ON``)."""
    before_condition = F.regexp_replace(node, f"(?s){_alternation(['ON'])}.*", "")
    method = F.nullif(F.regexp_extract(before_condition, _alternation(METHODS), 0), F.lit(""))
    return F.when(operator.isin("JOIN", "GROUP BY"), method)


def operator_usage(lines: DataFrame) -> DataFrame:
    """Plan nodes per engine version, test, operator and method, with their row counts.

    Joins and groupings have a method where their node text names one.
    """
    nodes = lines.filter(~F.col("is_header")).withColumn("node", _node_text(F.col("body"))).filter(F.col("node") != "")
    named = nodes.withColumn("operator", _operator(F.col("node"))).select(
        "engine",
        "engine_version",
        "theorem",
        "operator",
        _method(F.col("node"), F.col("operator")).alias("method"),
        _row_count(F.col("estimates"), 1).alias("estimated"),
        _row_count(F.col("estimates"), 1 + ESTIMATE_WIDTH // 2).alias("actual"),
    )
    return named.groupBy("engine", "engine_version", "theorem", "operator", "method").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum("estimated").alias("estimated_rows"),
        F.sum("actual").alias("actual_rows"),
    )


def plan_shapes(staging: DataFrame) -> DataFrame:
    """Submitted plans of each test grouped by shape, with who runs it so and its fewest rows.

    A shape lists a plan's nodes by indent, operator, method and scanned table; conditions and row
    counts don't matter.  Each plan is read in its own row, so only shapes are shuffled.
    ``least_rows`` is the smallest sum of actual rows among the plans of a shape.
    """
    plans = spread(staging.filter((F.col("proof_unit") == "Plan") & F.col("proof_value").isNotNull()), "file_source")
    lines = F.split("proof_value", "\n", -1)

    def parsed(line: Column) -> Column:
        body = F.substring(line, ESTIMATE_WIDTH + 1, F.length(line))
        return F.struct(_node_text(body).alias("node"), F.length(body).alias("width"), _row_count(line, 1 + ESTIMATE_WIDTH // 2).alias("rows"))

    def written(n: Column) -> Column:
        table = F.regexp_extract(n.node, "^TABLE (?:SCAN|SEEK) +([^ ]+)", 1)
        operator = _operator(n.node)
        return F.concat_ws(" ", n.width - F.length(n.node), operator, _method(n.node, operator), F.nullif(table, F.lit("")))

    nodes = F.filter(F.transform(F.slice(lines, 2, F.size(lines)), parsed), lambda n: n.node != "")
    counted = F.filter(F.transform("nodes", lambda n: n.rows), lambda rows: rows.isNotNull())
    total = F.aggregate(counted, F.lit(0).cast("bigint"), lambda held, rows: held + rows)
    shaped = plans.select("theorem", "engine", "engine_version", nodes.alias("nodes")).filter(F.size("nodes") > 0)
    shaped = shaped.select(
        "theorem", "engine", "engine_version", F.array_join(F.transform("nodes", written), "\n").alias("shape"), F.when(F.size(counted) > 0, total).alias("rows")
    )
    return shaped.groupBy("theorem", "shape").agg(
        F.count(F.lit(1)).alias("plans"),
        F.sort_array(F.collect_set(F.struct("engine", "engine_version"))).alias("engines"),
        F.min("rows").alias("least_rows"),
    )

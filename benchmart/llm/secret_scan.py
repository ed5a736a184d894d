"""Secret scans through a trigram index, in DataFrame operations only.

A rule's regular expression implies which three-letter pieces a matching text must hold.
The index posts those pieces for every document; intersecting the postings gives each
rule's candidates, and only they are searched with the expression itself.  A rule whose
expression implies no piece searches every document.
"""

from __future__ import annotations

import re._constants as op
from collections.abc import Callable
from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchmart.llm.storage import small, stored

#: Alternatives beyond which a part of an expression counts as any text.
MAX_ALTERNATIVES = 64
#: Spans per block when places are added up.
BLOCK = 256
#: Characters per block when pieces are cut out of a text.
TEXT_BLOCK = 1024


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``group`` must have at least ``least`` characters in a match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds that every scan reports, in the order in which ties are listed.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
#: From a private key's first line to its last.  A key that is cut off goes to the end of its
#: base64 lines.  Repeats are possessive, so long keys need no deep recursion.
_KEY_NAME = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"""(?:[\s>#"']|\\++[rn])++"""
_KEY_HEADERS = rf"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*+)*+"
_KEY_SHORT_LINES = r"""(?:(?:\r?\n|\\++n)[ \t>#"']*+[A-Za-z0-9+/=]++(?=[ \t\r]*+(?:[\n\\"']|$))){0,2}"""
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_NAME}(?:(?:(?!-----)[\s\S])*+-----END {_KEY_NAME}"
    rf"|{_KEY_HEADERS}(?:(?:{_KEY_GAP}[A-Za-z0-9+/=]{{16,}}+)++{_KEY_SHORT_LINES})?)"
)
#: Further formats with a fixed beginning.
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES

#: Alternatives, any of which suffices; each is a set of pieces that must all occur.
TrigramQuery = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> TrigramQuery | None:
    """The lower-case trigrams that any match of the expression must hold; None if it implies none."""
    runs = _strings(list(_parser.parse(pattern)))
    choices = set()
    for alternative in runs:
        pieces = {text[k : k + 3] for text in alternative for k in range(len(text) - 2)}
        if not pieces:
            return None
        choices.add(frozenset(pieces))
    return frozenset(c for c in choices if not any(other < c for other in choices))


def _strings(items: list) -> list[tuple[str, ...]]:
    """Alternatives for a sequence, each a tuple of literal runs that occur in this order."""
    found: list[tuple[str, ...]] = [("",)]
    for kind, value in items:
        if kind is op.LITERAL:
            parts = [(chr(value).lower(),)]
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            parts = sorted({(chr(v).lower(),) for _, v in value})
        elif kind is op.SUBPATTERN:
            parts = _strings(list(value[3]))
        elif kind is op.BRANCH:
            parts = [p for branch in value[1] for p in _strings(list(branch))]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1):
            parts = [("",), *_strings(list(value[2]))]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            parts = [(*p, "") if len(p) > 1 or value[1] > 1 else p for p in _strings(list(value[2]))]
        else:
            parts = [("", "")]
        if len(found) * len(parts) > MAX_ALTERNATIVES:
            parts = [("", "")]
        found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in found for b in parts]
    return found


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row per document and piece of ``trigrams`` that its text holds, whatever the letters' case."""
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("lowered"), F.lit(t)), F.lit(t)) for t in trigrams]))
    lowered = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("lowered"))
    return lowered.select("doc_id", "text_hash", F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents with the kinds whose trigram queries they meet, as a stored table."""
    terms = [
        (rule.kind, number, piece, len(pieces))
        for rule in rules
        for number, pieces in enumerate(sorted(map(sorted, trigram_query(rule.pattern) or ())))
        for piece in pieces
    ]
    spark = documents.sparkSession
    wanted = spark.createDataFrame(terms, "kind string, alternative int, trigram string, pieces int")
    found = (
        postings(documents, sorted({t[2] for t in terms}))
        .join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "text_hash", "kind", "alternative", "pieces")
        .agg(F.count_distinct("trigram").alias("held"))
        .where("held = pieces")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("kind").alias("kinds"))
    )
    return stored(found, "secret-candidates")


def _running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` of each entry with the result before it, from 0, block by block, so that long arrays are not copied for each entry."""
    empty = F.array().cast("array<bigint>")

    def within(total: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(total.alias("total"), empty.alias("results")),
            lambda held, v: F.struct(
                step(held.total, v).alias("total"), F.array_append(held.results, step(held.total, v)).alias("results")
            ),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)),
    )
    return F.flatten(
        F.aggregate(
            blocks,
            F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("parts")),
            lambda held, block: F.transform(
                F.array(within(held.total, block)),
                lambda done: F.struct(
                    done.total.alias("total"), F.array_append(held.parts, done.results).alias("parts")
                ),
            )[0],
            lambda held: held.parts,
        )
    )


def _found(rule: Rule, order: int, wanted: Column) -> dict[str, Column]:
    """Columns with the rule's leftmost matches that do not overlap, and what lies between them.

    They are null where nothing can match.  As columns of their own they are computed once,
    however often the spans refer to them.
    """
    search = wanted & _worth_searching(rule)
    pattern = F.lit(rule.pattern)
    sizes = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda m: F.length(m))
    whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.length(m))
    gaps = F.transform(F.split("text", rule.pattern, -1), lambda gap: F.length(gap))
    return {
        f"__whole{order}": F.when(search, whole),
        f"__tested{order}": F.when(search, sizes),
        f"__gaps{order}": F.when(search, gaps),
    }


def _ends(order: int) -> Column:
    """Where each match ends, in code points: the lengths of all matches and gaps up to there."""
    whole, gaps = F.col(f"__whole{order}"), F.col(f"__gaps{order}")
    return F.zip_with(F.slice(gaps, 1, F.size(whole)), whole, lambda gap, m: (gap + m).cast("bigint"))


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches of sufficient length as structs of start, end, order and kind."""
    matches = F.arrays_zip(F.col(f"__whole{order}").alias("whole"), F.col(f"__tested{order}").alias("tested"), F.col(f"__ends{order}").alias("ends"))
    return F.transform(
        F.filter(matches, lambda m: m.tested >= rule.least),
        lambda m: F.struct(
            (m.ends - m.whole).alias("start"), m.ends.alias("end"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind")
        ),
    )


def _worth_searching(rule: Rule) -> Column:
    """Whether the text has a match that is long enough; cheap, as it stops at the first."""
    pattern = rule.pattern
    if pattern.endswith("+") and rule.group == 0 and rule.least > 1:
        literal = len(pattern) - len(pattern[pattern.index("[") :])
        pattern = f"{pattern[:-1]}{{{rule.least - literal},}}"
    return F.col("text").rlike(pattern)


def with_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns, with ``secret_spans``: start, end, order and kind of every secret.

    Spans are sorted by start, then by the order of the rules.  Null and empty texts have
    none.  Repeated rows and rows without an id are searched like any other.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    rows = documents.drop("secret_spans").withColumn("__hash", F.xxhash64("text"))
    if indexed:
        found = candidates(documents, indexed)
        side = small(found).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text"), F.col("kinds").alias("__kinds"))
        rows = rows.join(side, rows.doc_id.eqNullSafe(side["__id"]) & (rows["__hash"] == side["__text"]), "left")
    none = F.array().cast("array<struct<start:bigint,end:bigint,order:int,kind:string>>")
    columns = documents.drop("secret_spans").columns
    for order, rule in enumerate(rules):
        wanted = F.array_contains("__kinds", rule.kind) if rule in indexed else F.lit(True)
        rows = rows.withColumns(_found(rule, order, wanted))
    numbers = range(len(rules))
    rows = rows.withColumns({f"__widths{k}": _ends(k) for k in numbers})
    rows = rows.withColumns({f"__ends{k}": F.when(F.size(f"__widths{k}") > 0, _running(F.col(f"__widths{k}"), lambda total, width: total + width)) for k in numbers})
    spans = F.concat(*[F.coalesce(_spans(rule, k), none) for k, rule in enumerate(rules)])
    return rows.select(*[F.col(f"`{c}`") for c in columns], F.array_sort(spans).alias("secret_spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("secret_spans", lambda s: s.kind == kind)).cast("bigint")


def report(documents: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans, for every row."""
    found = with_spans(documents.select("doc_id", "text")).select("doc_id", "secret_spans")
    base = F.filter("secret_spans", lambda s: s.order < len(BASE_RULES))
    counts = [_number_of(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))


def _piece(start: Column, end: Column | None = None) -> Column:
    """The text between two places, put together from ``__blocks``, so that the cost does not grow with the place."""
    first = F.floor(start / TEXT_BLOCK).cast("int")
    count = F.size("__blocks") if end is None else F.floor(end / TEXT_BLOCK).cast("int") - first + 1
    length = F.lit(2**31 - 1) if end is None else (end - start).cast("int")
    return F.substring(F.array_join(F.slice("__blocks", first + 1, count), ""), (start % TEXT_BLOCK + 1).cast("int"), length)


def redacted(documents: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """The same rows and columns, each secret in ``text`` replaced by ``mark``.

    Overlapping secrets become one mark.  Texts that are null, empty or without secrets stay as
    they are, and repeated rows are masked alike.  ``n_chars``, if there is such a column, follows the text.
    """
    own = "__own_secret_spans"
    found = with_spans(documents.withColumnsRenamed({"secret_spans": own})).withColumn("__any", F.size("secret_spans") > 0)
    # How far the spans up to each one reach: a span that begins inside an earlier one adds nothing.
    reached = _running(F.transform("secret_spans", lambda s: s.end), F.greatest)
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))
    found = found.withColumns({"__reached": F.when(F.col("__any"), reached), "__blocks": F.when(F.col("__any"), blocks)})

    def masked(s: Column, k: Column) -> Column:
        before = F.coalesce(F.get("__reached", k - 1), F.lit(0))
        return F.when(s.start >= before, F.concat(_piece(before, s.start), F.lit(mark))).otherwise("")

    text = F.concat(F.array_join(F.transform("secret_spans", masked), ""), _piece(F.element_at("__reached", -1)))
    found = found.withColumn("text", F.when(F.col("__any"), text).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.when(F.col("__any"), F.length("text")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
    return found.withColumnRenamed("secret_spans", "__found").withColumnsRenamed({own: "secret_spans"}).select([F.col(f"`{c}`") for c in documents.columns])

"""Personal data in texts: fixed forms first, then identifiers in unusual forms found by their context.

E-mail and network addresses, card numbers and phone numbers in their fixed forms are the seeds.
The words around them are lexical patterns ("call me at _", "fax _ or").  Patterns and the identifiers
that they surround make a graph: a pattern is trusted if nearly all of its identifiers are known, and
an identifier becomes known through a trusted pattern.  After a few rounds the trusted patterns mark
what has only roughly the form of an identifier, such as a phone number without country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchmart.llm.batches import map_slices
from benchmart.llm.storage import small, stored

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
ROUNDS = 4
#: A trusted pattern surrounds at least this many known identifiers, each counted once.
LEAST_KNOWN = 5
#: A trusted pattern's identifiers are known to at least this many thousandths.
LEAST_CONFIDENCE = 800
#: Characters before and after an identifier that hold its context.
BEFORE, AFTER = 64, 32

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A search never resumes inside a run of digits, so looking back keeps the leftmost matches.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?+[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Rough forms: an address with a spelt-out or missing part, colon-separated address groups, and
#: 7 to 19 digits with any separators.
_ROUGH = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)*+)"
    r"|(?<![\w:])(?P<ip>[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){3,7}+)(?![\w:])"
    r"|(?<![\w+])(?P<digits>\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,18}+)(?![\w@])"
)
_CONTEXT = re.compile(r"[^\W\d_]+|[:=#]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _fits_byte(digits: str) -> bool:
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every identifier in a fixed form, by kind, then start."""
    found = [(EMAIL, start, end) for start, end in _emails(text)]
    found += [(IP, *m.span()) for m in _IP.finditer(text) if all(_fits_byte(part.lstrip("0")) for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if len(digits) <= 19 and _passes_luhn(digits):
            found.append((CARD, *m.span()))
    found += [(PHONE, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def rough_forms(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of what might be an identifier and touches none of the known ones."""
    taken = sorted((start, end) for _, start, end in known)
    place = 0
    for m in _ROUGH.finditer(text):
        start, end = m.span()
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        if place < len(taken) and taken[place][0] < end:
            continue
        if m.lastgroup == "digits":
            kind = PHONE if m[0][0] in "(0" or len(_NOT_DIGITS.sub("", m[0])) < 12 else CARD
        else:
            kind = KINDS.index(m.lastgroup)
        yield kind, start, end


def _instance(kind: int, written: str) -> int:
    """A number for the identifier that is the same however it is punctuated."""
    plain = written.lower() if kind in (EMAIL, IP) else _NOT_DIGITS.sub("", written)
    return int.from_bytes(blake2b(plain.encode(), digest_size=8).digest(), "big", signed=True)


def patterns(text: str, start: int, end: int) -> list[str]:
    """The contexts of a place: the two words before it, and the words on both sides."""
    before = _CONTEXT.findall(text[max(0, start - BEFORE) : start].lower())[-2:]
    after = _CONTEXT.findall(text[end : end + AFTER].lower())[:1]
    return [" ".join([*words, "_", *last]) for words, last in ((before, []), (before[-1:], after)) if len(words) + len(last) == 2]


_FOUND = pa.list_(
    pa.struct(
        [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_()), ("instance", pa.int64()), ("patterns", pa.list_(pa.string()))]
    )
)


def _scanned(documents: DataFrame) -> DataFrame:
    """For every row its number, its id and the identifiers of fixed and rough form in its text."""

    def scan(batch: pa.RecordBatch) -> dict:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            known = fixed_forms(text)
            places = [(*place, True) for place in known] + [(*place, False) for place in rough_forms(text, known)]
            rows.append([(k, s, e, sure, _instance(k, text[s:e]), patterns(text, s, e)) for k, s, e, sure in places])
        names = [field.name for field in _FOUND.value_type]
        found = pa.array([[dict(zip(names, row)) for row in spans] for spans in rows], _FOUND)
        return {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "found": found}

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    spans = "array<struct<kind:int,start:bigint,end:bigint,known:boolean,instance:bigint,patterns:array<string>>>"
    return stored(map_slices(rows, scan, f"row bigint, doc_id {documents.schema['doc_id'].dataType.simpleString()}, found {spans}"), "identifiers")


def trusted_patterns(occurrences: DataFrame) -> DataFrame:
    """Patterns whose identifiers are nearly all known, with their confidence in thousandths.

    ``occurrences`` has ``kind``, ``known``, ``instance`` and ``patterns``.  An identifier counts
    once for each pattern, however often it occurs there.
    """
    edges = occurrences.select("kind", "instance", F.explode("patterns").alias("pattern")).distinct()
    enough = edges.groupBy("kind", "pattern").count().where(F.col("count") >= LEAST_KNOWN).drop("count")
    edges = stored(edges.join(enough, ["kind", "pattern"], "left_semi"), "pattern-graph")
    seeds = stored(occurrences.where("known").select("kind", "instance", F.lit(1000).alias("score")).distinct(), "seeds")
    scores, before = seeds, 0
    for _ in range(ROUNDS):
        sums = (
            edges.join(small(scores), ["kind", "instance"], "left")
            .groupBy("kind", "pattern")
            .agg(F.sum(F.coalesce("score", F.lit(0))).alias("known"), F.count(F.lit(1)).alias("all"))
        )
        confidence = F.floor(F.col("known") / F.col("all")).cast("int").alias("confidence")
        trusted = stored(
            sums.where((F.col("known") >= 1000 * LEAST_KNOWN) & (F.col("known") >= LEAST_CONFIDENCE * F.col("all"))).select("kind", "pattern", confidence),
            "trusted-patterns",
        )
        number = trusted.count()
        if number == before:  # nothing new to learn from
            break
        before = number
        learnt = edges.join(small(trusted), ["kind", "pattern"]).select("kind", "instance", F.col("confidence").alias("score"))
        scores = stored(seeds.unionByName(learnt).groupBy("kind", "instance").agg(F.max("score").alias("score")), "scores")
    return trusted


def with_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``personal_data`` of every row: kind, start, end and whether the form is a fixed one.

    Places are in code points, the end excluded, sorted by the order of ``KINDS``, then by start.
    Null and empty texts have none.  Repeated rows, and rows without an id, are searched like any other;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    scanned = _scanned(documents)
    occurrences = scanned.select("row", F.inline("found"))
    trusted = trusted_patterns(occurrences)
    rough = occurrences.where("not known").select("row", "kind", "start", "end", F.explode("patterns").alias("pattern"))
    learnt = (
        rough.join(small(trusted), ["kind", "pattern"], "left_semi")
        .groupBy("row")
        .agg(F.collect_set(F.struct("kind", "start", "end", F.lit(False).alias("fixed"))).alias("learnt"))
    )
    fixed = F.transform(
        F.filter("found", lambda x: x.known), lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"), F.lit(True).alias("fixed"))
    )
    return scanned.join(small(stored(learnt, "learnt-identifiers")), "row", "left").select(
        "doc_id", F.array_sort(F.concat(fixed, F.coalesce("learnt", F.slice(fixed, 1, F.lit(0))))).alias("personal_data")
    )


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def report(documents: DataFrame) -> DataFrame:
    """For every row the number of each kind in a fixed form, a digest of those spans, and all spans."""
    fixed = F.filter("personal_data", lambda s: s.fixed)
    counts = [F.size(F.filter(fixed, lambda s: s.kind == k)).cast("bigint").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return with_spans(documents).select(
        "doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans")
    )

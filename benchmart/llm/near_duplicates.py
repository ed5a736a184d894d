"""Near-duplicate documents through an LSH forest.

Every distinct set of word shingles gets a MinHash signature, cut into ``TREES`` labels of
``DEPTH`` values.  Each label gives one sorted order of all sets, and sets whose labels
share a long prefix stand side by side there.  How long it must be depends on the region:
where few sets share a short prefix, all of them are candidates of each other; where many
do, a longer prefix decides, and every set is also compared with its neighbours and with
the set that is most typical of the region.  No region is ever expanded into all its pairs.

Candidates are confirmed on their whole shingle sets.  First each document's closest and
most typical candidate are tried, which joins nearly all groups; then all remaining
candidates that would join two different groups.

Sets from crowded regions were not compared with all others there.  Similar sets must also
share one of their rarest shingles, so a join on those finds every pair that was left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmart.llm.batches import Words, binary, map_slices, mix, slices, windows
from benchmart.llm.components import smallest_reachable
from benchmart.llm.storage import stored, stored_bytes

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

TREES, DEPTH = 16, 8
#: Shared label values from which two sets can be candidates.
SHALLOW = 4
#: In a region of up to so many sets all are candidates of each other.
REGION = 8
#: Signature values compared before whole sets are, and how many must agree; two sets of 80
#: percent similarity miss this once in some ten thousand cases.
SKETCH, AGREE = 64, 38
#: Counters for the shingles of all crowded sets, as a power of two; shingles can share one.  They
#: only decide which shingles pass for rare: any order finds the same pairs, a good one finds them fast.
COUNTERS = 1 << 20
#: Tables of ids up to this size are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 8 << 20

_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64))
_XOR = (_SEEDS >> np.uint64(32)).astype(np.uint32)
_TIMES = _SEEDS.astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, with A to Z in lower case.

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    words = Words(texts, lower=True)
    all_runs = windows(words.hash, size)
    sets = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        if 0 < last - first < size:
            sets.append(windows(words.hash[first:last], int(last - first)))
        else:
            sets.append(np.unique(all_runs[first : max(first, last - size + 1)]))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(folded), 4096):
        part = (folded[k : k + 4096, None] ^ _XOR) * _TIMES
        np.minimum(least, part.min(0), out=least)
    return least


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per row the number of shingles, a 128-bit key of the set, its labels and its sketch."""

    def run(part: pa.RecordBatch) -> dict:
        counts, low, high, labels, sketches = [], [], [], [], []
        for shingles in shingle_sets(binary(part, "text"), size):
            counts.append(len(shingles))
            if not len(shingles):
                for column in (low, high, labels, sketches):
                    column.append(None)
                continue
            with np.errstate(over="ignore"):
                low.append(int(shingles.sum().view(np.int64)))
                high.append(int(mix(shingles ^ np.uint64(0x5BD1E995)).sum().view(np.int64)))
            least = signature(shingles)
            labels.append(least.astype(">u2").tobytes())
            sketches.append((least[:: TREES * DEPTH // SKETCH] >> np.uint32(3)).astype(np.uint8).tobytes())
        return {
            "doc_id": part.column("doc_id"),
            "n_shingles": pa.array(counts, pa.int64()),
            "low": pa.array(low, pa.int64()),
            "high": pa.array(high, pa.int64()),
            "labels": pa.array(labels, pa.binary()),
            "sketch": pa.array(sketches, pa.binary()),
        }

    schema = "doc_id bigint, n_shingles bigint, low bigint, high bigint, labels binary, sketch binary"
    return map_slices(documents.select("doc_id", "text"), run, schema)


def _run_lengths(same_as_last: np.ndarray) -> np.ndarray:
    """For each row the number of rows in its run."""
    run = np.cumsum(~same_as_last) - 1
    return np.bincount(run)[run]


def _neighbours(tree: np.ndarray, label: np.ndarray, sketch: np.ndarray, fresh: int) -> tuple[np.ndarray, ...]:
    """Candidate pairs among sorted rows, of which those from ``fresh`` on are new.

    Returns the rows of both sides, the number of sketch values that agree, and whether the
    second one was chosen as typical of its region.  Rows of crowded regions, which are not
    compared with all others there, are also paired with themselves.
    """
    size = len(tree)

    def shared(k: int) -> np.ndarray:
        """Label values that each row shares with the one ``k`` before it."""
        out = np.zeros(size, np.int64)
        same = np.logical_and.accumulate(label[k:] == label[:-k], axis=1)
        out[k:] = np.where(tree[k:] == tree[:-k], same.sum(1), 0)
        return out

    last = shared(1)
    needed = np.full(size, DEPTH + 1)
    for depth in range(DEPTH, SHALLOW - 1, -1):
        needed[_run_lengths(last >= depth) <= REGION] = depth
    left, right, typical = [], [], []
    for k in range(1, min(REGION, size)):
        depth = last if k == 1 else shared(k)
        rows = np.flatnonzero((depth >= SHALLOW) & ((depth >= needed) | (k <= 2)))
        rows = rows[rows >= fresh]
        left.append(rows)
        right.append(rows - k)
        typical.append(np.zeros(len(rows), bool))
    edges = np.append(np.flatnonzero(last < SHALLOW), size)
    for first, end in zip(edges[:-1], edges[1:]):
        if end - first > REGION:
            own = sketch[first:end]
            centre = np.partition(own, len(own) // 2, axis=0)[len(own) // 2]
            best = first + int((own == centre).sum(1).argmax())
            rows = np.arange(first, end)
            left.append(rows[rows != best])
            right.append(np.full(len(rows) - 1, best))
            typical.append(np.ones(len(rows) - 1, bool))
    crowded = np.flatnonzero(needed > SHALLOW)
    left.append(crowded)
    right.append(crowded)
    typical.append(np.zeros(len(crowded), bool))
    a, b, chosen = np.concatenate(left), np.concatenate(right), np.concatenate(typical)
    agree = np.concatenate([(sketch[a[k : k + 65536]] == sketch[b[k : k + 65536]]).sum(1) for k in range(0, len(a), 65536)] or [np.zeros(0, int)])
    close = agree >= AGREE
    return a[close], b[close], agree[close], chosen[close]


def candidates(sets: DataFrame) -> DataFrame:
    """Distinct pairs of sets that stand close together in one of the sorted orders.

    A set that stood in a crowded region is also paired with itself.
    """
    width = 2 * DEPTH
    rows = sets.select(
        "doc_id",
        "sketch",
        F.posexplode(F.array(*[F.substring("labels", t * width + 1, width) for t in range(TREES)])).alias("tree", "label"),
    )
    # The id among the sort columns spreads a label that very many sets share over several tasks.
    order = ["tree", "label", "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            own = (
                np.asarray(batch.column("doc_id")),
                np.asarray(batch.column("tree")),
                np.frombuffer(b"".join(batch.column("label").to_pylist()), ">u2").reshape(-1, DEPTH),
                np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH),
            )
            fresh = len(held[0]) if held else 0
            ids, tree, label, sketch = [np.concatenate(x) for x in zip(held, own)] if held else own
            held = tuple(x[-REGION:] for x in (ids, tree, label, sketch))
            if len(ids) < 2:
                continue
            a, b, agree, typical = _neighbours(tree, label, sketch, fresh)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[a]), pa.array(ids[b]), pa.array(agree.astype(np.int32)), pa.array(typical)],
                names=["doc", "near", "agree", "typical"],
            )

    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(run, "doc bigint, near bigint, agree int, typical boolean")
        .groupBy("doc", "near")
        .agg(F.max("agree").alias("agree"), F.max("typical").alias("typical"))
    )


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many of the texts the shingles of each counter are; a shingle's last bits name its counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                shingles = np.concatenate(shingle_sets(binary(part, "text"), size))
                times += np.bincount((shingles & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        counter = np.flatnonzero(times)
        for k in range(0, len(counter), 1 << 16):
            some = counter[k : k + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"counter": some, "times": times[some]})

    found = texts.select("text").mapInArrow(run, "counter bigint, times bigint").groupBy("counter").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("times").to_numpy()
    return counts


def sharing_rare_shingles(crowded: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` from different groups that can be similar enough, for ``doc_id`` and ``group``.

    With shingles in one common order, the first that two sets share bounds what they can have
    in common: no more than what follows it in either.
    """
    side = F.broadcast(crowded) if stored_bytes(crowded) <= BROADCAST_BYTES else crowded
    texts = documents.select("doc_id", "text").join(side, "doc_id")
    counts = documents.sparkSession.sparkContext.broadcast(shingle_counts(texts, size))

    def run(part: pa.RecordBatch) -> dict:
        row, place, total, rare = [], [], [], []
        for k, shingles in enumerate(shingle_sets(binary(part, "text"), size)):
            times = counts.value[shingles & np.uint64(COUNTERS - 1)]
            # Two sets whose first common shingle comes later are too different.
            first = np.lexsort((shingles, times))[: len(shingles) - -(-percent * len(shingles) // 100) + 1]
            row.append(np.full(len(first), k))
            place.append(np.arange(len(first)))
            total.append(np.full(len(first), len(shingles)))
            rare.append(shingles[first].view(np.int64))
        rows = part.select(["doc_id", "group"]).take(pa.array(np.concatenate(row)))
        return {
            "doc_id": rows.column("doc_id"),
            "group": rows.column("group"),
            "total": np.concatenate(total),
            "rest": np.concatenate(total) - np.concatenate(place),
            "shingle": np.concatenate(rare),
        }

    rare = stored(map_slices(texts, run, "doc_id bigint, group bigint, total bigint, rest bigint, shingle bigint"), "rare-shingles")
    several = rare.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    several = stored(several.select("shingle"), "shared-shingles")
    side = F.broadcast(several) if stored_bytes(several) <= BROADCAST_BYTES else several
    rare = stored(rare.join(side, "shingle", "left_semi"), "rare-postings")
    x, y = rare.alias("x"), rare.alias("y")
    enough = F.least("x.rest", "y.rest") * (100 + percent) >= percent * (F.col("x.total") + F.col("y.total"))
    different = (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.group") != F.col("y.group"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & different & enough)
    return met.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def linked(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose whole shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    side = F.broadcast(needed) if stored_bytes(needed) <= BROADCAST_BYTES else needed
    texts = documents.select("doc_id", "text").join(side, "doc_id", "left_semi")

    def run(part: pa.RecordBatch) -> dict:
        first, second = (shingle_sets(binary(part, c), size) for c in ("text", "other"))
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(first, second)], np.int64)
        union = np.array([len(x) + len(y) for x, y in zip(first, second)], np.int64) - common
        rows = part.filter(pa.array(100 * common >= percent * union))
        return {"a": rows.column("a"), "b": rows.column("b")}

    joined = pairs.join(texts.withColumnsRenamed({"doc_id": "a"}), "a").join(
        texts.withColumnsRenamed({"doc_id": "b", "text": "other"}), "b"
    )
    return map_slices(joined.select("a", "b", "text", "other"), run, "a bigint, b bigint")


def groups(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Number of shingles, group and verdict for every row.

    ``component_id`` is the smallest id among the documents reachable through links, and
    ``kept`` is true for that document.  Texts without words are linked with nothing.  Rows
    without an id belong to no group and are kept; repeated rows share their verdict.
    """
    signed = stored(signatures(documents, size), "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    # One row for each distinct set: copies of a text never meet in one task.
    sets = stored(
        named.groupBy("low", "high").agg(
            F.min("doc_id").alias("doc_id"), F.first("labels").alias("labels"), F.first("sketch").alias("sketch")
        ),
        "shingle-sets",
    )
    met = stored(candidates(sets), "candidates")
    near, crowded = met.where("doc <> near"), met.where("doc = near").select(F.col("doc").alias("doc_id"))
    both = near.unionByName(near.select(F.col("near").alias("doc"), F.col("doc").alias("near"), "agree", F.lit(False).alias("typical")))
    best = both.groupBy("doc").agg(
        F.max(F.struct("agree", "near")).alias("closest"), F.max(F.when(F.col("typical"), F.struct("agree", "near"))).alias("centre")
    )
    tried = (
        best.select("doc", F.explode(F.array_compact(F.array("closest.near", "centre.near"))).alias("near"))
        .select(F.least("doc", "near").alias("a"), F.greatest("doc", "near").alias("b"))
        .distinct()
    )
    links = stored(linked(tried, documents, size, percent), "confirmed")
    component = smallest_reachable(links)
    of = lambda side: component.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    left = (
        near.select(F.least("doc", "near").alias("a"), F.greatest("doc", "near").alias("b"))
        .distinct()
        .join(of("a"), "a", "left")
        .join(of("b"), "b", "left")
        .where("coalesce(of_a, a) <> coalesce(of_b, b)")
        .select("a", "b")
        .join(tried, ["a", "b"], "left_anti")
    )
    links = stored(links.unionByName(linked(left, documents, size, percent)), "confirmed")
    component = smallest_reachable(links)
    crowded = stored(
        crowded.join(component, crowded.doc_id == component.node, "left").select("doc_id", F.coalesce("component", "doc_id").alias("group")),
        "crowded-sets",
    )
    rest = stored(linked(sharing_rare_shingles(crowded, documents, size, percent), documents, size, percent), "confirmed")
    if not rest.isEmpty():
        component = smallest_reachable(links.unionByName(rest))

    group = sets.join(component, sets.doc_id == component.node, "left").select(
        F.col("low").alias("set_low"), F.col("high").alias("set_high"), F.coalesce("component", "doc_id").alias("group_id")
    )
    same = (signed.low == group.set_low) & (signed.high == group.set_high) & signed.doc_id.isNotNull()
    found = signed.select("doc_id", "n_shingles", "low", "high").join(group, same, "left")
    component_id = F.coalesce("group_id", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )


def without_copies(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents with one left of each group; rows and columns stay as they are."""
    dropped = stored(groups(documents, size, percent).where("not kept").select("doc_id").distinct(), "copies")
    side = F.broadcast(dropped) if stored_bytes(dropped) <= BROADCAST_BYTES else dropped
    return documents.join(side, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in documents.columns])

"""Language-model scores from a hierarchical Pitman-Yor model.

A word is predicted from the one before it.  Every word has a restaurant of its own, whose
customers are the words that follow it in the training texts.  All restaurants share one
parent: a table in a word's restaurant is a customer there.  Below the parent lies an even
distribution over the known words and one place for an unknown word.

A Gibbs sweep reseats all customers of a pair of neighbours at once, given the sizes of the
restaurants after the sweep before.  A pair that occurs once always has one table, so only
repeated pairs are seated, wherever Spark has put them.  Random numbers follow from the pair
and the sweep, so a repeated task seats alike.  Probabilities come from the mean seating of the
sweeps after the first one.

Words are counted over all training texts.  Tables of the most frequent words and pairs, of
bounded size, go to every task.  The other pairs of the texts meet their chances in a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from benchmart.llm.batches import Words, binary, map_slices, mix, sums_by
from benchmart.llm.storage import Scratch

#: Documents of this remainder are held out; see ``scored``.
FOLDS, HELD_OUT = 7, 2
SWEEPS, UNUSED_SWEEPS = 4, 1
#: Discount and strength of the words' restaurants, and of their parent.
DISCOUNT, STRENGTH = 0.5, 10.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.5, 10.0
#: Pairs in the table that every task gets, and half as many words in another: about 25 MB.
FREQUENT_PAIRS = 1 << 20
#: Stands for the end of a text among the hashes of words, and for what comes before its first word.
END_KEY = 0x5A17E2D3C4B5A697
#: Customers seated one by one before whole waits for the next table are drawn.
SINGLY = 64
#: Pairs are counted, and texts scored, in so many lots, one after the other, so that less has to be on disk at once.
LOTS = 4
#: Training tokens for each task that counts pairs, so that its table of pairs stays small.
TOKENS_PER_TASK = 1 << 20
#: Why a pair's chance is needed although it may occur only once; see ``pair_counts``.
IN_HELD_OUT, WITH_RARE = 1, 2


def _uniform(keys: np.ndarray, sweep: int, draw: int) -> np.ndarray:
    salt = np.uint64((sweep * 0x9E3779B97F4A7C15 + draw * 0xC2B2AE3D27D4EB4F) & 0xFFFFFFFFFFFFFFFF)
    return ((mix(keys.astype(np.uint64) ^ salt) >> np.uint64(11)) + np.uint64(1)) / 2.0**53


def seated(customers: np.ndarray, new: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Tables of each dish, drawn by the Chinese-restaurant process.

    ``new`` is the weight of a new table with the dish.  The first customer opens a table.
    The chance that none is opened for a while has a closed form, by which long waits are drawn.
    """
    tables = (customers > 0).astype(np.float64)
    at = np.flatnonzero(customers > 1)
    for k in range(1, SINGLY):
        opens = _uniform(keys[at], sweep, k) * (k - discount * tables[at] + new[at]) < new[at]
        tables[at[opens]] += 1
        at = at[customers[at] > k + 1]
        if not len(at):
            return tables
    place, draw = np.full(len(at), float(SINGLY)), SINGLY
    with np.errstate(over="ignore"):
        while len(at):
            shift = new[at] / 2 - discount * tables[at]
            place = (place + shift) * _uniform(keys[at], sweep, draw) ** (-1 / new[at]) - shift
            more = place < customers[at]
            at, place = at[more], place[more] + 1
            tables[at] += 1
            draw += 1
    return tables


def pairs_of(keys: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for each word and the word before it."""
    return mix(keys ^ mix(before + np.uint64(1)))


def _hashes(column: pa.Array) -> np.ndarray:
    return np.asarray(column).view(np.uint64)


@F.arrow_udf(LongType())
def pair_key(key: pa.Array, before: pa.Array) -> pa.Array:
    return pa.array(pairs_of(_hashes(key), _hashes(before)).view(np.int64))


def tables_of(customers: Column, new: Column, discount: float, key: Column, sweep: int) -> Column:
    """``seated`` for columns."""

    @F.arrow_udf(DoubleType())
    def seat(customers: pa.Array, new: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(seated(np.asarray(customers), np.asarray(new), discount, _hashes(key), sweep))

    return seat(customers, new, key)


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words, with A to Z in lower case, and ends; the one before each; each text's first place."""
    words = Words(texts, lower=True)
    hashes = np.insert(words.hash, words.first[1:], np.uint64(END_KEY))
    before = np.concatenate([[np.uint64(END_KEY)], hashes[:-1]])
    return hashes, before, words.first + np.arange(len(words.first))


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys, and whether they are there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.searchsorted(sorted_keys, wanted)
    at[at == len(sorted_keys)] = 0
    return at, sorted_keys[at] == wanted


def word_counts(rows: DataFrame) -> DataFrame:
    """The hash of every word and of the end of texts, with its count."""

    def run(part: pa.RecordBatch) -> dict:
        keys, n = np.unique(tokens(binary(part, "text"))[0], return_counts=True)
        return {"key": keys.view(np.int64), "n": n}

    return map_slices(rows.select("text"), run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def pair_counts(rows: DataFrame, frequent: Broadcast, total: int, lot: int = 0, lots: int = 1) -> DataFrame:
    """Training counts of the neighbours whose chance does not follow from the words alone, for one lot of them.

    A pair in a training text occurs there at least once, one in a held-out text perhaps never.
    Left out are pairs of frequent words for which this minimum is right in every text.
    ``total`` is the number of training tokens.
    """

    def run(part: pa.RecordBatch) -> dict:
        keys, before, first = tokens(binary(part, "text"))
        held_out = np.repeat(np.asarray(part.column("held_out").to_pylist(), bool), np.diff(first))
        pairs = pairs_of(keys, before)
        own = np.flatnonzero(pairs % np.uint64(lots) == lot)
        keys, before, held_out = keys[own], before[own], held_out[own]
        _, at, which = np.unique(pairs[own], return_index=True, return_inverse=True)
        keys, before = keys[at], before[at]
        needed = np.where(np.bincount(which, held_out, len(at)) > 0, IN_HELD_OUT, 0)
        needed[~(find(frequent.value, keys)[1] & find(frequent.value, before)[1])] = WITH_RARE
        n = np.bincount(which, ~held_out, len(at)).astype(np.int64)
        # Equal neighbours in a column compress well on their way to the sums.
        order = np.argsort(before)
        return {
            "before": before[order].view(np.int64),
            "key": keys[order].view(np.int64),
            "n": n[order],
            "needed": needed[order].astype(np.int32),
        }

    found = map_slices(rows.select("text", "held_out"), run, "before bigint, key bigint, n bigint, needed int")
    # Few pairs occur in more than one slice of a task, so they are dealt out before they are summed.
    dealt = found.repartition(total // (TOKENS_PER_TASK * lots) + 1, "before", "key")
    counts = dealt.groupBy("before", "key").agg(F.sum("n").alias("n"), F.max("needed").alias("needed"))
    return counts.where((F.col("n") > 1) | (F.col("needed") == WITH_RARE) | ((F.col("n") == 1) & (F.col("needed") == IN_HELD_OUT))).drop("needed")


@dataclass(frozen=True)
class Parent:
    """Customers and tables of the parent after a sweep, and the number of known words."""

    distinct: int
    customers: float = 0.0
    tables: float = 0.0

    @property
    def new(self) -> float:
        """Weight of a new table with a given word."""
        return (PARENT_STRENGTH + PARENT_DISCOUNT * self.tables) / (self.distinct + 1)

    def chance(self, customers: Column | float, tables: Column | float) -> Column | float:
        return (customers - PARENT_DISCOUNT * tables + self.new) / (PARENT_STRENGTH + self.customers)


def fit(words: DataFrame, pairs: DataFrame, total: int, distinct: int, scratch: Scratch) -> tuple[DataFrame, DataFrame, float]:
    """Run the Gibbs sweeps over stored counts of words and pairs.

    Returns for each word its count, its restaurant's share for the parent (``backing``) and
    its chance there (``parent``); for each pair its count and tables; and the chance of an unknown word.
    """
    used = SWEEPS - UNUSED_SWEEPS
    zero = F.lit(0.0)
    # A word that occurs once has one table in its restaurant and one at the parent, always.
    once, more = words.where("n = 1"), words.where("n > 1")
    n_once = once.count()
    state = more.select("key", "n", F.lit(1.0).alias("tables"), ((F.col("n") + 1) / float(total + distinct + 1)).alias("parent"), zero.alias("all_tables"), zero.alias("all_parent"))
    seats = pairs.where("n > 1").withColumn("all_tables", zero)
    parent, single, unknown = Parent(distinct), 0.0, 0.0
    for sweep in range(SWEEPS):
        counted = float(sweep >= UNUSED_SWEEPS) / used
        new = (STRENGTH + DISCOUNT * F.col("tables")) * F.col("parent")
        seats = scratch.stored(
            seats.select("before", "key", "n", "all_tables")
            .join(state.select(F.col("key").alias("before"), "tables").hint("shuffle_hash"), "before")
            .join(state.select("key", "parent").hint("shuffle_hash"), "key")
            .select("before", "key", "n", "all_tables", tables_of(F.col("n"), new, DISCOUNT, pair_key("key", "before"), sweep).alias("tables"))
            .withColumn("all_tables", F.col("all_tables") + F.col("tables") * counted),
            "seats",
        )
        # Customers who share a table: so many fewer tables in the restaurant, and customers at the parent.
        shared = F.col("n") - F.col("tables")
        sides = F.array(
            F.struct(F.col("before").alias("key"), shared.alias("inside"), zero.alias("above")),
            F.struct(F.col("key"), zero.alias("inside"), shared.alias("above")),
        )
        sums = (
            state.select("key", "n", "all_tables", "all_parent", zero.alias("inside"), zero.alias("above"))
            .unionByName(seats.select(F.inline(sides)), allowMissingColumns=True)
            .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", "all_tables", "all_parent", "inside", "above")])
            .withColumns({"tables": F.col("n") - F.col("inside"), "customers": F.col("n") - F.col("above")})
        )
        kept = scratch.stored(
            sums.select("key", "n", "all_tables", "all_parent", "tables", "customers", tables_of(F.col("customers"), F.lit(parent.new), PARENT_DISCOUNT, F.col("key"), sweep).alias("parent_tables")),
            "restaurants",
        )
        at_parent = kept.agg(F.sum("customers"), F.sum("parent_tables")).first()
        parent = Parent(distinct, *[(n or 0.0) + n_once for n in at_parent])
        single += counted * parent.chance(1.0, 1.0)
        unknown += counted * parent.chance(0.0, 0.0)
        state = kept.withColumn("parent", parent.chance(F.col("customers"), F.col("parent_tables"))).withColumns({
            "all_tables": F.col("all_tables") + F.col("tables") * counted,
            "all_parent": F.col("all_parent") + F.col("parent") * counted,
        })
        scratch.keep_newest("seats", "restaurants")
    found = state.select("key", "n", "all_tables", "all_parent").union(once.select("key", "n", F.lit(1.0), F.lit(single)))
    backing = (STRENGTH + DISCOUNT * F.col("all_tables")) / (STRENGTH + F.col("n"))
    tables = pairs.where("n < 2").select("before", "key", "n", F.col("n").cast("double").alias("tables"))
    return (
        found.select("key", "n", backing.alias("backing"), F.col("all_parent").alias("parent")),
        tables.union(seats.select("before", "key", "n", "all_tables")),
        unknown,
    )


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The smallest count ``n`` that at most ``most`` rows reach."""
    # Counts in steps of an eighth of a doubling: a few hundred rows at most.
    steps = counts.where("n > 0").groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("rows"))
    least, held = 2**62, 0
    for row in steps.orderBy(F.desc("step")).collect():
        held += row.rows
        if held > most:
            break
        least = row.least
    return least


def _sorted(table: DataFrame) -> list[np.ndarray]:
    """The columns of a small table, by its first one, which holds hashes."""
    keys, *others = (c.to_numpy() for c in table.toArrow().columns)
    order = np.argsort(keys.view(np.uint64))
    return [keys.view(np.uint64)[order], *[c[order] for c in others]]


def scored(documents: DataFrame, most_frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Score every row with a model trained on six sevenths of the documents.

    A document is held out if the CRC-32 of its id, as text, leaves 2 when divided by 7; one
    without an id is too.  A text's tokens are its words and one end.  ``base_score`` is the
    sum of the logarithms of add-one word frequencies, ``score`` that of the model.  Null and
    empty texts have an end only.  Repeated rows count as often as they occur.
    """
    rows = documents.select(
        "doc_id",
        "text",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(True)).alias("held_out"),
    )
    context, scratch = documents.sparkSession.sparkContext, Scratch(documents.sparkSession)
    counts = scratch.stored(word_counts(rows.where("not held_out")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = _least_frequent(counts, most_frequent // 2)
    frequent = context.broadcast(_sorted(counts.where(F.col("n") >= least).select("key"))[0])
    pairs = reduce(DataFrame.union, [scratch.stored(pair_counts(rows, frequent, total, lot, LOTS), "pair-counts") for lot in range(LOTS)])
    words, seats, unknown = fit(counts, pairs, total, distinct, scratch)
    words = scratch.stored(words, "word-chances")

    following = words.select("key", F.col("n").alias("n_word"), "parent")
    preceding = words.select(F.col("key").alias("before"), F.col("n").alias("n_before"), "backing")
    own = (F.col("n") - DISCOUNT * F.col("tables")) / (STRENGTH + F.coalesce("n_before", F.lit(0)))
    chance = own + F.coalesce("backing", F.lit(1.0)) * F.coalesce("parent", F.lit(unknown))
    n_word = F.coalesce("n_word", F.lit(0))
    lot_of = F.pmod(F.xxhash64("before", "key"), F.lit(LOTS))
    chances = reduce(DataFrame.union, [
        scratch.stored(
            seats.where(lot_of == lot).join(following, "key", "left").join(preceding, "before", "left").select(
                pair_key("key", "before").alias("pair"), "n", F.log10(chance).cast("float").alias("log"), F.when(n_word < least, n_word).alias("n_rare")
            ),
            "pair-chances",
        )
        for lot in range(LOTS)
    ])
    scratch.drop("word-counts", "pair-counts", "seats", "restaurants")
    top_pairs = chances.where(F.col("n") >= max(2, _least_frequent(chances.where("n > 1"), most_frequent)))
    table = context.broadcast((
        _sorted(words.where(F.col("n") >= least).select("key", "n", F.col("backing").cast("float"), F.col("parent").cast("float"))),
        _sorted(top_pairs.select("pair", "log")),
    ))
    scratch.drop("word-chances")

    def look_up(part: pa.RecordBatch) -> dict:
        (keys, n, backing, parent), (pairs, logs) = table.value
        hashes, before, first = tokens(binary(part, "text"))
        distinct, which = np.unique(hashes, return_inverse=True)
        at, known = (x[which] for x in find(keys, distinct))
        # What comes before a text's first word is the end of another, and every text has one.
        last = np.concatenate([[len(hashes) - 1], np.arange(len(hashes) - 1)])
        plain = np.flatnonzero(known & known[last])
        at_word, at_before = at[plain], at[last[plain]]
        once = np.repeat(~np.asarray(part.column("held_out").to_pylist(), bool), np.diff(first))[plain] * (1 - DISCOUNT)
        score, base = np.full(len(hashes), np.nan), np.zeros(len(hashes))
        base[known] = np.log10(n[at[known]] + 1.0)
        score[plain] = np.log10(once / (STRENGTH + n[at_before]) + backing[at_before].astype(np.float64) * parent[at_word])
        own = pairs_of(hashes, before)
        in_pairs, settled = find(pairs, own)
        settled &= ~np.isnan(score)
        score[settled] = logs[in_pairs[settled]]
        other = np.flatnonzero(~settled)
        rest = pa.StructArray.from_arrays(
            [pa.array(own[other].view(np.int64)), pa.array(score[other].astype(np.float32), from_pandas=True)], ["pair", "otherwise"]
        )
        return {
            "doc_id": part.column("doc_id"),
            "held_out": part.column("held_out"),
            "n_tokens": np.diff(first),
            "n_known": sums_by(first, known),
            "base": sums_by(first, base),
            "log": sums_by(first, np.where(settled, score, 0.0)),
            "others": pa.ListArray.from_arrays(pa.array(np.searchsorted(other, first).astype(np.int32)), rest),
        }

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, log double, others array<struct<pair: bigint, otherwise: float>>"
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    lots = []
    for lot in range(LOTS):
        some = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(LOTS)) == lot)
        found = scratch.stored(map_slices(some, look_up, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
        # Neighbours without a row in the table of chances have the chance that follows from their words.
        rest = (
            found.select("row", F.inline("others"))
            .join(chances.select("pair", "log", "n_rare"), "pair", "left")
            .groupBy("row")
            .agg(
                F.count_if(F.col("n_rare") > 0).alias("rare_known"),
                F.sum(F.log10(F.col("n_rare") + 1)).alias("rare_base"),
                F.sum(F.coalesce("log", "otherwise").cast("double")).alias("rare_log"),
            )
        )
        scores = found.drop("others").join(rest, "row", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            add("n_known", "rare_known").alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (add("base", "rare_base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
            add("log", "rare_log").alias("score"),
        )
        lots.append(scratch.stored(scores, "scores"))
        scratch.drop("text-scores")
    scratch.drop("pair-chances")
    return reduce(DataFrame.union, lots)

"""Quality rules: fixed text rules and a trained classifier over hashed n-grams.

The classifier is a logistic regression over hashed words, word pairs and runs of four
bytes, trained on labelled documents.  A fifth of them is held back from training and used
to calibrate the probabilities.  Scoring needs no vocabulary: tasks hash whole texts in
Arrow batches and sum the weights, so it runs in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmart.llm.batches import WHITE, Words, map_slices, mix, sums_by, windows

#: Labelled documents used for training and calibration; those with the smallest id hashes.
MAX_LABELLED = 3000
#: A document is kept if its calibrated probability of good quality is at least this.
KEEP_FROM = 0.5
#: A document with fewer words fails.
MIN_WORDS = 50
#: A document fails if more than this part of its words, in percent, lies in repeated runs of three.
MAX_REPEATED_PERCENT = 50

BUCKET_BITS = 14
GROUPS = 3  # words, word pairs, byte runs; each has its own buckets
FEATURES = GROUPS << BUCKET_BITS
#: Shares of a text are small numbers; this brings them to a range in which training converges fast.
SCALE = 20.0
PENALTY = 1e-4
STEPS = 150

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def feature_groups(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each group the buckets of all its n-grams, and where each text's n-grams begin."""
    top = np.uint64(64 - BUCKET_BITS)
    pairs = windows(words.hash, 2)
    # A pair across two texts has the weight of the later text's first word instead.
    second = np.concatenate([words.hash[:1], pairs])[: len(words.hash)]
    begins = words.first[:-1][words.counts > 0]
    second[begins] = words.hash[begins]
    data = words.data.astype(np.uint32)
    runs = data.copy()
    for k in (1, 2, 3):
        runs[:-k] |= data[k:] << np.uint32(8 * k)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return [
        ((words.hash >> top).astype(np.int64), words.first),
        ((mix(second) >> top).astype(np.int64) + (1 << BUCKET_BITS), words.first),
        (runs.astype(np.int64) + (2 << BUCKET_BITS), words.offsets),
    ]


def scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The linear score of each text: mean weights of its n-grams, summed over the groups."""
    total = np.zeros(len(words.lengths))
    for buckets, first in feature_groups(words):
        total += SCALE * sums_by(first, weights[buckets]) / np.maximum(np.diff(first), 1)
    return total


def base_measures(words: Words, texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of each text."""
    letters = sums_by(words.offsets, (words.data & 0xC0) != 0x80)
    white = sums_by(words.offsets, WHITE[words.data])
    lines = []
    for text in texts:
        filled = [x for x in (text or b"").split(b"\n") if x.strip()]
        lines.append(len(filled) - len(set(filled)))

    triples, owner = windows(words.hash, 3), words.text_of
    inside = np.flatnonzero(owner[: len(triples)] == owner[2:]) if len(triples) else np.array([], int)
    keys = mix(triples[inside] ^ mix(owner[inside].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words.hash), bool)
    for k in range(3):
        covered[inside[repeated] + k] = True
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": letters - white,
        "n_symbols": sums_by(words.offsets, SYMBOLS[words.data]),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": sums_by(words.first, covered),
    }


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit and calibrate the classifier on at most ``max_labelled`` labelled documents.

    Labels without an id or a quality are left out.  With labels of one kind only, or none,
    the model keeps every document that the fixed rules pass.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    def features(part: pa.RecordBatch) -> dict:
        words = Words(part.column("text").cast(pa.large_binary()).to_pylist())
        groups = feature_groups(words)
        found, shares = [], []
        for k in range(part.num_rows):
            counts = np.zeros(FEATURES, np.float32)
            for buckets, first in groups:
                own = buckets[first[k] : first[k + 1]]
                counts += np.bincount(own, minlength=FEATURES) / max(len(own), 1)
            used = np.flatnonzero(counts)
            found.append(used.astype(np.uint16).tobytes())
            shares.append((SCALE * counts[used]).astype(np.float16).tobytes())
        return {"doc_id": part.column("doc_id"), "quality": part.column("quality"), "found": found, "shares": shares}

    rows = (
        map_slices(
            documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
            features,
            "doc_id bigint, quality int, found binary, shares binary",
        )
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    good = rows["quality"].to_numpy(np.float64)
    if len(set(good)) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, 30.0)
    buckets = [np.frombuffer(x, np.uint16).astype(np.int64) for x in rows["found"]]
    shares = [np.frombuffer(x, np.float16).astype(np.float64) for x in rows["shares"]]
    held = np.arange(len(rows)) % 5 == 4
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.zeros(len(rows), bool)
    weights, bias = _fit(*_flat(buckets, shares, ~held), good[~held])
    on = held if held.any() else ~held
    flat, values, owner = _flat(buckets, shares, on)
    raw = np.bincount(owner, weights[flat] * values, on.sum()) + bias
    slope, shift = _calibrate(raw, good[on])
    return QualityModel(weights, bias, slope, shift)


def _flat(buckets: list[np.ndarray], shares: list[np.ndarray], use: np.ndarray) -> tuple[np.ndarray, ...]:
    rows = np.flatnonzero(use)
    owner = np.repeat(np.arange(len(rows)), [len(buckets[r]) for r in rows])
    return np.concatenate([buckets[r] for r in rows]), np.concatenate([shares[r] for r in rows]), owner


def _fit(flat: np.ndarray, values: np.ndarray, owner: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    importance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    norms = np.bincount(owner, values * values, len(good)) + 1
    step = 4 / (norms.max() + 1e-9)
    weights, bias = np.zeros(FEATURES), 0.0
    ahead, ahead_bias = weights, bias
    for k in range(STEPS):
        error = (1 / (1 + np.exp(-np.clip(np.bincount(owner, ahead[flat] * values, len(good)) + ahead_bias, -30, 30))) - good) * importance
        new = ahead - step * (np.bincount(flat, error[owner] * values, FEATURES) + PENALTY * ahead)
        new_bias = ahead_bias - step * error.sum()
        pull = k / (k + 3)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def _calibrate(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities, by Newton's method.

    The targets stay a little inside 0 and 1, so that well-separated classes give finite values.
    """
    spread = raw.std() or 1.0
    x = np.stack([raw / spread, np.ones(len(raw))], 1)
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slopes = x.T @ (p - target) + 1e-3 * at
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, slopes)
        at = at - move * min(1.0, 2 / (np.abs(move).max() + 1e-12))
    return float(at[0] / spread), float(at[1])


def judged(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Measures, probability of good quality and verdict for every row.

    Null and empty texts have no words and fail.  Repeated rows each get their row back;
    columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(part: pa.RecordBatch) -> dict:
        fitted = shared.value
        texts = part.column("text").cast(pa.large_binary()).to_pylist()
        words = Words(texts)
        measures = base_measures(words, texts)
        n = measures["n_words"]
        failed = (n < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
        probability = fitted.probability(scores(words, fitted.weights) + fitted.bias)
        return {"doc_id": part.column("doc_id")} | measures | {
            "base_failed": failed,
            "kept": ~failed & (probability >= keep_from),
            "probability": probability,
        }

    return map_slices(
        documents.select("doc_id", "text"),
        judge,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, probability double",
    )


def kept_rows(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows that pass the rules and the classifier, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(part: pa.RecordBatch) -> dict:
        fitted = shared.value
        texts = part.column("text").cast(pa.large_binary()).to_pylist()
        words = Words(texts)
        measures = base_measures(words, texts)
        n = measures["n_words"]
        passed = (n >= MIN_WORDS) & (100 * measures["n_repeat_words"] <= MAX_REPEATED_PERCENT * n)
        passed &= fitted.probability(scores(words, fitted.weights) + fitted.bias) >= keep_from
        rows = part.filter(pa.array(passed))
        return dict(zip(rows.schema.names, rows.columns))

    return map_slices(documents, keep, documents.schema)

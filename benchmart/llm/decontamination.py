"""Benchmark decontamination with an FM-index over each shard of training texts.

A shard is a run of whole documents in one task.  Its words become numbers; words that no
test item has cannot be part of a test passage and end a segment, and segments too short for
any passage are left out.  Over the rest the task builds an FM-index: a suffix array, the
Burrows-Wheeler transform in a wavelet matrix, and a sample of suffix positions.  Backward
search finds every passage of the test items at once, and walks to sampled positions locate
the occurrences, whose spans are merged.

The test items reach the tasks in blocks of bounded size, one of which is in use at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from benchmart.llm.batches import BREAKS, Words, binary, map_slices

#: Words of a test item that a document must share in a row.
WINDOW = 10
#: Words of test items in one block.
BLOCK_WORDS = 1_000_000
#: Bytes of text under one index.
SHARD_BYTES = 4 << 20
#: Every so many positions of a shard the index keeps one.
SAMPLE = 8

class FmIndex:
    """Backward search and location in a sequence of numbers, where 0 ends a segment.

    Suffixes are ordered up to the end of their segment only, and the first position of each
    segment is sampled, so no walk ever leaves a segment.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.size = size = len(symbols)
        ends = np.flatnonzero(symbols == 0)
        rank = symbols.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        length = 1
        while True:
            later = np.zeros(size, np.int64)
            later[:-length] = rank[length:] + 1
            keys = rank * (max(size, alphabet + len(ends)) + 2) + later
            order = np.argsort(keys, kind="stable")
            changed = np.concatenate([[False], keys[order][1:] != keys[order][:-1]])
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(changed)
            length *= 2
            if changed[1:].all() or length >= size:
                break
        self.transform = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))])
        sampled = (order % SAMPLE == 0) | (self.transform == 0)
        self.position = np.where(sampled, order, -1)

        self.levels: list[tuple[int, np.ndarray, int]] = []
        held = self.transform
        self.origin = np.zeros(alphabet + 1, np.int64)
        names = np.arange(alphabet + 1)
        for shift in reversed(range(max(1, int(alphabet).bit_length()))):
            ones = (held >> shift) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - ones)])
            self.levels.append((shift, zeros, int(zeros[-1])))
            held = np.concatenate([held[ones == 0], held[ones == 1]])
            self.origin = self._down(names, self.origin, self.levels[-1])

    @staticmethod
    def _down(symbol: np.ndarray, place: np.ndarray, level: tuple[int, np.ndarray, int]) -> np.ndarray:
        shift, zeros, total = level
        left = zeros[place]
        return np.where((symbol >> shift) & 1, total + place - left, left)

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row that ``row`` leads to when ``symbol`` is put in front."""
        place = row
        for level in self.levels:
            place = self._down(symbol, place, level)
        return self.before[symbol] + place - self.origin[symbol]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the pattern and position for every occurrence of equally long patterns."""
        number = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for at in reversed(range(patterns.shape[1])):
            symbol = patterns[number, at]
            low, high = self._step(symbol, low), self._step(symbol, high)
            alive = low < high
            number, low, high = number[alive], low[alive], high[alive]
        times = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        return np.repeat(number, times), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found = np.empty(len(rows), np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            place = self.position[rows]
            done = place >= 0
            found[walking[done]] = place[done] + steps
            walking, rows = walking[~done], rows[~done]
            rows = self._step(self.transform[rows], rows)
            steps += 1
        return found


@dataclass(frozen=True)
class Phrases:
    """Passages of a block of test items: distinct windows by length, and the items of each."""

    vocabulary: np.ndarray  # sorted word hashes; word k has number k + 1
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # windows, first item, items
    items: list[str | None]

    @staticmethod
    def of(items: list[tuple[str | None, str | None]]) -> "Phrases":
        words = Words([(text or "").encode() for _, text in items], BREAKS, lower=True)
        vocabulary = np.unique(words.hash)
        numbers = np.searchsorted(vocabulary, words.hash) + 1
        pieces: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for k, count in enumerate(words.counts):
            if size := min(int(count), WINDOW):
                own = np.lib.stride_tricks.sliding_window_view(numbers[words.first[k] : words.first[k + 1]], size)
                pieces.setdefault(size, []).append((own, np.full(len(own), k)))
        by_length = {}
        for size, found in pieces.items():
            rows, owner = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
            distinct, which = np.unique(rows, axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            first = np.concatenate([[0], np.cumsum(np.bincount(which.ravel(), minlength=len(distinct)))])
            by_length[size] = distinct, first, owner[order]
        return Phrases(vocabulary, by_length, [i for i, _ in items])


def phrase_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> list[Broadcast]:
    """The test items in blocks of about ``block_words`` words, each ready for the tasks.

    Items without a word are left out.  Rows arrive at the driver one partition at a time.
    """
    context = benchmark.sparkSession.sparkContext
    blocks, held, words = [], [], 0
    for row in benchmark.selectExpr("cast(item_id as string) item_id", "text").toLocalIterator():
        held.append((row.item_id, row.text))
        words += 1 + len(row.text or "") // 6
        if words >= block_words:
            blocks.append(context.broadcast(Phrases.of(held)))
            held, words = [], 0
    return [*blocks, context.broadcast(Phrases.of(held))] if held else blocks


def _numbered(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The shard's segments of known words as numbers, each ended by 0, and the word of each place."""
    shortest = min(phrases.by_length)
    possible = np.zeros(1 << 20, bool)
    possible[phrases.vocabulary >> np.uint64(44)] = True
    maybe = np.flatnonzero(possible[words.hash >> np.uint64(44)])
    at = np.searchsorted(phrases.vocabulary, words.hash[maybe])
    at[at == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[at] == words.hash[maybe]
    place, number = maybe[known], at[known] + 1
    if not len(place):
        return np.zeros(0, np.int64), place
    begins = np.flatnonzero((np.diff(place, prepend=-2) != 1) | np.isin(place, words.first))
    lengths = np.diff(np.append(begins, len(place)))
    keep = lengths >= shortest
    kept = np.repeat(keep, lengths)
    place, number, lengths = place[kept], number[kept], lengths[keep]
    ends = np.cumsum(lengths)
    return np.insert(number, ends, 0), np.insert(place, ends, -1)


def hits(texts: list[bytes | None], blocks: list[Broadcast]) -> tuple[Words, np.ndarray, list[set[str]]]:
    """The texts' words, which of them lie in a test passage, and the items found in each text."""
    words = Words(texts, BREAKS, lower=True)
    change = np.zeros(len(words.hash) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for block in blocks:
        phrases: Phrases = block.value
        if not phrases.by_length:
            continue
        numbers, place = _numbered(words, phrases)
        if not len(numbers):
            continue
        index = FmIndex(numbers, len(phrases.vocabulary))
        for size, (patterns, first, owners) in phrases.by_length.items():
            pattern, position = index.find(patterns)
            start = place[position]
            np.add.at(change, start, 1)
            np.add.at(change, start + size, -1)
            text = np.searchsorted(words.first, start, side="right") - 1
            for t, p in np.unique(np.stack([text, pattern], 1), axis=0):
                items[t].update(phrases.items[i] for i in owners[first[p] : first[p + 1]] if phrases.items[i] is not None)
    return words, np.cumsum(change[:-1]) > 0, items


def report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row the words that lie in test passages and the test items found.

    Null and empty texts have no words.  An item without an id marks words but is not listed.
    """
    blocks = phrase_blocks(benchmark)

    def run(part: pa.RecordBatch) -> dict:
        words, hit, items = hits(binary(part, "text"), blocks)
        counts = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
        return {
            "doc_id": part.column("doc_id"),
            "n_words": words.counts.astype(np.int64),
            "n_hit": counts.astype(np.int64),
            "n_items": pa.array(map(len, items), pa.int64()),
            "items_sha256": [sha256(",".join(sorted(i)).encode()).hexdigest() for i in items],
            "contaminated": counts > 0,
        }

    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    return map_slices(documents.select("doc_id", "text"), run, schema, limit=SHARD_BYTES)


def without_passages(text: bytes, start: np.ndarray, end: np.ndarray) -> bytes:
    """The text without the given spans of bytes, with a line feed in place of each."""
    edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
    return b"\n".join(text[a:b].strip() for a, b in zip(edges[::2], edges[1::2]))


def cleaned(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without test passages; a document with no word left goes.

    Texts that had none stay as they are, and so do all other columns except ``n_chars``,
    which follows the text.  Cutting can bring words together, so cut texts are searched again.
    """
    blocks = phrase_blocks(benchmark)
    names = documents.columns

    def run(part: pa.RecordBatch) -> dict:
        texts = binary(part, "text")
        open_rows, emptied = list(range(len(texts))), set()
        changed = set()
        while open_rows:
            words, hit, _ = hits([texts[r] for r in open_rows], blocks)
            again = []
            for k in np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])):
                own = slice(words.first[k], words.first[k + 1])
                edge = np.flatnonzero(np.diff(hit[own].astype(np.int8), prepend=0, append=0))
                row = open_rows[k]
                texts[row] = without_passages(
                    texts[row],
                    words.start[own][edge[::2]] - words.offsets[k],
                    words.end[own][edge[1::2] - 1] - words.offsets[k],
                )
                again.append(row)
                if hit[own].all():
                    emptied.add(row)
            changed.update(again)
            open_rows = again
        columns = dict(zip(part.schema.names, part.columns))
        if changed:
            strings = [None if t is None else t.decode() for t in texts]
            columns["text"] = pa.array(strings, part.schema.field("text").type)
            if "n_chars" in names:
                sizes = part.column("n_chars").to_pylist()
                sizes = [len(strings[r]) if r in changed else n for r, n in enumerate(sizes)]
                columns["n_chars"] = pa.array(sizes, part.schema.field("n_chars").type)
        keep = pa.array([r not in emptied for r in range(len(texts))])
        return {name: column.filter(keep) for name, column in columns.items()}

    return map_slices(documents, run, documents.schema, limit=SHARD_BYTES)

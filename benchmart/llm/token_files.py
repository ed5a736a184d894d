"""Token ids in a compact binary format, by an adaptive context-mixing range coder.

The ids of neighbouring documents form a frame, and every ``BLOCK`` ids of it a block.  A
block starts with an empty model and ends with nothing owed, and carries a checksum, so it
can be read alone.  For each id the model asks what followed the last two ids, the last id,
and what came last, and mixes how often each of these guesses was right lately into one
chance that the best guess holds.  The rest of the coder's range is dealt out by how frequent
each id is in the frame, which the frame's head tells.  The model computes in whole numbers,
so every machine reads what another wrote.

The blocks of a frame are coded side by side, one array element each.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from benchmart.llm.batches import binary, slices
from benchmart.llm.storage import stored

BLOCK = 1024
#: The id that ends a document.
END = 2
#: Bytes of text in a frame; a longer document has a frame of its own.
FRAME_BYTES = 16 << 20
#: Encoded words that a worker remembers, and their greatest length; only speed depends on these.
REMEMBERED_WORDS, LONG_WORD = 500_000, 100
#: How byte-level vocabularies write a space, and how many new words are encoded as one text.
SPACE, JOINED_WORDS = "\u0120", 2000

#: Bytes that are ASCII letters, other ASCII characters, and those that may begin a white character.
LETTER, OTHER_ASCII, MAYBE_WHITE = np.zeros((3, 256), bool)
LETTER[0x41:0x5B] = LETTER[0x61:0x7B] = True
OTHER_ASCII[:0x80] = ~LETTER[:0x80]
MAYBE_WHITE[[*range(9, 14), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

SLOTS = 1024  # places for the followers of one or two ids
#: Guesses of a history: after two ids, after one, and the last id again.
ORDERS = 3
#: Binary digits of the range that the frequencies of a frame's ids add up to.
DIGITS = 20

#: Chances in 16 bits and their log-odds in 1/256, from the logistic function.
_ODDS = np.arange(-2047, 2048)
CHANCE = np.clip(np.round(65536 / (1 + np.exp(-_ODDS / 256))), 64, 64512).astype(np.int64)
_P = (np.arange(4096) + 0.5) / 4096
#: The first is for a guess that differs from the best one.
LOG_ODDS = np.concatenate([[-128], np.clip(np.round(256 * np.log(_P / (1 - _P))), -2047, 2047)]).astype(np.int64)


class Frequencies:
    """How often each id occurs in a frame, scaled to add up to ``2 ** DIGITS``."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids.astype(np.int64), shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        known, counts = np.unique(ids, return_counts=True)
        if len(known) > 1 << DIGITS - 2:
            raise ValueError("too many different ids for one frame")
        shares = 1 + counts * ((1 << DIGITS) - len(known)) // max(1, len(ids))
        shares[np.argmax(counts)] += (1 << DIGITS) - shares.sum()
        return cls(known, shares)

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """The place of each id among the different ones."""
        if self.ids[-1] >= 1 << DIGITS:
            return np.searchsorted(self.ids, ids).astype(np.int32)
        number = np.zeros(self.ids[-1] + 1, np.int32)
        number[self.ids] = np.arange(len(self.ids))
        return number.take(ids)

    def packed(self) -> bytes:
        columns = np.stack([np.diff(self.ids, prepend=0), self.shares]).astype("<u4")
        return zlib.compress(columns.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes(), 6)

    @classmethod
    def unpacked(cls, data: bytes) -> Frequencies:
        columns = np.frombuffer(zlib.decompress(data), np.uint8).reshape(2, 4, -1).transpose(0, 2, 1).copy().view("<u4")[..., 0]
        return cls(np.cumsum(columns[0].astype(np.int64)), columns[1])


def choose(which: np.ndarray, yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """``np.where`` for 64-bit numbers, several times as fast where ``which`` follows no pattern."""
    return no ^ ((no ^ yes) & -which.astype(no.dtype))


class _Model:
    """What the ids so far say about the next one, for many blocks at once.

    All arrays hold 64-bit numbers, which numpy can use as places without converting them.
    """

    def __init__(self, lanes: int):
        self.first_slot = np.arange(2 * lanes).reshape(2, lanes) * SLOTS
        self.followers = np.full(2 * lanes * SLOTS, -1, np.int32)
        self.trust = np.full(ORDERS * lanes * 8, 16384)  # by the luck of the last three tries
        self.try_of = (np.arange(ORDERS * lanes) * 8).reshape(ORDERS, lanes)
        self.luck = np.zeros((ORDERS, lanes), np.int64)
        self.weight = np.full((ORDERS, lanes), 40000)
        self.slots, self.said = np.empty((2, lanes), np.int64), np.empty((ORDERS, lanes), np.int64)
        self.one, self.two = np.zeros((2, lanes), np.int64)

    def guess(self) -> tuple[np.ndarray, np.ndarray]:
        """The id to expect and the chance, of 65536, that it comes."""
        np.multiply(self.one, 40503, out=self.slots[1])
        np.add(self.slots[1], self.two * 30011, out=self.slots[0])
        self.slots >>= 3
        self.slots &= SLOTS - 1
        self.slots += self.first_slot
        self.said[:2], self.said[2] = self.followers.take(self.slots, mode="clip"), self.one
        after_two, after_one, again = self.said
        best = choose(after_two < 0, choose(after_one < 0, again, after_one), after_two)
        self.state = self.try_of + self.luck
        self.now = self.trust.take(self.state, mode="clip")
        self.inputs = LOG_ODDS.take(((self.now >> 4) + 1) * (self.said == best), mode="clip")
        odds = (self.inputs * (self.weight >> 8)).sum(0) >> 8
        self.chance = CHANCE.take(odds + 2047, mode="clip")
        return best, self.chance

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        self.weight += self.inputs * (hit * 65535 - self.chance) >> 14
        np.minimum(np.maximum(self.weight, 0, out=self.weight), 1 << 18, out=self.weight)
        right = (self.said == ids).astype(np.int64)
        self.trust[self.state.ravel()] = (self.now + (right * 65535 - self.now >> 4)).ravel()
        self.luck = (self.luck * 2 + right) & 7
        new = ids.astype(np.int32)
        for slots in self.slots:
            self.followers[slots] = new
        self.two, self.one = self.one, ids


class _Range:
    """The stretch of 64-bit numbers that stands for the ids so far, for each block."""

    def __init__(self, lanes: int):
        self.low, self.span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)

    def split(self, chance: np.ndarray) -> None:
        """Cut each span in two: the best guess has the first part, all ids share the second."""
        unit = self.span >> np.uint64(16)
        self.guessed = unit * chance.view(np.uint64)
        self.unit = (unit << np.uint64(16)) - self.guessed >> np.uint64(DIGITS)

    def narrow(self, hit: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
        """Go on with the first part, or with an id's share of the second."""
        self.low += (self.guessed + self.unit * start) * ~hit
        self.span = choose(hit, self.guessed, self.unit * width)

    def settled(self) -> Iterator[np.ndarray]:
        """Shift out leading 16 bits until every span is wide again; yields the blocks concerned."""
        lanes, low, span = None, self.low, self.span
        while True:
            fixed = (low ^ (low + span)) < np.uint64(1 << 48)
            some = np.flatnonzero(fixed | (span < np.uint64(1 << 32)))
            if not len(some):
                return
            lanes = some if lanes is None else lanes[some]
            low = low[some]
            # A narrow span across a border of leading bits ends at that border.
            span = choose(fixed[some], span[some], -low & np.uint64(0xFFFFFFFF))
            yield lanes
            low, span = low << np.uint64(16), span << np.uint64(16)
            self.low[lanes], self.span[lanes] = low, span


def _blocks(total: int) -> tuple[int, int]:
    """Number of blocks of a frame and the ids that each of them codes; the last is filled up with zeros."""
    return -(-total // BLOCK), min(total, BLOCK)


def compress(ids: np.ndarray) -> bytes:
    """A frame: the number of ids, their frequencies, each block's size and checksum, then the blocks."""
    if not len(ids):
        return struct.pack("<II", 0, 0)
    if ids.min() < 0 or ids.max() >= 1 << 31:
        raise ValueError("ids must fit 31 bits")
    frequencies = Frequencies.of(ids)
    lanes, steps = _blocks(len(ids))
    grid = np.full((lanes, steps), ids[0], "<u4")
    grid.ravel()[: len(ids)] = ids
    model, coder = _Model(lanes), _Range(lanes)
    size = 2 * steps + 8
    out, starts = np.zeros(lanes * size, np.uint16), np.arange(lanes) * size
    ends = starts.copy()
    for column in np.ascontiguousarray(frequencies.numbers(grid).T):
        known = column.astype(np.int64)
        best, chance = model.guess()
        hit = known == best
        coder.split(chance)
        coder.narrow(hit, frequencies.starts.take(known, mode="clip"), frequencies.shares.take(known, mode="clip"))
        for some in coder.settled():
            out[ends[some]] = coder.low[some] >> np.uint64(48)
            ends[some] += 1
        model.learn(known, hit)
    out = out.astype(">u2")
    last = (coder.low + np.uint64(0xFFFFFFFF)) >> np.uint64(32)
    heads, bodies = [], []
    for row, start, end, rest in zip(grid, starts.tolist(), ends.tolist(), last.tolist()):
        bodies.append(out[start:end].tobytes() + rest.to_bytes(4, "big"))
        heads.append(struct.pack("<II", len(bodies[-1]), zlib.crc32(row)))
    packed = frequencies.packed()
    return struct.pack("<II", len(ids), len(packed)) + packed + b"".join(heads) + b"".join(bodies)


def decompress(frame: bytes) -> np.ndarray:
    """The ids of a frame; raises ValueError where a block's checksum does not match."""
    total, size = struct.unpack_from("<II", frame)
    if not total:
        return np.zeros(0, np.int64)
    frequencies = Frequencies.unpacked(frame[8 : 8 + size])
    number_at = np.repeat(np.arange(len(frequencies.ids), dtype=np.int32), frequencies.shares.view(np.int64))
    lanes, steps = _blocks(total)
    lengths, checks = np.frombuffer(frame, "<u4", 2 * lanes, 8 + size).reshape(lanes, 2).astype(np.int64).T
    start = 8 + size + 8 * lanes
    # A damaged block may read on into the next one, and the last into these zeros.
    data = np.concatenate([np.frombuffer(frame, ">u2", (len(frame) - start) // 2, start), np.zeros(4, ">u2")]).astype(np.uint16)
    place = (np.cumsum(lengths) - lengths) // 2
    model, coder = _Model(lanes), _Range(lanes)
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << np.uint64(16) | data.take(place, mode="clip")
        place += 1
    columns = np.zeros((steps, lanes), np.int32)
    for column in columns:
        best, chance = model.guess()
        coder.split(chance)
        beyond = code - coder.low
        hit = beyond < coder.guessed
        missed = np.flatnonzero(~hit)
        value = (beyond[missed] - coder.guessed[missed]) // np.maximum(coder.unit[missed], np.uint64(1))
        found = best.copy()
        found[missed] = number_at.take(value.view(np.int64), mode="clip")
        coder.narrow(hit, frequencies.starts.take(found, mode="clip"), frequencies.shares.take(found, mode="clip"))
        for some in coder.settled():
            code[some] = code[some] << np.uint64(16) | data.take(place[some], mode="clip")
            place[some] += 1
        column[:] = found
        model.learn(found, hit)
    grid = frequencies.ids.astype("<u4").take(np.ascontiguousarray(columns.T), mode="clip")
    for k, (row, check) in enumerate(zip(grid, checks.tolist())):
        if zlib.crc32(row) != check:
            raise ValueError(f"block {k} is damaged")
    return grid.ravel()[:total].astype(np.int64)


class WordwiseEncoder:
    """The tokenizers library, asked once for each different word.

    Byte-level tokenizers always split before a space that no other white character follows, and
    after a run of letters.  So a text's ids are those of its words, each with the space before it.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        before = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        strips = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer") or strips:
            raise ValueError("only byte-level tokenizers without normalisation or added spaces are supported")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.added = [t["content"].encode() for t in added if t["content"]]
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[number for token, number in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode_joined(self, words: list[bytes]) -> list[bytes] | None:
        """The ids of words that each begin with their only space: one text is faster than many."""
        joined = [b"".join(words[k : k + JOINED_WORDS]).decode() for k in range(0, len(words), JOINED_WORDS)]
        found = [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, "<u4")])
        ends = [*(4 * np.flatnonzero(self.opens_word[ids])).tolist(), ids.nbytes]
        if len(ends) != len(words) + 1 or ends[0]:
            return None
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _encode_new(self, words: list[bytes]) -> None:
        plain = [word for word in words if word.rfind(b" ") == 0]
        found = self._encode_joined(plain)
        if found is not None:
            self.known.update(zip(plain, found))
            words = [word for word in words if word.rfind(b" ") != 0]
        encoded = self.library.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        self.known.update(zip(words, [np.array(e.ids, "<u4").tobytes() for e in encoded]))

    def _word_starts(self, joined: bytes) -> np.ndarray:
        """For each byte whether a word begins there."""
        data = np.frombuffer(joined, np.uint8)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = LETTER[data[:-1]] & OTHER_ASCII[data[1:]]
        starts[:-2] |= (data[:-1] == 32) & ~MAYBE_WHITE[data[1:]]
        for token in self.added:  # they are found before words are, so nothing in or just before them is a border
            at = joined.find(token)
            while at >= 0:
                starts[max(0, at - 1) : at + len(token)] = False
                at = joined.find(token, at + 1)
        return starts

    def encode_all(self, texts: list[bytes | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and how many each text has with it."""
        joined = b"\n".join([*[text or b"" for text in texts], b""])
        edges = np.cumsum([len(text or b"") + 1 for text in texts])
        starts = self._word_starts(joined)
        starts[edges - 1] = starts[edges] = starts[0] = True
        places = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(joined)]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, buffers).dictionary_encode()
        different = words.dictionary.to_pylist()
        new = [word for word in different if word not in self.known]
        self._encode_new(new)
        # The line feed after each text stands for its end.
        number, ends = words.indices.to_numpy().copy(), np.searchsorted(places, edges - 1)
        number[ends] = len(different)
        ids = pa.array([*[self.known[word] for word in different], struct.pack("<I", end)], pa.large_binary()).take(pa.array(number))
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        offsets, data = (np.frombuffer(buffer, kind) for buffer, kind in zip(ids.buffers()[1:], (np.int64, "<u4")))
        return data[: offsets[len(ids)] // 4], np.diff(offsets[ends + 1] // 4, prepend=0)

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text.encode()], 0)[0][:-1]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordwiseEncoder:
    """The encoder of a definition, built once in each worker."""
    return WordwiseEncoder(definition)


def written(documents: DataFrame, definition: str) -> DataFrame:
    """Write the ids of all documents, in ascending order of ``doc_id``, as a table of frames.

    A frame row has its place (``part``, ``frame``), its documents with their numbers of ids,
    and the coded ids.  Each document ends with the id ``END``; null and empty texts have no
    other.  Rows without an id come first; repeated ids stand next to each other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_for(shared.value)
        part, frame = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", FRAME_BYTES):
                ids, sizes = encoder.encode_all(binary(rows, "text"), END)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "frame": pa.array([frame], pa.int32()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes.tolist()], pa.list_(pa.int64())),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "coded": [compress(ids)],
                })
                frame += 1

    order = ["doc_id", F.xxhash64("text")]
    frames = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "part int, frame int, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, coded binary"
    )
    return stored(frames, "token-frames")


def read_back(frames: DataFrame) -> DataFrame:
    """Per document, from the frames: its first place among all ids, their number and CRC-32."""
    # Two small running sums: over the partitions, one row each, then over the frames of each.
    parts = frames.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("frame")) - F.col("n_ids")
    starts = frames.select("part", "frame", "n_ids").withColumn("within", within).join(F.broadcast(before), "part")
    starts = starts.select("part", "frame", (F.col("earlier") + F.col("within")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                sizes = np.array(row["sizes"], np.int64)
                ids = decompress(row["coded"]).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(sizes), pa.int32()),
                    "frame": pa.array([row["frame"]] * len(sizes), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "offset": pa.array(ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)], pa.int64()),
                })

    found = frames.select("part", "frame", "doc_ids", "sizes", "coded").mapInArrow(
        run, "part int, frame int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.join(starts, ["part", "frame"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


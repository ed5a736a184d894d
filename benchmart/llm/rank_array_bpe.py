"""Byte-pair encoding and decoding with a contiguous rank array.

For each word the encoder holds the ids of its parts and, beside them, the merge rank of
every two neighbours.  It scans the ranks for the smallest, joins the two parts there,
deletes the boundary between them and looks up the two ranks that changed.  Words are
short, so the scan over a small list is faster than a queue; a word of more than
``LONG_WORD`` parts goes through a queue instead, with the same result.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from benchmart.llm.batches import map_slices

LONG_WORD = 200
#: Encoded words that a worker remembers; only speed depends on it.
REMEMBERED_WORDS = 250_000
NO_MERGE = 1 << 60
#: The split of byte-level tokenizers that name no pattern of their own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class RankArrayCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the common JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)
        }
        symbols = byte_symbols()
        self.inner = [vocabulary.get(s) for s in symbols]
        self.last = [vocabulary.get(s + suffix) for s in symbols]
        self.token = {i: t for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.token |= {i: t for t, i in self.special.items()}
        self.byte_of = {s: b for b, s in enumerate(symbols)}
        self.joins_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"

        steps = spec.get("normalizer") or {}
        kinds = {n["type"] for n in steps.get("normalizers", [steps] if steps else [])}
        self.composes, self.lowers = "NFC" in kinds, "Lowercase" in kinds
        splits = spec["pre_tokenizer"]
        patterns = [p["pattern"]["Regex"] for p in splits.get("pretokenizers", []) if p["type"] == "Split"]
        self.words = regex.compile(patterns[0] if patterns else BYTE_LEVEL_SPLIT).findall
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.at_special = regex.compile("(" + "|".join(names) + ")").split if names else lambda text: [text]
        self._known: dict[str, tuple[int, str, str]] = {}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the split."""
        data = word.encode("utf-8", "surrogatepass")
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return self.merged([p for p in parts if p is not None])

    def merged(self, parts: list[int]) -> list[int]:
        """The ids left when no two neighbours among ``parts`` can be joined; changes ``parts``."""
        if len(parts) > LONG_WORD:
            return self._encode_long(parts)
        look_up, none = self.merges.get, (NO_MERGE, 0)
        ranks = [look_up(pair, none)[0] for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            at = ranks.index(least)
            parts[at] = look_up((parts[at], parts[at + 1]))[1]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = look_up((parts[at - 1], parts[at]), none)[0]
            if at < len(ranks):
                ranks[at] = look_up((parts[at], parts[at + 1]), none)[0]
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        """The same merges, taken from a queue, for words too long to scan again and again."""
        following, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (found := self.merges.get((parts[left], parts[right]))):
                heapq.heappush(queue, (found[0], left, parts[left], parts[right]))

        for at in range(len(parts) - 1):
            offer(at, at + 1)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = following[left]
            if parts[left] != a or right >= len(parts) or parts[right] != b:
                continue
            parts[left], parts[right] = self.merges[a, b][1], -1
            following[left] = following[right]
            if following[right] < len(parts):
                before[following[right]] = left
            offer(before[left], left)
            offer(left, following[left])
        return [p for p in parts if p >= 0]

    def _normalised(self, text: str) -> str:
        if self.composes and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lowers:  # letter by letter: a capital sigma never becomes the final form
            text = text.replace("Σ", "σ").lower()
        return text

    def _pieces(self, text: str) -> Iterable[tuple[int, str, str]]:
        """For each word: number of ids, the ids in decimal, and their tokens joined by spaces."""
        known = self._known
        for k, part in enumerate(self.at_special(text)):
            if k % 2:
                yield 1, str(self.special[part]), part
                continue
            for word in self.words(self._normalised(part)):
                entry = known.get(word)
                if entry is None:
                    ids = self.encode_word(word)
                    entry = len(ids), " ".join(map(str, ids)), " ".join([self.token[i] for i in ids])
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    if len(word) <= LONG_WORD:
                        known[word] = entry
                yield entry

    def encode(self, text: str) -> list[int]:
        return [int(i) for _, ids, _ in self._pieces(text) for i in ids.split()]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids: their bytes where the vocabulary says so, else tokens with spaces between."""
        return self._joined([self.token[i] for i in ids])

    def _joined(self, tokens: list[str]) -> str:
        if not self.joins_bytes:
            return " ".join(tokens)
        special, byte_of = self.special, self.byte_of
        data = b"".join(t.encode() if t in special else bytes([byte_of[c] for c in t]) for t in tokens)
        return data.decode("utf-8", "replace")

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids in decimal with spaces between, and the decoded text."""
        pieces = list(self._pieces(text))
        tokens = " ".join([p[2] for p in pieces if p[0]])
        return sum([p[0] for p in pieces]), " ".join([p[1] for p in pieces if p[0]]), (
            tokens if not self.joins_bytes else self._joined(tokens.split(" ") if tokens else [])
        )


_codecs: dict[str, RankArrayCodec] = {}


def codec_for(definition: str) -> RankArrayCodec:
    """The codec of a definition, built once in each worker."""
    if definition not in _codecs:
        _codecs.clear()
        _codecs[definition] = RankArrayCodec(definition)
    return _codecs[definition]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(documents: DataFrame, definition: str) -> DataFrame:
    """Every row with its ids (``token_ids``), their number, and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.  Other columns stay as
    they are; earlier columns named like the three new ones are replaced.
    """
    added = {"token_ids": "array<int>", "n_tokens": "bigint", "decoded": "string"}
    kept = documents.select([documents[f"`{c}`"] for c in documents.columns if c not in added])
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(part: pa.RecordBatch) -> dict:
        codec = codec_for(shared.value)
        ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
        return dict(zip(part.schema.names, part.columns)) | {
            "token_ids": pa.array(ids, pa.list_(pa.int32())),
            "n_tokens": pa.array(map(len, ids), pa.int64()),
            "decoded": [codec.decode(i) for i in ids],
        }

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"{k} {v}" for k, v in added.items()])
    return map_slices(kept, run, schema)


def digests(documents: DataFrame, definition: str) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded text.

    Null and empty texts have no ids.  Repeated rows and null ids of documents are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(part: pa.RecordBatch) -> dict:
        codec = codec_for(shared.value)
        found = [codec.round_trip(t or "") for t in part.column("text").to_pylist()]
        return {
            "doc_id": part.column("doc_id"),
            "n_tokens": pa.array([n for n, _, _ in found], pa.int64()),
            "ids_sha256": [sha256(ids.encode()).hexdigest() for _, ids, _ in found],
            "decoded_sha256": [sha256(text.encode()).hexdigest() for _, _, text in found],
        }

    return map_slices(
        documents.select("doc_id", "text"), run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )

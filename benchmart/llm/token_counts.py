"""Token counts from a tokenizer compiled to finite-state transducers.

Two transducers work one after the other.  The first splits texts into words.  It has eight
states, so the effect of a whole chunk of text is a small map from the state in which the
chunk is entered to the one in which it is left.  All chunks are run side by side from every
state, their maps are composed in a parallel prefix scan, and each chunk's true first state
follows.  The second reads a word byte by byte, and its transitions carry the number of
tokens that the byte adds or takes away.  It is compiled as words need it: a state is what
the bytes so far can still contribute to a longer token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from benchmart.llm.batches import map_slices
from benchmart.llm.rank_array_bpe import RankArrayCodec

#: Tokens from which on a text counts as too long.
TOKEN_LIMIT = 1024
CHUNK = 128
#: Words and transitions that a worker remembers; only speed depends on it.
REMEMBERED = 400_000

# Classes of characters.  A contraction is an apostrophe with the letters after it; the last
# white character before a word can belong to the word.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_BEFORE, WHITE_BEFORE, WHITE, BREAK = range(9)
# States: what the current word is made of, or how much of a contraction is left.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, DONE, ONE_LEFT, TWO_LEFT = range(8)


def _split_table() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word begins, for each state and class."""
    step, begins = np.zeros((8, 9), np.int8), np.ones((8, 9), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        step[:, kind] = inside
        begins[[inside, AFTER_SPACE], kind] = False
    for kind, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        step[:, kind] = left
        step[[IN_OTHERS, AFTER_SPACE], kind] = IN_OTHERS
        begins[[IN_OTHERS, AFTER_SPACE], kind] = False
    step[:, SPACE_BEFORE], step[:, WHITE_BEFORE], step[:, WHITE] = AFTER_SPACE, DONE, IN_WHITE
    begins[IN_WHITE, WHITE] = False
    step[TWO_LEFT], step[ONE_LEFT] = ONE_LEFT, DONE
    begins[[ONE_LEFT, TWO_LEFT]] = False
    step[:, BREAK], begins[:, BREAK] = DONE, True
    return step, begins


STEP, BEGINS = _split_table()
_classes: list[np.ndarray] = []


def character_classes() -> np.ndarray:
    """Letter, number, white or other for every code point."""
    if not _classes:
        table = np.full(0x110000, OTHER, np.int8)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
            for found in regex.finditer(pattern, every):
                table[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
        table[0xD800:0xE000] = OTHER
        _classes.append(table)
    return _classes[0]


def word_starts(text: str) -> np.ndarray:
    """Where the words of a text begin.  A zero character separates texts and is a word itself."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = character_classes()[codes]
    white = kinds == WHITE
    before = white & ~np.append(white[1:], True)
    before[:-1] &= codes[1:] != 0
    kinds[before] = np.where(codes[before] == 32, SPACE_BEFORE, WHITE_BEFORE)
    quotes = np.flatnonzero(codes == 39)
    if len(quotes):
        after = np.append(codes, [0, 0])
        one, two = after[quotes + 1], after[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a) << 8) | ord(b) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.isin((one << 8) | two, pairs)]] = LONG
    kinds[codes == 0] = BREAK

    lanes = -(-len(kinds) // CHUNK)
    grid = np.full(lanes * CHUNK, BREAK, np.int8)
    grid[: len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(lanes, CHUNK).T)
    flat = STEP.ravel()
    maps = np.repeat(np.arange(8, dtype=np.int8)[:, None], lanes, 1)
    for row in grid:
        maps = flat[maps * np.int8(9) + row]
    reach = 1
    while reach < lanes:  # after each round a chunk's map covers twice as many chunks up to it
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.int64), 0)
        reach *= 2
    state = np.append(np.int8(DONE), maps[DONE, :-1])
    starts = np.empty(grid.shape, bool)
    marks = BEGINS.ravel()
    for k, row in enumerate(grid):
        at = state * np.int8(9) + row
        starts[k], state = marks[at], flat[at]
    return np.flatnonzero(starts.T.ravel()[: len(kinds)])


class CountingTransducer:
    """Number of tokens of a word, by transitions that say how many tokens a byte adds."""

    def __init__(self, codec: RankArrayCodec):
        self.codec = codec
        self.token = {bytes(codec.byte_of[c] for c in t): i for i, t in codec.token.items() if t not in codec.special}
        self.text = {i: t for t, i in self.token.items()}
        self.beginnings = {t[:k] for t in self.token for k in range(1, len(t))}
        self.fits: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        # A state lists, longest first, the pieces at the end of the word that can begin a longer
        # token: the piece, the token before it, and the tokens up to there less those up to here.
        self.states: list[tuple[tuple[bytes, int, int], ...]] = [((b"", -1, 0),)]
        self.number = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _fit(self, before: int, token: int) -> bool:
        """Whether the tokenizer leaves the two tokens as they are when one follows the other."""
        key = before, token
        if key not in self.fits:
            parts = [self.text[t] for t in key if t >= 0]
            ids = self.codec.merged([self.codec.inner[b] for b in b"".join(parts)])
            self.fits[key] = ids == [t for t in key if t >= 0]
        return self.fits[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        added = last = None
        open_pieces = []
        for piece, before, tokens in self.states[state]:
            longer = piece + bytes([byte])
            if added is None and (token := self.token.get(longer)) is not None and self._fit(before, token):
                added, last = tokens + 1, token
            if longer in self.beginnings:
                open_pieces.append((longer, before, tokens))
        new = (*((p, b, n - added) for p, b, n in open_pieces), (b"", last, 0))
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
        return self.number[new], added

    def count(self, word: bytes) -> int:
        if len(self.moves) > REMEMBERED:
            self.forget()
        moves, state, total = self.moves, 0, 0
        for byte in word:
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


_transducers: dict[str, tuple[CountingTransducer, dict[str, int]]] = {}


def token_counts(texts: list[str | None], definition: str) -> list[int]:
    """Tokens of each text; null and empty texts have none."""
    if definition not in _transducers:
        _transducers.clear()
        _transducers[definition] = CountingTransducer(RankArrayCodec(definition)), {}
    transducer, known = _transducers[definition]
    at_special = transducer.codec.at_special
    totals = []
    parts: list[str] = []
    for text in texts:
        pieces = at_special(text or "")
        totals.append([len(pieces) // 2, len(pieces[::2])])
        parts += pieces[::2]
    # Zero characters separate the parts in the scan, so those inside a part have a stand-in there.
    text = "\0".join(parts) + "\0"
    whole = "\0".join([p.replace("\0", "\1") for p in parts]) + "\0"
    starts = word_starts(whole)
    ends = np.flatnonzero(np.frombuffer(whole.encode("utf-32-le"), np.uint32)[starts] == 0).tolist()
    edges = starts.tolist()
    counts, first = [], 0
    for end in ends:
        words = [text[a:b] for a, b in zip(edges[first:end], edges[first + 1 : end + 1])]
        found = list(map(known.get, words))
        if None in found:
            for k, n in enumerate(found):
                if n is None:
                    word = words[k]
                    found[k] = transducer.count(word.encode("utf-8", "surrogatepass"))
                    if len(known) >= REMEMBERED:
                        known.clear()
                    if len(word) < 200:
                        known[word] = found[k]
        counts.append(sum(found))
        first = end + 1
    place, out = 0, []
    for specials, size in totals:
        out.append(specials + sum(counts[place : place + size]))
        place += size
    return out


def counted(documents: DataFrame, definition: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every row, and whether it has more than ``limit`` tokens.

    Null and empty texts have no tokens; repeated rows and rows without an id are counted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(part: pa.RecordBatch) -> dict:
        texts = part.column("text").to_pylist()
        counts = np.array(token_counts(texts, shared.value), np.int64)
        return {
            "doc_id": part.column("doc_id"),
            "n_bytes": pa.array([len((t or "").encode()) for t in texts], pa.int64()),
            "n_tokens": counts,
            "over_limit": counts > limit,
        }

    return map_slices(documents.select("doc_id", "text"), run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")

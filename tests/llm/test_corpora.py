"""The operators that compare documents with each other, on small made-up corpora."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from benchmart.llm import components, language_model, near_duplicates, quotations


def groups_by_hand(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size", [4, near_duplicates.SHINGLE_WORDS])
def test_shingles_of_all_texts_are_counted(spark, size):
    # Made-up texts: one shingle in all of them, and one of its own in each.
    texts = spark.range(25_000).selectExpr(f"concat('{'same ' * size}', sha1(string(id))) text")
    counts = near_duplicates.shingle_counts(texts, size)
    assert counts.max() >= 25_000 and counts.sum() == 50_000


def test_near_duplicate_groups_equal_all_comparisons(spark):
    generator = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "Two words", 3: "two WORDS"}
    base = generator.choices(words, k=90)
    for k in range(4, 200):
        if k % 3:  # copies of one text with up to four words changed, and exact copies
            own = list(base)
            for _ in range(k % 5):
                own[generator.randrange(90)] = generator.choice(words)
        else:
            own = generator.choices(words, k=generator.randrange(1, 200))
        texts[k] = " ".join(own)
    documents = spark.createDataFrame([*texts.items(), (None, "no id"), (2, "Two words")], "doc_id bigint, text string")
    rows = near_duplicates.groups(documents).collect()
    assert len(rows) == len(texts) + 2
    expected = groups_by_hand(texts, near_duplicates.SHINGLE_WORDS)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in rows)
    left = near_duplicates.without_copies(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {None, *expected.values()}


def test_near_copies_within_a_family_of_similar_pages(spark):
    # Made-up pages: one template with an own ending each, which makes most of them a little too different.
    generator = random.Random(6)
    template, number = [f"t{k}" for k in range(150)], 2000
    endings = [[f"e{k}x{j}" for j in range(22)] for k in range(number)]
    for k in range(1, number, 9):
        shared = generator.randrange(2, 7)
        endings[k][:shared] = endings[generator.randrange(k)][:shared]
    holders = defaultdict(list)
    for k, ending in enumerate(endings):
        words = template + ending
        for shingle in {tuple(words[j : j + 5]) for j in range(len(words) - 4)}:
            holders[shingle].append(k)
    everywhere = sum(len(own) == number for own in holders.values())
    common = np.full((number, number), everywhere)
    for own in holders.values():
        if 1 < len(own) < number:
            common[np.ix_(own, own)] += 1
    total = len(template) + 22 - 4
    expected = list(range(number))
    for a, b in zip(*np.nonzero(np.triu(100 * common >= 80 * (2 * total - common), 1))):
        low, high = sorted((expected[a], expected[b]))
        expected = [low if g == high else g for g in expected]
    assert 100 < number - len(set(expected)) < 300
    documents = spark.createDataFrame([(k, " ".join(template + e)) for k, e in enumerate(endings)], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.groups(documents).collect()} == dict(enumerate(expected))


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.groups(documents).count() == 0
    assert language_model.scored(documents).count() == 0


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (103, 101), (7, 7)]
    found = components.smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**{k: 1 for k in range(2, 61)}, 101: 100, 103: 100}


def test_language_model_counts_and_beats_word_frequencies(spark):
    generator = random.Random(4)
    kinds = {"en": [f"a{k}" for k in range(60)], "de": [f"b{k}" for k in range(60)]}
    texts = [(k, " ".join(generator.choices(kinds[lang], k=40)), lang) for k in range(150) for lang in ["en" if k % 2 else "de"]]
    texts += [(None, "A1 unknown", "en"), (900, None, None), (901, "", "xx")]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    tokens = [(i, [*re.findall(r"\S+", (t or "").lower()), None]) for i, t, _ in texts]
    out = {i: i is None or zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in tokens}
    counts = Counter(w for i, own in tokens if not out[i] for w in own)
    total, distinct = sum(counts.values()), len(counts)
    # Few frequent words, so that most words are looked up in the join.
    rows = {r.doc_id: r for r in language_model.scored(documents, most_frequent=20).collect()}
    for i, own in tokens:
        row = rows[i]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(row.base_score - base) < 1e-6
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_prefers_texts_to_their_shuffled_words(spark):
    # Made-up texts: each word has few successors, and all words are about equally frequent.
    generator = random.Random(9)
    follows = {k: generator.sample(range(200), 3) for k in range(200)}
    out = lambda k: zlib.crc32(str(k).encode()) % 7 == 2
    texts, shuffled = [], {}
    for k in range(700):
        own = [generator.randrange(200)]
        while len(own) < 50:
            own.append(generator.choice(follows[own[-1]]))
        texts.append((k, " ".join(f"w{x}" for x in own)))
        if out(k):
            generator.shuffle(own)
            shuffled[k] = next(i for i in range(1000 * (k + 1), 1000 * (k + 2)) if out(i))
            texts.append((shuffled[k], " ".join(f"w{x}" for x in own)))
    # With a small table most words take the join, with a large one none does.
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    joined, looked_up = ({r.doc_id: r.score for r in language_model.scored(documents, most_frequent=most).collect()} for most in (2000, 1 << 20))
    assert len(shuffled) > 50 and all(joined[k] > joined[other] + 5 for k, other in shuffled.items())
    assert all(abs(joined[k] - looked_up[k]) < 0.001 for k, _ in texts)


def test_language_model_keeps_every_preceding_word_apart(spark):
    # Made-up texts of two words: each first word has one follower, and all are equally frequent.
    pairs, copies = 1500, 20
    documents = spark.range(pairs * copies).selectExpr("id doc_id", f"concat('a', id % {pairs}, ' b', id % {pairs}) text")
    # Small and large tables of frequent words give the same scores.
    by_size = [{r.doc_id: r.score for r in language_model.scored(documents, most_frequent=most).where("held_out").collect()} for most in (50, 1 << 20)]
    assert len(by_size[0]) > 3000 and all(abs(score - by_size[1][k]) < 0.001 for k, score in by_size[0].items())
    # The first word costs about log10(1500); its follower and the end are likely.
    assert np.mean(list(by_size[0].values())) > -np.log10(pairs) - 0.8


def test_pairs_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 1000, raising=False)
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(500)), False) for i in range(40)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, held_out boolean")
    none = spark.sparkContext.broadcast(np.zeros(0, np.uint64))
    pairs = language_model.pair_counts(rows, none, 40 * 501)
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40 * 501 and max(sizes) < 2000


def test_replies_follow_quotes(spark):
    # Made-up messages.
    messages = [
        (1, 0, "user", "First line\nsecond  LINE"), (1, 1, "other", "> first line\nAgreed"), (1, 2, "user", "> > First line\n> agreed\n\nGood"),
        (1, 3, "user", "> Second line\nno"), (1, 4, "user", "> never written\nhm"), (2, 0, "user", None), (None, None, None, "> x"),
        # A line that was written twice belongs to the later message, a wrapped sentence to its writer.
        (3, 1, "user", "Thanks."), (3, 2, "user", "One sentence that is rather long. Another one."), (3, 4, "user", "Thanks."),
        (3, 5, "user", "> Thanks.\nWelcome"), (3, 6, "user", "> One sentence that\n> is rather long.\nYes"), (3, 7, "user", "> Thanks.\n> One sentence that is\n> rather long.\nBoth"),
    ]
    rows = quotations.linked(spark.createDataFrame(messages, "conv_id bigint, turn int, role string, text string")).collect()
    assert len(rows) == len(messages)
    assert {(r.conv_id, r.turn): (r.text, r.reply_to, r.root, r.depth, r.n_quoted, r.n_linked) for r in rows} == {
        (1, 0): ("First line\nsecond  LINE", None, 0, 0, 0, 0), (1, 1): ("Agreed", 0, 0, 1, 1, 1), (1, 2): ("Good", 1, 0, 2, 2, 2),
        (1, 3): ("no", 0, 0, 1, 1, 1), (1, 4): ("hm", None, 4, 0, 1, 0), (2, 0): ("", None, 0, 0, 0, 0), (None, None): ("", None, None, 0, 1, 0),
        (3, 1): ("Thanks.", None, 1, 0, 0, 0), (3, 2): ("One sentence that is rather long. Another one.", None, 2, 0, 0, 0), (3, 4): ("Thanks.", None, 4, 0, 0, 0),
        (3, 5): ("Welcome", 4, 4, 1, 1, 1), (3, 6): ("Yes", 2, 2, 1, 1, 1), (3, 7): ("Both", 2, 2, 1, 1, 1),
    }


def sources_by_hand(texts: list[str]) -> list[tuple[int | None, int]]:
    """For each message of a conversation the turn that it answers and the number of passages with a source."""

    def plain(text: str) -> str:
        return " ".join(text.lower().split())

    written: list[set[str]] = []
    found = []
    for text in texts:
        runs: list[tuple[int, list[str]]] = []
        open_level = None
        for line in text.split("\n"):
            content = line.lstrip("> ")
            level = line[: len(line) - len(content)].count(">")
            if level != open_level:
                runs.append((level, []))
            runs[-1][1].append(content)
            open_level = level if content else None
        runs = [(level, [x for x in lines if x]) for level, lines in runs]

        def pieces(lines: list[str]) -> set[str]:
            whole = plain(" ".join(lines))
            return {whole, *map(plain, lines), *re.split(r"(?<=[.!?]) ", whole)} - {""}

        own = set().union(*[pieces(lines) for level, lines in runs if level == 0])
        sources = {}
        for level, lines in runs:
            matches = [(len(piece), turn) for turn, wrote in enumerate(written) for piece in pieces(lines) if piece in wrote]
            if level and matches:
                sources[level, plain(" ".join(lines))] = max(matches)[1]
        found.append((max((turn for (level, _), turn in sources.items() if level == 1), default=None), len(sources)))
        written.append(own)
    return found


def test_sources_of_quotes_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(quotations, "SLICE", 3)
    draw = random.Random(12)
    lines = ["Yes.", "No", "Thanks. Bye.", "A longer remark on it.", "b c", ""]
    conversations = [["\n".join("> " * draw.choice([0, 0, 1, 1, 2]) + draw.choice(lines) for _ in range(draw.randrange(1, 6))) for _ in range(9)] for _ in range(60)]
    messages = [(k, turn, "user", text) for k, texts in enumerate(conversations) for turn, text in enumerate(texts)]
    rows = quotations.linked(spark.createDataFrame(messages, "conv_id bigint, turn int, role string, text string")).collect()
    found = {(r.conv_id, r.turn): (r.reply_to, r.n_linked) for r in rows}
    for k, texts in enumerate(conversations):
        assert [found[k, turn] for turn in range(9)] == sources_by_hand(texts), texts


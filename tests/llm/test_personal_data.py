"""Personal data: fixed forms against plain expressions, and forms learnt from their context.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from benchmart.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for place, d in enumerate(reversed(digits)):
        value = int(d) * (2 if place % 2 else 1)
        total += value // 10 + value % 10
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def number_with_check_digit(draw: random.Random) -> str:
    digits = "".join(draw.choices("0123456789", k=15))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def test_fixed_forms_equal_plain_expressions():
    draw = random.Random(8)
    pieces = ["a", "b.", "@", "@", ".", "-", " ", "+", "(", ")", "é", "\n", "x@y.z", "1.2.3.4", "0300.1.1.255", "+1 (017) 555-7713", "007"]
    for _ in range(20000):
        parts = draw.choices([*pieces, *"0123456789", number_with_check_digit(draw)], k=draw.randrange(30))
        text = "".join(parts)
        found = [(personal_data.KINDS[k], s, e) for k, s, e in personal_data.fixed_forms(text)]
        assert found == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "1 " * 10**6, "a@" * 10**6, "1." * 10**6, "+1" * 10**6, "a.b" * 10**5 + "@", "(1" * 10**6):
        assert all(kind in range(4) for kind, _, _ in [*personal_data.fixed_forms(text), *personal_data.rough_forms(text, [])])


def test_contexts_reveal_identifiers_in_other_forms(spark):
    draw = random.Random(9)

    def digits(n: int) -> str:
        return "".join(draw.choices("123456789", k=n))

    texts: dict[int | None, str | None] = {k: f"Pump {k} is broken, call me at +49 {digits(9)} please" for k in range(12)}
    texts |= {k: f"Pump {k} runs. Ring us on +49 {digits(9)} today" for k in range(12, 17)}
    hidden = f"030 {digits(7)}"
    # Known only through the first pattern, this number teaches the second one its last missing case.
    texts |= {20: f"Do call me at {hidden} soon", 21: f"You may ring us on {hidden} instead", 22: f"ring us on 0170 {digits(7)} now"}
    texts |= {k: f"Part number {digits(8)} is in stock" for k in range(30, 45)}
    texts |= {50: None, 51: "", 52: "no data here", None: "mail x@example.com or call me at (030) 5557713"}
    rows = [(i, text, "made up") for i, text in texts.items()] + [(20, texts[20], "repeated")]
    found = personal_data.report(spark.createDataFrame(rows, "doc_id int, text string, spans string").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        base = plain_spans(text)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in base) for kind in PLAIN]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in base).encode()).hexdigest()
        expected = list(base)
        for written in (hidden, "(030) 5557713", *re.findall(r"0170 \d+", text)):
            if written in text:
                expected.append(("phone", text.index(written), text.index(written) + len(written)))
        assert row.spans == ",".join(f"{k}:{s}:{e}" for k, s, e in expected), text


def test_a_table_without_rows(spark):
    assert personal_data.report(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

"""Pattern matches against the plain patterns, and words that reveal an address. All data is invented for the test."""

import random
import re

from bibliotheca.llm.personal_data import find_entities, personal_data, sanitised


def plain(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m[0]))


def test_matches_the_plain_patterns():
    draw = random.Random(2)
    parts = ["a@b.c", "@", ".", "-", " ", "x", "é", "+", "(", ")", "1", "4", "00", "255", "256", "10.0.0.1", "4111111111111111",
             "4111 1111 1111 1111", "+57 300 123 4567", "a.b%c@d-e.f.g", "@@", "a@b", "3782-822463-10005"]
    for _ in range(20000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        assert find_entities(text) == plain(text), text


def test_long_runs_are_quick():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1 " * 100_000, "a@" * 100_000):
        find_entities(text)


def test_words_beside_an_address_are_sanitised(make_docs):
    draw = random.Random(3)
    filler = lambda: " ".join(draw.choice("the of and to in for on with at by".split()) + str(draw.randrange(3)) for _ in range(30))
    rows = [(i, f"{filler()} Zoltan {filler()[:20]} zoltan@example.org {filler()}") for i in range(6)]
    rows += [(i, filler()) for i in range(10, 200)] + [(900, None), (901, ""), (902, "x@y.example"), (902, "x@y.example")]
    out = {r.doc_id: r for r in sanitised(make_docs(rows)).collect()}
    assert all("Zoltan" not in out[i].text and "<email>" in out[i].text for i in range(6))
    assert all(out[i].text == text for i, text in rows if 10 <= i < 902)
    assert out[902].text == "<email>"
    assert len(personal_data(make_docs(rows)).collect()) == len(rows)
    assert personal_data(make_docs([])).count() == 0


def test_a_rare_name_beside_an_address_that_occurs_once(make_docs):
    rows = [(i, "please write to the office about it") for i in range(300)]
    rows += [(400, "please write to Zoltan zoltan@example.org about it")]
    out = {r.doc_id: r.text for r in sanitised(make_docs(rows)).collect()}
    assert "Zoltan" not in out[400] and out[400].startswith("please write to ") and out[400].endswith("<email> about it")
    assert all(out[i] == text for i, text in rows[:300])


def test_a_telling_name_is_marked_wherever_it_stands(make_docs):
    draw = random.Random(5)
    filler = lambda: " ".join(draw.choice("the of and to in for on with at by".split()) for _ in range(60))
    rows = [(i, filler()) for i in range(300)]
    rows += [(i, f"Zoltan {filler()}\n\n{filler()} zoltan@example.org {filler()}") for i in range(400, 404)]
    rows += [(500, f"{filler()} Zoltan"), (501, f"Ilka ilka@example.org {filler()} Ilka"), (502, f"{filler()} Ilka {filler()}")]
    out = {r.doc_id: r.text for r in sanitised(make_docs(rows)).collect()}
    assert not [i for i, text in out.items() if "Zoltan" in text or "Ilka" in text]
    assert all(out[i] == text for i, text in rows[:300])


def test_an_address_part_of_many_zeros():
    # made up for the test
    assert find_entities("at " + "0" * 5000 + "9.1.2.3 and 0256.1.2.3") == [(3, 1, 5010)]

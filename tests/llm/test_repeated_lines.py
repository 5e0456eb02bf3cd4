"""Repeated windows of lines against a search in plain Python, on small invented texts."""

import random

from bibliotheca.llm.repeated_lines import LONG_LINE, without_repeated_lines


def expected(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = (text or "").split("\n")
        full = [(i, line.strip(" \t\r\f")) for i, line in enumerate(lines) if line.strip(" \t\r\f")]
        windows = [full[i:i + 3] for i in range(len(full) - 2)]
        windows += [full[i:i + n] for n in (1, 2) for i in range(len(full) - n + 1)
                    if sum(len(line.split()) for _, line in full[i:i + n]) >= LONG_LINE]
        gone = set()
        for window in sorted(windows, key=lambda w: w[0][0]):
            key = tuple(line for _, line in window)
            if key in seen:
                gone |= set(range(window[0][0], window[-1][0] + 1))
            seen.add(key)
        out[doc] = ("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text, len(gone))
    return out


def test_matches_search_in_order(make_docs):
    draw = random.Random(4)
    long_line = " ".join(f"w{i}" for i in range(LONG_LINE))
    half_line = " ".join(f"h{i}" for i in range(LONG_LINE // 2))
    line = lambda: draw.choice(["", " ", "a", "b ", "c", "d", "e", "f", long_line, half_line, half_line.upper(), f"own {draw.random()}"])
    rows = [(i, "\n".join(line() for _ in range(draw.randrange(14)))) for i in range(80)] + [(90, None), (91, ""), (92, "a\n" * 9)]
    out = without_repeated_lines(make_docs(rows)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in out} == expected(rows)


def test_two_lines_that_are_long_together(make_docs):
    first, second = (" ".join(f"{c}{i}" for i in range(LONG_LINE // 2)) for c in "ab")
    short = second.rsplit(" ", 1)[0]
    rows = [(1, f"one\n{first}\n\n{second}\ntwo"), (2, f"three\n{first}\n{second}\nfour"),
            (3, f"five\n{first}\n{short}\nsix"), (4, f"seven\n{first}\n{short}\neight")]
    out = {r.doc_id: r.text for r in without_repeated_lines(make_docs(rows)).collect()}
    assert out == {**dict(rows), 2: "three\nfour"}


def test_repeated_rows_null_ids_and_no_rows(make_docs):
    text = "one\ntwo\nthree"
    rows = [(5, text), (5, text), (None, text + "\nfour"), (7, "zero\n" + text)]
    got = sorted(((r.doc_id, r.text) for r in without_repeated_lines(make_docs(rows)).collect()), key=str)
    assert got == sorted([(5, ""), (5, ""), (None, text + "\nfour"), (7, "zero")], key=str)
    assert without_repeated_lines(make_docs([])).count() == 0


def test_columns_of_any_name_stay(make_docs):
    docs = make_docs([(1, "a\nb\nc"), (2, "a\nb\nc\nd")]).selectExpr("*", "doc_id as _id", "'x' as _text", "'y' as _row", "3 as _covered", "'z' as a")
    out = sorted(without_repeated_lines(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.text, r._id, r._text, r._row, r._covered, r.a, r.n_removed) for r in out] == [("a\nb\nc", 1, "x", "y", 3, "z", 0), ("d", 2, "x", "y", 3, "z", 3)]

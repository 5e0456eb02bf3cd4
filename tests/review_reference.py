"""A brute-force, driver-side reading of review deliveries with Python's json.

Used only by the tests, as an independent statement of what the Spark review
jobs must return on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

WS = " \t\n\r"


def split_values(text):
    dec, pos, out = json.JSONDecoder(), 0, []
    while True:
        while pos < len(text) and text[pos] in WS:
            pos += 1
        if pos >= len(text):
            break
        try:
            v, pos = dec.raw_decode(text, pos)
        except json.JSONDecodeError:
            return None
        out.append(v)
    return out or None


def documents(body):
    vals = split_values(body)
    if vals is None:
        return None
    docs = []
    for v in vals:
        docs.extend(v if isinstance(v, list) else [v])
    return docs


def whole(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    d = Decimal(str(v)) if not isinstance(v, int) else Decimal(v)
    return int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def get(o, k):
    return o.get(k) if isinstance(o, dict) else None


def staged(deliveries):
    latest = {}
    for d in deliveries:
        if d["file_name"] not in latest or d["landed_at"] > latest[d["file_name"]]["landed_at"]:
            latest[d["file_name"]] = d
    return list(latest.values())


def doc_rows(deliveries):
    """(file_name, landed_at, document) for each document of each well-formed delivery."""
    out = []
    for d in deliveries:
        docs = documents(d["body"])
        if docs is None:
            continue
        out.extend((d["file_name"], d["landed_at"], doc) for doc in docs)
    return out


def reviews_of(doc):
    r = get(doc, "reviews")
    return r if isinstance(r, list) else []


def flatten_review_tags(docs):
    rows = []
    for doc in docs:
        ga = get(doc, "generated_at")
        head = (whole(get(doc, "book_id")), text(get(doc, "isbn")), text(get(doc, "title")),
                text(get(doc, "export_batch_id")), dt.datetime.fromisoformat(ga) if ga else None)
        for r in reviews_of(doc):
            sa = get(r, "submitted_at")
            body = (text(get(r, "review_id")), text(get(r, "reviewer_name")), whole(get(r, "rating")),
                    text(get(r, "comment")), dt.date.fromisoformat(sa) if sa else None, get(r, "verified_loan"))
            tags = get(r, "tags")
            tags = tags if isinstance(tags, list) and tags else [None]
            for t in tags:
                rows.append(head + body + (text(t),))
    return rows


def flatten_reviews(docs):
    return [(whole(get(doc, "book_id")), text(get(r, "review_id")), text(get(r, "reviewer_name")),
             whole(get(r, "rating"))) for doc in docs for r in reviews_of(doc)]

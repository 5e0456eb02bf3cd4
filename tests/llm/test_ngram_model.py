"""The bigram model against plain counting, on small invented texts, and held out on the corpus."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bibliotheca.llm import jobs, ngram_model
from bibliotheca.llm.ngram_model import fit_bigrams, score_texts
from tests.helpers import data_dir


def sentence(text):
    return [*(text or "").lower().split(), None]


def discounts(values):
    n = Counter(values)
    if not (n[1] and n[2]):
        return [0, .5, .5, .5]
    y = n[1] / (n[1] + 2 * n[2])
    raw = [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3] if n[3] else .5]
    return [0, *(min(max(d, .05), k - .05) for k, d in enumerate(raw, 1))]


def reference(texts):
    pairs = Counter(p for t in texts for p in zip(["<s>", *sentence(t)], sentence(t)))
    single = Counter(w for t in texts for w in sentence(t))
    befores = Counter(w for _, w in pairs)
    d1, d2 = discounts(befores.values()), discounts(pairs.values())
    lowest = sum(d1[min(n, 3)] for n in befores.values()) / len(pairs) / (len(single) + 1)

    def p(before, word):
        low = (befores[word] - d1[min(befores[word], 3)]) / len(pairs) + lowest
        own = [n for (b, _), n in pairs.items() if b == before]
        if not own:
            return low
        n = pairs[before, word]
        return (n - d2[min(n, 3)] + sum(d2[min(k, 3)] for k in own) * low) / sum(own)

    total = sum(single.values())
    return (lambda t: sum(math.log10(p(b, w)) for b, w in zip(["<s>", *sentence(t)], sentence(t))),
            lambda t: sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in sentence(t)),
            lambda t: sum(single[w] > 0 for w in sentence(t)), p, single)


@pytest.mark.parametrize("shard_bytes", [ngram_model.SHARD_BYTES, 16])
def test_matches_plain_counting(make_docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", shard_bytes)
    draw = random.Random(1)
    text = lambda: " ".join(draw.choice("a A b c d e f g hh ii jj".split()) for _ in range(draw.randrange(12)))
    texts = [text() for _ in range(60)] + [None, ""]
    score, base, known, p, single = reference(texts)
    assert sum(p("a", w) for w in single) + p("a", "new") == pytest.approx(1)
    asked = [*texts, "never seen words", "a never b"]
    docs = make_docs(list(enumerate(asked))).withColumn("score", F.lit("clashes"))
    model = fit_bigrams(make_docs(list(enumerate(texts))))
    assert model.bits == (4 if shard_bytes > 16 else (sum(len(t or "") for t in texts) // 16).bit_length())
    for r in score_texts(docs, model).collect():
        t = asked[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(sentence(t)), known(t))
        assert r.score == pytest.approx(score(t), rel=1e-5) and r.base_score == pytest.approx(base(t), rel=1e-9)


def test_better_than_single_words_on_held_out_texts(spark):
    out = jobs.language_model_report(spark, data_dir("sf0.01")).where("held_out")
    assert out.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_nothing_to_learn_from(make_docs):
    got = score_texts(make_docs([(1, "a b"), (1, "a b"), (2, None)]), fit_bigrams(make_docs([]))).collect()
    assert [(r.n_tokens, r.n_known, r.score) for r in got] == [(3, 0, 0.0), (3, 0, 0.0), (1, 0, 0.0)]

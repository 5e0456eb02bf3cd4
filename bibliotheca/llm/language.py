"""Language identification: known words first, shorter and shorter character runs for the rest.

A word that the labelled texts know scores by its relative frequency in each
language. An unseen word scores by its longest character runs that any
language knows (``MOST_CHARS`` characters down to one, a blank marking either
end of the word), averaged over those runs. A text goes to the language with
the best mean over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

MOST_CHARS = 5
UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
#: Texts that are scored together.
_TEXTS = 500


def _features(word: str) -> Iterator[str]:
    """The word itself, then its character runs, longest first, each marked with its length."""
    padded = f" {word} "
    for size in range(MOST_CHARS, 0, -1):
        yield from (f"{size}{padded[i:i + size]}" for i in range(len(padded) - size + 1))


def _has_letter(word: str) -> bool:
    """False for signs like one half, which are no digits either."""
    return word.isalpha() or any(map(str.isalpha, word))


class LanguageModel:
    """Log frequencies per language of words and character runs."""

    def __init__(self, counts: list[tuple[str, str, int]], totals: dict[tuple[str, str], int], least_share: float):
        """``counts``: (language, feature, count); ``totals``: by language and kind of feature."""
        self.languages = sorted({language for language, _ in totals})
        place = {language: i for i, language in enumerate(self.languages)}
        index = {feature: i for i, feature in enumerate(dict.fromkeys(f for _, f, _ in counts))}
        # a feature that a language lacks counts as half the least share that is kept
        self.scores = np.full((len(index), len(place)), np.log10(least_share / 2), np.float32)
        for language, feature, count in counts:
            self.scores[index[feature], place[language]] = np.log10(count / totals[language, feature[0]])
        self.words = {f[1:]: i for f, i in index.items() if f[0] == "w" and _has_letter(f[1:])}
        self.runs = {f[1:]: i for f, i in index.items() if f[0] != "w"}

    def _known_runs(self, word: str) -> list[int]:
        """The places of the word's longest known character runs."""
        padded = f" {word} "
        for size in range(MOST_CHARS, 0, -1):
            found = [self.runs[run] for i in range(len(padded) - size + 1) if (run := padded[i:i + size]) in self.runs and run != " "]
            if found:
                return found
        return []

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text, and the share of its words that it knows and no other language fits better."""
        counts = [Counter(_LETTERS.findall((text or "").lower())) for text in texts]
        unseen = [w for w in set().union(*counts) - self.words.keys() if _has_letter(w)]
        runs = [self._known_runs(w) for w in unseen]
        sizes = np.array([len(r) for r in runs], int)
        scores = np.zeros((len(unseen), len(self.languages)), np.float32)
        if sizes.any():
            starts = np.append(0, np.cumsum(sizes[sizes > 0])[:-1])
            sums = np.add.reduceat(self.scores[[i for r in runs for i in r]], starts, axis=0)
            scores[sizes > 0] = sums / sizes[sizes > 0][:, None]
        scores = np.concatenate([self.scores, scores])
        known = np.append(np.ones(len(self.scores), bool), sizes > 0)
        place = dict(zip(unseen, range(len(self.scores), len(scores))))
        return [self._best(count, place, scores, known) for count in counts]

    def _best(self, count: Counter, unseen: dict[str, int], scores: np.ndarray, known: np.ndarray) -> tuple[str, float]:
        places = np.array([self.words[w] if w in self.words else unseen.get(w, -1) for w in count], int)
        weights = np.fromiter(count.values(), float, len(count))[places >= 0]
        if not len(weights) or not self.languages:
            return UNDETERMINED, 0.0
        rows, known = scores[places[places >= 0]], known[places[places >= 0]]
        best = int(np.argmax(weights @ rows))
        agree = weights[known & (rows[:, best] >= rows.max(axis=1))].sum()
        return self.languages[best], float(agree / weights.sum())


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 1500, least_share: float = 1e-5) -> LanguageModel:
    """Learn from about ``per_language`` whole labelled texts of each language, drawn by a hash of the text.

    Words and character runs below ``least_share`` of their kind in a language
    are left to shorter runs, which also bounds the model: ``1 / least_share``
    entries for each language and kind at most. Copies of a text count once. Rows
    without text or label are ignored. Without labelled rows, every text is undetermined.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    key = F.xxhash64("text")
    sizes = rows.select("lang", key.alias("key")).distinct().groupBy("lang").count().collect()  # a row for each language, as the model has a column for each
    if not sizes:
        return LanguageModel([], {}, least_share)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], per_language / r["count"])])[F.col("lang")]
    drawn = rows.where(F.pmod(key, F.lit(1 << 30)) < share * (1 << 30)).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for text in texts for w in _LETTERS.findall(text.lower()))
                found = Counter({f"w{word}": n for word, n in words.items()})
                for word, n in words.items():
                    for feature in _features(word):
                        found[feature] += n
                yield pd.DataFrame({"lang": lang, "feature": found.keys(), "n": found.values()})

    counts = (drawn.mapInPandas(count, "lang string, feature string, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).checkpoint())
    kind = F.substring("feature", 1, 1).alias("kind")
    totals = counts.groupBy("lang", kind).agg(F.sum("n").alias("total")).checkpoint()
    kept = (counts.withColumn("kind", kind).join(F.broadcast(totals), ["lang", "kind"])  # six rows a language
            .where(F.col("n") >= least_share * F.col("total")).select("lang", "feature", "n").orderBy("feature", "lang"))
    return LanguageModel([tuple(r) for r in kept.collect()],
                         {(r.lang, r.kind): r.total for r in totals.collect()}, least_share)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0. One in a
    script that the model has never seen gets some language, with score 0.
    """
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # only the texts that are scored together become Python strings at a time
        for batch in batches:
            for start in range(0, len(batch), _TEXTS):
                part = batch.slice(start, _TEXTS)
                found = model.predict(part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    [*part.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return kept.mapInArrow(predict, schema)

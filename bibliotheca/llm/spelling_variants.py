"""Groups of spelling variants: rare words one letter away from a far more frequent one.

Two words that differ by one letter share the first or the second half of the
word that is asked about. So each word is looked up twice: its first half is
matched exactly and the error is searched behind it, then the same from the
other end. Both searches run on suffix ranks (:mod:`suffix_ranks`).

Halves have ``LETTERS`` letters at least. Words that begin (or end) with the same ones
go to the same index, and an index too large for a task is cut into blocks
that are asked one by one. Tasks return one row per asked word with a count
and its best match, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from bibliotheca.llm.suffix_ranks import SuffixRanks
from bibliotheca.session import stored

LETTERS = 3
#: Words that are asked at once.
_TURN = 20_000


def vocabulary(words: DataFrame, letters: int = 2 * LETTERS, occurrences: int = 5) -> DataFrame:
    """Count the words of a column ``word``: those of enough letters that occur often enough, with their count ``n``."""
    return (words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= occurrences))


def spelling_variants(words: DataFrame, times: int = 5, block: int = 100_000) -> DataFrame:
    """Find the form that each word is a variant of.

    ``words`` has distinct ``word``, of ``2 * LETTERS`` letters at least, and
    their count ``n``. Two words are near if they differ by one inserted,
    deleted or replaced letter. A word's ``form`` is its most frequent near
    word (of equally frequent ones the first by code point), if that is at
    least ``times`` as frequent; ``root`` is where forms lead to in the end.
    Returns ``word, n, n_near, form, form_n, root``.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = _near(words, block).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("best_n", "best_word")).alias("best"))
    form = F.when(-F.col("best.best_n") >= times * F.col("n"), F.col("best"))
    found = stored(words.join(best, "word", "left").withColumn("form", form).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("form.best_word").alias("form"), (-F.col("form.best_n")).alias("form_n")), "forms")
    most, least = found.agg(F.max("n"), F.min("n")).first()
    steps, reach = 0, least or 1
    while times > 1 and reach * times <= (most or 0):  # counts grow at each step, which bounds the way to the root
        steps, reach = steps + 1, reach * times
    up = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        up = stored(up.join(up.select(F.col("word").alias("root"), F.col("root").alias("top")), "root", "left")
                    .select("word", F.coalesce("top", "root").alias("root")), "roots")
    return found.join(up, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _near(words: DataFrame, block: int) -> DataFrame:
    """For every word, side and block with words near it: how many, and the first of the most frequent, whose count is negative."""
    buckets = 1 + 2 * words.count() // block
    sides = F.array(*[F.struct(F.lit(back).alias("back"), F.pmod(F.xxhash64(end, F.lit(back)), F.lit(buckets)).alias("bucket"))
                      for back, end in ((False, F.substring("word", 1, LETTERS)), (True, F.substring("word", -LETTERS, LETTERS)))])
    placed = words.select("word", "n", F.inline(sides))
    blocks = placed.groupBy("back", "bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    cell = lambda index, ask, held, asks: F.struct(index.alias("index"), ask.alias("ask"), held.alias("held"), asks.alias("asks"))
    cells = F.concat(F.transform(other, lambda i: cell(own, i, F.lit(True), i == own)),
                     F.transform(F.filter(other, lambda i: i != own), lambda i: cell(i, own, F.lit(False), F.lit(True))))
    return (placed.join(blocks, ["back", "bucket"]).select("back", "bucket", "word", "n", F.inline(cells))
            .groupBy("back", "bucket", "index", "ask").applyInPandas(_matches, "word string, n_near long, best_n long, best_word string"))


def _letters(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), words.str.len().to_numpy(np.int64)


def _matches(group: pd.DataFrame) -> pd.DataFrame:
    back = bool(group["back"].iloc[0])
    held, asks = (group[group[c]].reset_index(drop=True) for c in ("held", "asks"))
    out = []
    if len(held):
        turned = (lambda words: words.str[::-1]) if back else (lambda words: words)
        index = SuffixRanks(*_letters(turned(held["word"])))
        for lo in range(0, len(asks), _TURN):
            asked = asks["word"].iloc[lo:lo + _TURN].reset_index(drop=True)
            letters, lengths = _letters(turned(asked))
            half = lengths // 2
            a, b = index.one_error(letters, lengths, lengths - half if back else half)
            pairs = pd.DataFrame({"asked": asked.to_numpy()[a], "n": -held["n"].to_numpy()[b], "word": held["word"].to_numpy()[b]})
            if back:  # words that share the first half too are found from there
                apart = [x[:len(x) // 2] != y[:len(x) // 2] for x, y in zip(pairs["asked"], pairs["word"])]
                pairs = pairs[np.array(apart, bool)]
            out.append(pairs)
    if not out:
        return pd.DataFrame({"word": [], "n_near": [], "best_n": [], "best_word": []}, object)
    return (pd.concat(out).sort_values(["asked", "n", "word"]).groupby("asked", sort=False)
            .agg(n_near=("n", "size"), best_n=("n", "first"), best_word=("word", "first")).reset_index(names="word"))

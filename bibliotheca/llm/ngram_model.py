"""Interpolated modified Kneser-Ney bigram model, counted in Spark and read through memory maps.

Words are 64-bit hashes throughout. Tasks count the word pairs of their texts
and send them, packed, to the task that owns their range of first and second
words; it adds them up, stores them, and passes on what each word adds to the
statistics of its contexts and continuations, which Spark sums.

The model is a folder of sorted hash arrays, a set for each range. Workers map
the files into memory, so that a lookup reads only the pages it needs and all
workers of a machine share them. The folder must be one that all executors
mount. Nothing is pruned: the model grows with the corpus.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from bibliotheca.llm.words import BASE, mix, pieces, word_hashes
from bibliotheca.session import ensure_checkpoint_dir, work_dir

END, START = np.uint64(1), np.uint64(2)
#: Text for which a model has one shard or more, so that what one task adds up stays small however large the corpus is.
SHARD_BYTES = 32 << 20
#: What is stored of each word: its count, its share as a continuation, and as a context its count and the weight left to single words.
WORD_COLUMNS = {"count": "<i8", "share": "<f4", "total": "<f4", "left": "<f4"}


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words with an end after the last, the word before each, and the texts' bounds."""
    hashes, bounds = word_hashes(texts)
    words = np.insert(hashes, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.roll(words, 1)
    before[bounds[:-1]] = START
    return before, words, bounds


def _pair_hash(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(BASE) + words)


def _discounts(seen: dict[int, int]) -> np.ndarray:
    """What to take off things seen never, once, twice and more often, from how many are seen how often."""
    n1, n2, n3, n4 = (seen.get(i, 0) for i in range(1, 5))
    if not (n1 and n2):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))])


@dataclass
class BigramModel:
    """A fitted model: where its arrays lie, its totals and discounts."""

    folder: str
    bits: int
    tokens: int = 0
    distinct: int = 0
    discounts: np.ndarray | None = None
    unseen: float = 1.0
    maps: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}  # each worker maps the files itself

    def shard(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Pairs lie by first word, and those of a frequent first word apart by second word."""
        second = self.bits // 3
        out = words >> np.uint64(64 - second) if second else np.zeros(len(words), np.uint64)
        return (before >> np.uint64(64 - self.bits + second) << np.uint64(second) | out).astype(np.int32)

    def save(self, table: str, shard: int, **columns: np.ndarray) -> None:
        """Write arrays so that a task that runs twice leaves one whole copy."""
        for name, values in columns.items():
            part = f"{self.folder}/{uuid.uuid4().hex}"
            values.tofile(part)
            os.replace(part, f"{self.folder}/{table}-{shard}.{name}")

    def _map(self, table: str, shard: int, column: str, kind: str) -> np.ndarray:
        path = f"{self.folder}/{table}-{shard}.{column}"
        if path not in self.maps:
            full = os.path.exists(path) and os.path.getsize(path)
            self.maps[path] = np.memmap(path, kind, "r") if full else np.empty(0, kind)
        return self.maps[path]

    def find(self, table: str, shards: np.ndarray, hashes: np.ndarray, columns: dict[str, str]) -> list[np.ndarray]:
        """The stored values of hashes, 0 where there is none. Looks up in order, so that reads are near each other."""
        order = np.lexsort((hashes, shards))
        shards, hashes = shards[order], hashes[order]
        out = [np.zeros(len(hashes), kind) for kind in columns.values()]
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
        for lo, hi in zip(edges, edges[1:]):
            keys = self._map(table, int(shards[lo]), "hash", "<u8") if hi > lo else ()
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes[lo:hi]), len(keys) - 1)
                same = keys[at] == hashes[lo:hi]
                for values, (name, kind) in zip(out, columns.items()):
                    values[lo:hi] = np.where(same, self._map(table, int(shards[lo]), name, kind)[at], 0)
        for values in out:
            values[order] = values.copy()
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each text: tokens, tokens seen in training, and log10 probability by add-one counts and by the model."""
        before, words, bounds = _pairs(texts)
        distinct, place = np.unique(np.concatenate([before, words]), return_inverse=True)
        count, share, total, left = self.find("word", (distinct >> np.uint64(64 - self.bits)).astype(np.int32), distinct, WORD_COLUMNS)
        context, word = place[:len(words)], place[len(words):]
        n = self.find("pair", self.shard(before, words), _pair_hash(before, words), {"count": "<f4"})[0].astype(np.float64)
        taken = self.discounts[np.minimum(n, 3).astype(int)]
        single = np.where(share > 0, share, self.unseen).astype(np.float64)[word]
        all_, rest = total[context].astype(np.float64), left[context].astype(np.float64)
        known = all_ > 0
        p = np.where(known, ((n - taken) + rest * single) / np.where(known, all_, 1), single)
        seen = count[word]
        base = np.log10((seen + 1) / (self.tokens + self.distinct + 1))
        at = bounds[:-1]
        return {"n_tokens": np.diff(bounds), "n_known": np.add.reduceat((seen > 0).astype(np.int64), at),
                "base_score": np.add.reduceat(base, at), "score": np.add.reduceat(np.log10(p), at)}


def _shared_folder(path: str) -> str:
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{path}: workers map the model's files, so its folder must be mounted on all machines")
    return url.path


def fit_bigrams(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> BigramModel:
    """Count all pairs of neighbouring words of all texts and store the smoothed model.

    Words are runs of anything but ASCII white space with A-Z lower-cased;
    every text ends with an end token. A NULL text counts as an empty one.
    ``folder`` is a new folder mounted on all machines; by default one under
    the session's checkpoint folder.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = folder or work_dir(spark, "bigram-model")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = max(3, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length(), (size // SHARD_BYTES).bit_length())
    model = BigramModel(_shared_folder(folder), bits)
    os.makedirs(model.folder, exist_ok=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 32 << 20):
            before, words, _ = _pairs(batch.column("text"))
            order = np.lexsort((words, before, model.shard(before, words)))
            before, words = before[order], words[order]
            new = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (words[1:] != words[:-1])))
            n = np.diff(np.append(new, len(words))).astype(np.uint32)
            before, words = before[new], words[new]
            shards = model.shard(before, words)
            edges = np.append(np.append(0, np.flatnonzero(np.diff(shards)) + 1), len(shards))
            rows = []
            for lo, hi in zip(edges, edges[1:]):
                first = np.flatnonzero(np.append(True, before[lo + 1:hi] != before[lo:hi - 1]))
                more = np.flatnonzero(n[lo:hi] > 1).astype(np.uint32)  # most pairs occur once
                rows.append((int(shards[lo]), before[lo:hi][first].tobytes(),
                             np.diff(np.append(first, hi - lo)).astype(np.uint32).tobytes(), words[lo:hi].tobytes(),
                             more.tobytes(), n[lo:hi][more].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))],
                ["shard", "befores", "followers", "words", "more", "counts"])

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        before, words, n = [], [], []
        for row in group.itertuples():
            before.append(np.repeat(np.frombuffer(row.befores, np.uint64), np.frombuffer(row.followers, np.uint32)))
            words.append(np.frombuffer(row.words, np.uint64))
            n.append(np.ones(len(words[-1]), np.int64))
            n[-1][np.frombuffer(row.more, np.uint32)] = np.frombuffer(row.counts, np.uint32)
        before, words, n = map(np.concatenate, (before, words, n))
        hashes = _pair_hash(before, words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        n = np.add.reduceat(n[order], new)
        before, words = before[order][new], words[order][new]
        model.save("pair", int(group["shard"].iloc[0]), hash=hashes[new].astype("<u8"), count=n.astype("<f4"))
        word, place = np.unique(np.concatenate([before, words]), return_inverse=True)
        first, second = place[:len(n)], place[len(n):]
        out = {"word": word.view(np.int64), "tokens": np.bincount(second, n, len(word)), "befores": np.bincount(second, minlength=len(word)),
               "total": np.bincount(first, n, len(word))}
        for k, seen in enumerate((n == 1, n == 2, n > 2, n == 3, n == 4), 1):
            out[f"n{k}"] = np.bincount(first[seen], minlength=len(word))
        return pd.DataFrame(out).astype("int64")

    sums = ["tokens", "befores", "total", "n1", "n2", "n3", "n4", "n5"]
    words = (docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
             .mapInArrow(count, "shard int, befores binary, followers binary, words binary, more binary, counts binary")
             .groupBy("shard").applyInPandas(add_up, ", ".join(f"{c} long" for c in ["word", *sums]))
             .groupBy("word").agg(*[F.sum(c).alias(c) for c in sums]).checkpoint())
    _smooth(words, model)
    return model


def _smooth(words: DataFrame, model: BigramModel) -> None:
    """Set the model's totals and discounts, and store each word's values."""
    all_ = words.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "befores", "n1", "n2", "n4", "n5")],
                     F.count_if(F.col("tokens") > 0).alias("distinct")).first()
    model.tokens, model.distinct = all_.tokens, all_.distinct
    model.discounts = _discounts({1: all_.n1, 2: all_.n2, 3: all_.n4, 4: all_.n5})
    often = {r["befores"]: r["count"] for r in words.where("befores between 1 and 4").groupBy("befores").count().collect()}
    d = _discounts(often)
    more = all_.distinct - often.get(1, 0) - often.get(2, 0)
    spread = (d[1] * often.get(1, 0) + d[2] * often.get(2, 0) + d[3] * more) / max(all_.befores, 1)
    model.unseen = float(spread or 1) / (all_.distinct + 1)
    own = F.col("befores") - F.element_at(F.array(*[F.lit(float(x)) for x in d]), F.least("befores", F.lit(3)).cast("int") + 1)
    left = sum(F.col(f"n{k}") * float(model.discounts[k]) for k in (1, 2, 3))
    bits = model.bits

    def store(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("word")  # one range holds words of one sign
        model.save("word", int(group["shard"].iloc[0]), hash=group["word"].to_numpy().view(np.uint64).astype("<u8"),
                   **{name: group[name].to_numpy().astype(kind) for name, kind in WORD_COLUMNS.items()})
        return pd.DataFrame({"stored": [len(group)]})

    (words.select(F.shiftrightunsigned("word", 64 - bits).cast("int").alias("shard"), "word", F.col("tokens").alias("count"),
                  F.when(F.col("befores") > 0, own / max(all_.befores, 1) + model.unseen).otherwise(0.0).alias("share"),
                  F.col("total").cast("double").alias("total"), left.alias("left"))
     .groupBy("shard").applyInPandas(store, "stored long").agg(F.sum("stored")).collect())


def score_texts(docs: DataFrame, model: BigramModel, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` to every row.

    Scores are log10 probabilities of the whole text with its end. A NULL text
    counts as an empty one, whose only token is the end.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]
    kept = docs.drop(*names, "perplexity")
    schema = StructType([*kept.schema.fields])
    for name in names:
        schema = schema.add(name, LongType() if name[0] == "n" else DoubleType())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            found = model.score(batch.column(text_col).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(found[n]) for n in names]], [*batch.schema.names, *names])

    return kept.mapInArrow(score, schema).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))

"""Shards and mixes of small tables with NULLs, ties and repeated rows, against what must hold for each."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from bibliotheca.llm.mixing import BLOCK_WORDS, SHARD_BLOCKS, drawn_counts, mixed, mixed_documents
from bibliotheca.llm.sharding import permuted, shuffled_shards


def test_every_place_is_taken_once():
    for size in (1, 2, 3, 64, 1000, 4097):
        assert sorted(permuted(np.arange(size), size, 3).tolist()) == list(range(size))


def test_shards_of_odd_rows(make_docs):
    rows = [(None, None)] * 3 + [(1, "same")] * 40 + [(i, f"text {i}") for i in range(200)] + [(7, None)]
    docs = make_docs(rows).selectExpr("*", "doc_id as row_hash", "'mine' as _number")
    out = shuffled_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        assert r.row_hash == r.doc_id and r["_number"] == "mine"
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r.text) for r in out) == Counter(rows)
    again = shuffled_shards(docs.repartition(9), 7).collect()
    assert Counter(map(str, again)) == Counter(map(str, out))
    assert shuffled_shards(docs.limit(0), 7).count() == 0


def test_a_mix_of_odd_sources(make_docs):
    rows = [(i, "word " * (i % 90), None, source) for i, source in enumerate(["a", "b", "b", None, "c"] * 300)]
    docs = make_docs([*rows, (9999, None, None, "a"), *[(5, "tied text", None, "b")] * 4]).selectExpr("*", "'mine' as row_hash", "1 as _share")
    out = mixed(docs, keep=["doc_id", "source"]).collect()
    assert len(out) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in out)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in out:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in out)
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1 and all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 0.15 * targets[s] for s in sizes)
    assert Counter(map(str, mixed(docs.repartition(5), keep=["doc_id", "source"]).collect())) == Counter(map(str, out))
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns and copies.where("row_hash <> 'mine' or _share <> 1").count() == 0
    assert mixed(docs.where(F.lit(False))).count() == 0


def test_every_block_of_a_shard_is_drawn_by_chance(spark):
    blocks = {1: 30_000, 2: 20_000, 3: 10_000}
    targets = spark.createDataFrame([(k, n * BLOCK_WORDS, float(n * BLOCK_WORDS)) for k, n in blocks.items()],
                                    "_key long, source_size long, target double")
    counts = {(r["_key"], r["_shard"]): r["_count"] for r in drawn_counts(targets).collect()}
    assert {k: sum(n for (key, _), n in counts.items() if key == k) for k in blocks} == blocks
    full = 60_000 // SHARD_BLOCKS
    assert all(sum(counts[k, shard] for k in blocks) == SHARD_BLOCKS for shard in range(full))
    for k, n in blocks.items():
        share = n / 60_000
        spread = np.std([counts[k, shard] for shard in range(full)]) / np.sqrt(SHARD_BLOCKS * share * (1 - share))
        assert 0.4 < spread < 1.8

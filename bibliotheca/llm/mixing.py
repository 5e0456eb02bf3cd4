"""Mix sources to target weights, in blocks of words.

Each source is one long run of words, cut into blocks of fixed length. Every
output shard draws all of its blocks by chance, without taking any source past
its target. A source's draws are numbered through all shards and mapped to its
blocks by a pseudorandom permutation for each pass over the source, so no block
comes a second time before all have come once. Drawn and existing blocks join
on their index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from bibliotheca.llm.ordering import with_running_total
from bibliotheca.session import ensure_checkpoint_dir

BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST_REPEATS = 2
_SWAPS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Share ``total`` times all words among sources by weight, none above ``most`` times its size.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    take the ``weights`` in turn by name (NULL last). What a source can't take
    goes to the others by weight: in order of how soon they are full, a source
    is full when its limit is below its share of what earlier ones left over.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
            .withColumn("level", left / weight_left)
            .withColumn("final", F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
            .withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("final") * F.col("weight")))
            .select(*sizes.columns, "target"))


def permuted_index(index: str, size: str, key: str) -> Column:
    """A pseudorandom permutation of 0 to ``size - 1``: each round swaps pairs of mirrored places or leaves them."""
    def swap(x, i):
        mirrored = F.pmod(F.pmod(F.xxhash64(key, i), F.col(size)) - x, F.col(size))
        return F.when(F.xxhash64(key, i, F.greatest(x, mirrored)).bitwiseAND(1) == 1, mirrored).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAPS)), F.col(index), swap)


def mixed(docs: DataFrame, text_col: str = "text", source_col: str = "source", keep: list[str] = ("doc_id",),
          seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns the ``keep`` columns and ``row_hash`` (of all columns, to join the
    documents by), ``size`` (its words), ``source_size``, ``target`` (words its
    source should give), ``taken`` and ``first_shard`` (the first shard that has
    words of it, NULL for none), a row for each document. No document
    gives more than ``MOST_REPEATS`` times its words. A NULL text has none; a
    NULL source is a source. Repeated rows count as documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(*keep, F.col(source_col).alias("_source"), size.alias("size"), F.xxhash64(*docs.columns).alias("row_hash"),
                       F.xxhash64(F.lit(seed), source_col).alias("_key")).checkpoint()
    targets = source_targets(rows.groupBy(F.col("_source").alias("source"), "_key").agg(F.sum("size").alias("source_size"))).checkpoint()
    placed = with_running_total(rows, F.col("size"), "_start", ["_key"]).checkpoint()
    last = F.floor((F.col("_start") + F.col("size") - 1) / BLOCK_WORDS)
    parts = (placed.where("size > 0")
             .select("_key", "_start", "size", F.explode(F.sequence(F.floor(F.col("_start") / BLOCK_WORDS), last)).alias("_block")))
    shared = (F.least(F.col("_start") + F.col("size"), (F.col("_block") + 1) * BLOCK_WORDS)
              - F.greatest("_start", F.col("_block") * BLOCK_WORDS))
    taken = (parts.join(_drawn(targets, seed), ["_key", "_block"])
             .groupBy("_key", "_start").agg(F.sum(shared * F.col("_times")).alias("taken"), F.first("size").alias("size"),
                                            F.min("_shard").alias("first_shard")))
    return (placed.join(taken, ["_key", "_start", "size"], "left")
            .join(targets.select("_key", "source_size", "target"), "_key")
            .select(*keep, "row_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_shard"))


def drawn_counts(targets: DataFrame, seed: int = 0) -> DataFrame:
    """How many blocks of each source every shard draws: ``_key, _blocks, _shard, _count``.

    The mix holds as many tickets of a source as its target has blocks, and
    the tickets of all sources go to the shards in one random order. So each
    block of a shard is drawn by chance, and the shards together still take
    what the targets say.
    """
    by_key = Window.orderBy("_key")
    upto = F.sum(F.col("target") / BLOCK_WORDS).over(by_key)
    tickets = (targets.where("source_size > 0")
               .select("_key", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("_blocks"), F.round(upto).cast("long").alias("_to"))
               # rounding the running total keeps the sum right however small the sources are
               .withColumn("_from", F.coalesce(F.lag("_to").over(by_key), F.lit(0)))
               .withColumn("_all", F.max("_to").over(Window.partitionBy())).where("_from < _to"))
    first = F.explode(F.sequence("_from", F.col("_to") - 1, F.lit(SHARD_BLOCKS)))
    return (_in_many_tasks(tickets.withColumn("_first", first), "_key", "_first")
            .withColumn("_ticket", F.explode(F.sequence("_first", F.least(F.col("_first") + SHARD_BLOCKS, "_to") - 1)))
            .withColumn("_order", F.lit(seed))
            .groupBy("_key", "_blocks", F.floor(permuted_index("_ticket", "_all", "_order") / SHARD_BLOCKS).alias("_shard"))
            .agg(F.count("*").alias("_count")))


def _in_many_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Few rows, each with much to compute: a number of its own keeps them in as many tasks."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _drawn(targets: DataFrame, seed: int) -> DataFrame:
    """How often each block is drawn, and the first shard that has it: ``(_key, _block, _times, _shard)``."""
    until = F.sum("_count").over(Window.partitionBy("_key").orderBy("_shard"))
    return (_in_many_tasks(drawn_counts(targets, seed).withColumn("_to", until), "_key", "_shard")
            .withColumn("_draw", F.explode(F.sequence(F.col("_to") - F.col("_count"), F.col("_to") - 1)))
            .select("_key", "_blocks", "_shard", (F.col("_draw") % F.col("_blocks")).alias("_index"),
                    F.xxhash64("_key", F.floor(F.col("_draw") / F.col("_blocks"))).alias("_pass"))
            .select("_key", "_shard", permuted_index("_index", "_blocks", "_pass").alias("_block"))
            .groupBy("_key", "_block").agg(F.count("*").alias("_times"), F.min("_shard").alias("_shard")))


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes its words, to the next whole number.

    Rounds up or down by a hash of the row with the chance that keeps sources
    at their targets. Columns stay as they are.
    """
    plan = mixed(docs, text_col, source_col, [], seed).where("size > 0").groupBy("row_hash").agg(
        (F.sum("taken") / F.sum("size")).alias("_share"))
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), "row_hash"), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(F.col("_share") + chance).cast("int")
    return (docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*docs.columns).alias("row_hash")).join(plan, "row_hash")
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*"))

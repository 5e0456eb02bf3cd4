"""Loan analytics.

The loans extract can hold a loan more than once (exact repeated rows share
the id), so every report first keeps one row per id. Loans are dealt out by
``id`` before that: nearly all ids differ, so tasks that read the files would
only fill their memory with rows that have no repeat there.

Per-user and per-copy reports reduce rows inside each task before the shuffle,
so a heavy borrower such as an institutional account never lands whole on one
reducer. Users grow with the loans, so reports per user are dealt out as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from bibliotheca.operators.dealing import dealt_by, dealt_in_slices


def _date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(str(d)).cast("date")


def unique_loans(loans: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row per loan id (repeated extract rows are exact copies).

    Filter loans before this, not after: copies pass or fail together, and only
    a filter below the aggregate reaches the Parquet scan.
    """
    return _first_copies(dealt_by(loans, "id", n_rows=n_rows), "id")


def _first_copies(dealt: DataFrame, *keys: str) -> DataFrame:
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    return dealt.select("*", first.alias("_copy")).where("_copy = 1").drop("_copy")


def _late() -> Column:
    return F.col("returned_at") > F.col("due_date")


def user_loan_summary(loans: DataFrame) -> DataFrame:
    n_loans = loans.count()
    parts = (_first_copies(dealt_in_slices(loans, "id", n_loans), "id", "_slice").groupBy("_slice", "user_id")
             .agg(F.count("*").alias("loans"),
                  F.count("returned_at").alias("returned"),
                  F.count_if(_late()).alias("late_returns"),
                  F.count_if(F.col("returned_at").isNull()).alias("open_loans"),
                  F.min("loan_date").alias("first_loan"),
                  F.max("loan_date").alias("last_loan")))
    return (dealt_by(parts, "user_id", n_rows=n_loans).groupBy("user_id")
            .agg(*[F.sum(c).alias(c) for c in ("loans", "returned", "late_returns", "open_loans")],
                 F.min("first_loan").alias("first_loan"),
                 F.max("last_loan").alias("last_loan")))


def monthly_loan_activity(loans: DataFrame) -> DataFrame:
    return (unique_loans(loans)
            .withColumn("month", F.trunc("loan_date", "month"))
            .groupBy("month")
            .agg(F.count("*").alias("loans"),
                 F.count_if(_late()).alias("late_returns"),
                 F.count_if(F.col("returned_at").isNull()).alias("still_open"),
                 F.count_if(F.col("returned_at") == F.col("due_date")).alias("on_due_date"),
                 F.countDistinct("user_id").alias("distinct_users"),
                 F.countDistinct("copy_id").alias("distinct_copies")))


def librarian_workload(loans: DataFrame, librarians: DataFrame) -> DataFrame:
    per = (unique_loans(loans).groupBy("librarian_id")
           .agg(F.count("*").alias("loans"),
                F.count_if(_late()).alias("late_returns"),
                F.countDistinct("user_id").alias("distinct_users")))
    names = librarians.select(F.col("id").alias("librarian_id"), "name").dropDuplicates(["librarian_id"])
    return (per.join(names, "librarian_id", "left")
            .select("librarian_id", "name", "loans", "late_returns", "distinct_users"))


def top_books_by_loans(loans: DataFrame, copies: DataFrame, editions: DataFrame, books: DataFrame,
                       k: int = 20) -> DataFrame:
    """Most borrowed books; loans are counted per copy before any join."""
    n_loans = loans.count()
    per_copy = unique_loans(loans, n_loans).groupBy("copy_id").agg(F.count("*").alias("n"))
    per_book = (per_copy
                .join(dealt_by(copies.select(F.col("id").alias("copy_id"), "edition_id"), "copy_id", n_rows=n_loans), "copy_id")
                .join(dealt_by(editions.select(F.col("id").alias("edition_id"), "book_id"), "edition_id", n_rows=n_loans), "edition_id")
                .groupBy("book_id").agg(F.sum("n").alias("loans"))
                .join(books.select(F.col("id").alias("book_id"), "title"), "book_id"))
    order = [F.desc("loans"), F.asc("book_id")]
    top = per_book.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "book_id", "title", "loans")


def overdue_open_loans(loans: DataFrame, as_of) -> DataFrame:
    a = _date(as_of)
    return (unique_loans(loans.where(F.col("returned_at").isNull() & (F.col("due_date") < a)))
            .select(F.col("id").alias("loan_id"), "copy_id", "user_id", "due_date",
                    F.datediff(a, F.col("due_date")).alias("days_overdue")))


def loans_before_registration(loans: DataFrame, users: DataFrame) -> DataFrame:
    # user ids are unique; without an aggregate on them the join can split a hot borrower
    reg = users.select(F.col("id").alias("user_id"), "registered_at")
    return (unique_loans(loans).join(reg, "user_id")
            .where(F.col("loan_date") < F.col("registered_at"))
            .select(F.col("id").alias("loan_id"), "user_id", "loan_date", "registered_at",
                    F.datediff("registered_at", "loan_date").alias("days_before")))


def open_loans(loans: DataFrame) -> DataFrame:
    """Loans not yet returned, read from the loans themselves (never from copy status)."""
    return unique_loans(loans.where(F.col("returned_at").isNull()))


def open_loans_by_copy(loans: DataFrame, copy_ids: DataFrame) -> DataFrame:
    """Open loans of the listed copies. The key list is semi-joined, so its
    repeats do not matter and it may be of any size."""
    keys = copy_ids.select(F.col(copy_ids.columns[0]).alias("copy_id"))
    return (open_loans(loans).join(keys, "copy_id", "left_semi")
            .select(F.col("id").alias("loan_id"), "copy_id", "user_id", "loan_date", "due_date"))


def open_loans_by_user(loans: DataFrame, user_ids: DataFrame) -> DataFrame:
    keys = user_ids.select(F.col(user_ids.columns[0]).alias("user_id"))
    return (open_loans(loans).join(keys, "user_id", "left_semi")
            .select(F.col("id").alias("loan_id"), "user_id", "copy_id", "loan_date", "due_date"))


def copy_status_mismatch(copies: DataFrame, loans: DataFrame) -> DataFrame:
    held = open_loans(loans).groupBy("copy_id").agg(F.count("*").alias("held"))
    c = copies.select(F.col("id").alias("copy_id"), "status").join(held, "copy_id", "left")
    n = F.coalesce(F.col("held"), F.lit(0)).cast("bigint")
    loaned = F.col("status").eqNullSafe(F.lit("loaned"))
    return (c.withColumn("open_loans", n)
            .where((loaned & (F.col("open_loans") == 0)) | (~loaned & (F.col("open_loans") > 0)))
            .select("copy_id", "status", "open_loans"))


# Loans are split into fixed blocks of days so that interval work on one copy
# is spread over (copy, block) groups instead of one group per copy.
BLOCK_DAYS = 28


def overlapping_copy_loans(loans: DataFrame) -> DataFrame:
    """Pairs of loans holding the same copy at the same time.

    A loan holds its copy on the days ``[loan_date, returned_at)`` (open loans
    indefinitely). Two loans overlap when each starts before the other ends.
    Rather than pairing every two loans of a copy, each loan is joined only
    with the loans that hold the copy on its start day: those are found by
    equi-joining on (copy, block of the start day) against each holding loan
    expanded over the blocks it covers. Open loans are expanded up to the last
    loan start in the data, since no later loan can start after it.
    """
    base = (unique_loans(loans)
            .where(F.col("returned_at").isNull() | (F.col("returned_at") >= F.col("loan_date")))
            .select(F.col("id"), "copy_id", F.col("loan_date").alias("s"), F.col("returned_at").alias("e")))
    epoch = F.lit("1970-01-01").cast("date")
    # Repeated extract rows cannot change a maximum, so it is taken straight from the scan.
    last_start = (loans.where(F.col("returned_at").isNull() | (F.col("returned_at") >= F.col("loan_date")))
                  .select(F.max("loan_date")).scalar())
    day = lambda c: F.datediff(c, epoch)
    held_to = F.coalesce(F.col("e"), F.date_add(last_start, 1))
    holders = (base.where(held_to > F.col("s"))
               .withColumn("blk", F.explode(F.sequence(
                   F.floor(day(F.col("s")) / BLOCK_DAYS),
                   F.floor((day(held_to) - 1) / BLOCK_DAYS))))
               .select("copy_id", "blk", F.col("id").alias("a_id"), F.col("s").alias("a_s"),
                       F.col("e").alias("a_e")))
    starts = base.select("copy_id", F.floor(day(F.col("s")) / BLOCK_DAYS).alias("blk"),
                         F.col("id").alias("b_id"), F.col("s").alias("b_s"), F.col("e").alias("b_e"))
    j = starts.join(holders, ["copy_id", "blk"])
    a_first = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col("a_id") < F.col("b_id")))
    cond = (a_first
            & (F.col("a_e").isNull() | (F.col("a_e") > F.col("b_s")))
            & (F.col("b_e").isNull() | (F.col("b_e") > F.col("a_s"))))
    return (j.where(cond)
            .select("copy_id",
                    F.least("a_id", "b_id").alias("loan_a"),
                    F.greatest("a_id", "b_id").alias("loan_b"),
                    F.greatest("a_s", "b_s").alias("overlap_start")))


# Renewal chains are computed per (user, copy, block of days) and stitched
# across blocks, so one pair with a huge share of all loans is still spread
# over many tasks; the stitching tables hold one row per non-empty block.
CHAIN_BLOCK_DAYS = 91


def loan_renewal_chains(loans: DataFrame) -> DataFrame:
    """Back-to-back loans of one copy by one user (next loan on the return day or the day after).

    Within a (user, copy) pair, loans are ordered by (loan_date, id); a loan
    continues the chain when the previous loan has a return and this loan
    starts on that day or the next. Each block's rows are numbered assuming
    its first loan starts a chain; a table with one row per block then finds,
    from the previous block's last return, whether that first loan really
    continues a chain, and how many chains the earlier blocks started. One
    join applies both corrections.
    """
    key = ["user_id", "copy_id"]
    epoch = F.lit("1970-01-01").cast("date")
    order = F.struct("loan_date", "id")
    w_in = Window.partitionBy(*key, "_blk").orderBy("loan_date", "id")
    w_blk = Window.partitionBy(*key).orderBy("_blk")
    l = (unique_loans(loans).select("id", "user_id", "copy_id", "loan_date", "returned_at")
         .withColumn("_blk", F.floor(F.datediff("loan_date", epoch) / CHAIN_BLOCK_DAYS))
         .withColumn("_prev_ret", F.lag("returned_at").over(w_in)))
    cont = F.col("_prev_ret").isNotNull() & F.datediff("loan_date", "_prev_ret").between(0, 1)
    l = (l.withColumn("_brk", F.when(cont, 0).otherwise(1))
         .withColumn("_run", F.sum("_brk").over(w_in.rowsBetween(Window.unboundedPreceding, 0))))
    prev_last = F.lag("_last_ret").over(w_blk)
    blocks = (l.groupBy(*key, "_blk")
              .agg(F.max_by("returned_at", order).alias("_last_ret"), F.min("loan_date").alias("_first_day"),
                   F.sum("_brk").alias("_n"))
              .withColumn("_cont_first", (prev_last.isNotNull()
                                          & F.datediff("_first_day", prev_last).between(0, 1)).cast("int"))
              .withColumn("_before", F.coalesce(
                  F.sum(F.col("_n") - F.col("_cont_first")).over(w_blk.rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .select(*key, "_blk", "_before", "_cont_first"))
    chains = (l.join(blocks, [*key, "_blk"])
              .withColumn("_chain", F.col("_before") + F.col("_run") - F.col("_cont_first")))
    return (chains.groupBy(*key, "_chain")
            .agg(F.min_by("id", order).alias("first_loan_id"),
                 F.count("*").alias("loans"),
                 F.min("loan_date").alias("start_date"),
                 F.max_by("returned_at", order).alias("end_date"))
            .where(F.col("loans") >= 2)
            .select("user_id", "copy_id", "first_loan_id", "loans", "start_date", "end_date"))


def copy_utilization(loans: DataFrame, copies: DataFrame, period_start, period_end) -> DataFrame:
    """Loans and distinct days on loan per copy within an inclusive period.

    Occupied days are merged per (copy, block of days): the intervals of a
    block are sorted and overlapping ones joined into islands, so overlapping
    loans are not double counted and a busy copy is spread over its blocks.
    """
    ps, pe = _date(period_start), _date(period_end)
    length = F.datediff(pe, ps) + 1
    within = loans.where((F.col("returned_at").isNull() | (F.col("returned_at") >= F.col("loan_date")))
                         & (F.col("loan_date") <= pe) & (F.col("returned_at").isNull() | (F.col("returned_at") >= ps)))
    n_loans = within.count()
    l = unique_loans(within, n_loans)
    counts = (l.where(F.col("loan_date").between(ps, pe))
              .groupBy("copy_id").agg(F.count("*").alias("loans")))
    # Occupied days as offsets from the period start, inclusive, clipped to the period.
    first = F.greatest(F.datediff("loan_date", ps), F.lit(0))
    last_day = F.when(F.col("returned_at").isNull(), F.datediff(pe, ps)) \
        .otherwise(F.datediff("returned_at", ps) - 1)
    last = F.least(last_day, F.datediff(pe, ps))
    iv = (l.select("copy_id", first.alias("s"), last.alias("e")).where(F.col("e") >= F.col("s")))
    pieces = (iv.withColumn("blk", F.explode(F.sequence(F.floor(F.col("s") / BLOCK_DAYS),
                                                        F.floor(F.col("e") / BLOCK_DAYS))))
              .select("copy_id", "blk",
                      F.greatest("s", F.col("blk") * BLOCK_DAYS).alias("s"),
                      F.least("e", F.col("blk") * BLOCK_DAYS + BLOCK_DAYS - 1).alias("e")))
    w = Window.partitionBy("copy_id", "blk").orderBy("s", "e")
    islands = (dealt_by(pieces, "copy_id", "blk", n_rows=n_loans)
               .withColumn("_reach", F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("s") > F.col("_reach")), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("copy_id", "blk", "_island")
               .agg((F.max("e") - F.min("s") + 1).alias("days")))
    days = islands.groupBy("copy_id").agg(F.sum("days").alias("days"))
    return (copies.select(F.col("id").alias("copy_id"))
            .join(counts, "copy_id", "left").join(days, "copy_id", "left")
            .select("copy_id",
                    F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
                    F.coalesce("days", F.lit(0)).cast("int").alias("days_on_loan"),
                    (F.coalesce("days", F.lit(0)) / length).cast("double").alias("utilisation")))


def loan_duration_percentiles(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail durations per year with mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per group and task; its rank
    error is at most ``1 / accuracy`` of the group's size.
    """
    l = unique_loans(loans).where(F.col("returned_at").isNotNull())
    dur = F.datediff("returned_at", "loan_date")
    return (l.groupBy(F.year("loan_date").alias("year"))
            .agg(F.count("*").alias("loans"),
                 F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy).alias("_p"))
            .select("year", "loans",
                    F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90"),
                    F.col("_p")[2].cast("int").alias("p99")))

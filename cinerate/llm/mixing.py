"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words, and every document an expected number of copies, which
grows with its length. Whole copies are certain; what remains of the target is filled by a sample without
replacement, in which the rest of a document's expected copies is its chance to be included. Documents
are ranked by their random odds divided by their inclusion odds, and the lowest
ranked are taken until the source's remaining words are filled. Where the next one is too long, it
is passed over and the words still missing are filled in the same way from shorter documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS_PER_UNIT = 512
BROADCAST_ROWS = 100_000
SMALL_GAP = 0.001


def random_odds(key: Column) -> Column:
    """Odds u / (1 - u) of a number between 0 and 1 that follows from ``key`` alone."""
    share = (F.shiftrightunsigned(key, 12) + 0.5) / float(1 << 52)
    return share / (1 - share)


def shared_out(rows: DataFrame, total: Column, most: float, *group: str) -> DataFrame:
    """``rows`` with the ``share`` of ``total`` that each gets, in proportion to ``weight`` within its group.

    A share stops at ``most`` times the row's ``words``, and what others then get grows. Rows sorted by how soon they
    stop give the common level of the others: the first whose own stop lies above the level that is
    left after all before it have stopped. ``place`` breaks ties.
    """
    by_stop, limit = Window.partitionBy(*group).orderBy("stop", "place"), most * F.col("words")
    before, rest = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    ranked = (rows.withColumn("stop", limit / F.col("weight"))
              .withColumn("level", (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)))
    level = F.min(F.when(F.col("level") <= F.col("stop"), F.struct("stop", "place", "level"))).over(Window.partitionBy(*group))["level"]
    share = F.when(F.col("stop") <= level, limit).otherwise(F.coalesce(level * F.col("weight"), limit))
    return ranked.select(*rows.columns, share.alias("share"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from one row per source with its ``source_size``.

    Weights are dealt to the sources in order of their names (null last) and repeat. Targets add
    up to ``share`` of all words and are in proportion to the weights, but stop at ``most`` times
    the source's size.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (sizes.select("source", F.col("source_size").alias("words"), F.sum("source_size").over(Window.partitionBy()).alias("total"))
              .withColumn("place", place).withColumn("weight", weight))
    return shared_out(ranked, share * F.col("total"), most).select("source", F.col("words").alias("source_size"), F.col("share").alias("target"))


def length_band(size: Column) -> Column:
    """Documents whose sizes have the same number of binary digits share a band."""
    return F.length(F.bin(size))


def expected_copies(bands: DataFrame, targets: DataFrame, most: float, bias: float) -> DataFrame:
    """Per source its size, target and, by length band, the certain copies and the odds of one more.

    ``bands`` has the ``words`` of each source and band. A document twice as long is expected 2^``bias`` times as
    often, but no document more than ``most`` times.
    """
    named = targets.withColumnRenamed("source", "target_source")
    filled = (bands.where("words > 0").join(named, F.col("source").eqNullSafe(F.col("target_source")))
              .withColumn("place", F.col("band")).withColumn("weight", F.col("words") * F.pow(F.lit(2.0), bias * F.col("band"))))
    rate = F.col("share") / F.col("words")
    chance = rate - F.floor(rate)
    plans = (shared_out(filled, F.col("target"), most, "source")
             .select("source", "words", F.floor(rate).alias("whole"), F.struct("band", F.struct(
                 F.floor(rate).alias("whole"), (chance / (1 - chance)).alias("inclusion_odds"))).alias("entry"))
             .groupBy(F.col("source").alias("band_source"))
             .agg(F.map_from_entries(F.collect_list("entry")).alias("bands"), F.sum(F.col("whole") * F.col("words")).alias("certain")))
    return (targets.join(plans, F.col("source").eqNullSafe(F.col("band_source")), "left")
            .select("source", "source_size", "target", "bands", (F.col("target") - F.coalesce("certain", F.lit(0))).alias("gap")))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, bias: float = 0.25) -> DataFrame:
    """Per source: size, target, expected copies by length and which documents are sampled.

    ``sized`` has ``source``, ``size`` and ``key`` (a random number) of each document. ``cuts``
    lists up to which rank documents of at most ``room`` words are taken. Cuts are added until the
    gap to the target is at most ``SMALL_GAP`` of it or no document fits any more.
    """
    bands = sized.groupBy("source", length_band(F.col("size")).alias("band")).agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most).checkpoint()
    plan = (expected_copies(bands, targets, most, bias)
            .withColumn("cuts", F.array().cast("array<struct<room:double,rank:double>>"))
            .withColumn("last_key", F.lit(None).cast("long")).checkpoint())
    while True:
        cut = next_cut(sized, plan).checkpoint()
        if cut.isEmpty():
            break
        plan = (plan.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                .withColumn("cuts", F.when(F.col("rank").isNull(), F.col("cuts"))
                            .otherwise(F.concat("cuts", F.array(F.struct(F.col("gap").alias("room"), "rank")))))
                .withColumn("gap", F.col("gap") - F.coalesce("filled", F.lit(0)))
                .select(*plan.columns).checkpoint())
    # The words still missing go to the document, not sampled so far, that comes nearest to them.
    missing = F.abs(F.col("size") - F.col("gap"))
    fillers = (with_plan(sized, plan).where((copies(F.col("key"), F.col("size")) == F.col("whole")) & (F.col("inclusion_odds") > 0) & (missing < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(missing, "key"))["key"].alias("filler"))
               .withColumnRenamed("source", "filler_source"))
    return (plan.join(fillers, F.col("source").eqNullSafe(F.col("filler_source")), "left")
            .select("source", "source_size", "target", "bands", "cuts", F.col("filler").alias("last_key")))


def next_cut(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``(cut_source, rank, filled)`` of the sources whose gap documents not taken so far can fill.

    Ranks are summed in buckets first, by their logarithm; only the bucket in which a source's gap is
    filled, which holds about one document in 2,000, is sorted document by document.
    """
    rank = random_odds(F.col("key")) / F.col("inclusion_odds")
    unfilled = plan.where(F.col("gap") > SMALL_GAP * F.col("target"))
    left = (with_plan(sized, unfilled)
            .where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (copies(F.col("key"), F.col("size")) == F.col("whole")))
            .withColumn("rank", F.when(F.col("inclusion_odds") > 0, rank)).where("rank is not null")
            .select("source", "size", "gap", "rank", F.floor(F.ln("rank") * BUCKETS_PER_UNIT).alias("bucket")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    buckets = (left.groupBy("source", "gap", "bucket").agg(F.sum("size").alias("words"), F.max("rank").alias("highest"))
               .withColumn("upto", upto).checkpoint())
    fits = F.col("upto") <= F.col("gap")
    whole = buckets.where(fits).groupBy("source").agg(F.max("highest").alias("rank"), F.max("upto").alias("filled"))
    last = (buckets.where(~fits).groupBy("source").agg(F.min(F.struct("bucket", F.col("upto") - F.col("words"))).alias("at"))
            .select(F.col("source").alias("last_source"), F.col("at.bucket").alias("last_bucket"), F.col("at.col2").alias("before")))
    within = (left.join(last, F.col("source").eqNullSafe(F.col("last_source")) & (F.col("bucket") == F.col("last_bucket")))
              .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
              .where(fits).groupBy("source").agg(F.max("rank").alias("rank"), F.max("upto").alias("filled")))
    return (whole.unionByName(within).groupBy(F.col("source").alias("cut_source"))
            .agg(F.max("rank").alias("rank"), F.max("filled").alias("filled")))


def copies(key: Column, size: Column) -> Column:
    """How often the mix takes a document, from its random key, its size and its source's plan."""
    rank = F.try_divide(random_odds(key), F.col("inclusion_odds"))
    sampled = F.exists("cuts", lambda cut: (size <= cut["room"]) & (rank <= cut["rank"]))
    chosen = F.coalesce(sampled, F.lit(False)) | F.coalesce(key == F.col("last_key"), F.lit(False))
    return (F.col("whole") + chosen.cast("int")).cast("int")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach each row's source plan and own odds; the plan is broadcast while it has few sources."""
    plan = plan.withColumnRenamed("source", "plan_source").checkpoint()
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    own = F.try_element_at("bands", length_band(F.col("size")))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("whole", F.coalesce(own["whole"], F.lit(0))).withColumn("inclusion_odds", F.coalesce(own["inclusion_odds"], F.lit(0.0))))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return docs.select(docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"),
                       word_count(docs[text_col]).alias("size"),
                       F.xxhash64(docs[id_col], docs[text_col], F.lit(seed)).alias("key"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, bias: float = 0.25,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``(doc_id, size, source_size, target, copies, taken)`` for every row of ``docs``.

    ``size`` counts words; ``taken`` is the words the mix takes of a document, whole copies
    counted. A document twice as long is taken 2^``bias`` times as often. Null sources form a source of their own; null and empty texts have size 0 and take
    part like any other. The choice follows from id, text and ``seed``, so reruns agree, and rows
    that repeat id and text are taken or left together.
    """
    sized = sized_documents(docs, id_col, text_col, source_col, seed).checkpoint()
    return (with_plan(sized, mixing_plan(sized, weights, share, most, bias))
            .select("doc_id", "size", "source_size", "target", copies(F.col("key"), F.col("size")).alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, bias: float = 0.25,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that :func:`mix` takes, each as often as it takes them."""
    sized = sized_documents(docs, id_col, text_col, source_col, seed).select("source", "size", "key").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), docs[source_col].cast("string").alias("source"),
                       word_count(docs[text_col]).alias("size"), F.xxhash64(docs[id_col], docs[text_col], F.lit(seed)).alias("key"))
    return (with_plan(rows, mixing_plan(sized, weights, share, most, bias))
            .select("row", F.explode(F.array_repeat(F.lit(1), copies(F.col("key"), F.col("size")))).alias("copy")).select("row.*"))

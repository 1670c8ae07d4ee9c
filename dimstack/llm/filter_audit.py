"""How quality filters overlap: what each removes in every order of application.

Documents are read as a stream of files.  What a text fails by itself is known at
once.  Whether it repeats another document's text is not: the document with the
smallest ``doc_id`` passes, and it may come last.  So every document is first
counted as a repeat, and keyed state holds the smallest one of each text, which is
counted as passing.  When a smaller one arrives, the count of the earlier one is
taken back.  The counters of each part add up these changes, and every order of
the filters is answered from them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.llm.exact_duplicates import STATE_CONF
from dimstack.llm.tables import session_settings, stored
from dimstack.session import scratch_path

#: Fewest words; least percentage of different words; highest percentage of
#: capitals; marks that no text may hold.
MIN_WORDS, DIFFERENT, CAPITALS, MARKS = 50, 65, 5, "#$%&*|"
#: A: short, B: repetitive, C: shouting, D: marked, E: repeats another text.
FILTERS = "ABCDE"
SPACE = " \t\n\u000b\f\r"
REPEAT = 1 << FILTERS.index("E")
#: Micro-batches that the files of a first run are dealt over.
BATCHES = 4

#: What is kept of a document, and a change of the counters.  ``good`` and ``toxic``
#: are 1 or 0.
FACTS = "digest string, doc_id long, part string, good int, toxic int, mask int"
CHANGES = "part string, mask int, good int, toxic int, change long"


def own_faults() -> Column:
    """Filters that ``text`` fails whatever the other documents are, as a sum of
    powers of two."""
    text = F.coalesce("text", F.lit(""))
    words = F.when(F.btrim(text, F.lit(SPACE)) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.btrim(text, F.lit(SPACE)), f"[{SPACE}]+")
    )
    # As the only element of an array, the word list is made once for both uses.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("different")))[0]
    chars = F.char_length(text)
    capitals = chars - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    marked = F.char_length(F.translate(text, MARKS, "")) < chars
    wordy = F.transform(
        F.array(sizes), lambda s: (s["words"] < MIN_WORDS).cast("int") + 2 * (100 * s["different"] < DIFFERENT * s["words"]).cast("int")
    )[0]
    return wordy + 4 * (100 * capitals > CAPITALS * chars).cast("int") + 8 * marked.cast("int")


def file_stream(spark: SparkSession, files: str) -> DataFrame:
    """The rows of a Parquet file, or of those in a folder, in about
    :data:`BATCHES` micro-batches."""
    known = spark.read.parquet(files)
    paths = known.inputFiles()
    stream = spark.readStream.schema(known.schema).option("maxFilesPerTrigger", max(1, -(-len(paths) // BATCHES)))
    folder, name = files.rstrip("/").rsplit("/", 1)
    if len(paths) == 1 and paths[0].endswith(f"/{name}"):  # a stream reads folders only
        return stream.option("pathGlobFilter", name).parquet(folder)
    return stream.parquet(files)


def run_stream(rows: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Give ``add`` each micro-batch of what ``checkpoint`` hasn't seen."""
    with session_settings(rows.sparkSession, STATE_CONF):
        rows.writeStream.foreachBatch(add).outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def add_changes(changes: DataFrame, path: str) -> None:
    """Write the changes of one micro-batch; a repeated one replaces its own."""
    changes.groupBy("part", "mask", "good", "toxic").agg(F.sum("change").alias("change")).write.mode("overwrite").parquet(path)


def passing_changes(now: DataFrame, before: DataFrame | None) -> DataFrame:
    """Changes through the smallest document ``first`` of each text in ``now``,
    where the text had another one, or none, ``before``."""
    if before is None:
        before = now.where(F.lit(False))
    both = now.join(before.withColumnRenamed("first", "old"), "digest", "left").where(~F.col("first").eqNullSafe(F.col("old")))

    def counted(document: str, repeats: bool, change: int):
        mask = F.col(f"{document}.mask").bitwiseOR(REPEAT if repeats else 0)
        return F.struct(f"{document}.part", mask.alias("mask"), f"{document}.good", f"{document}.toxic", F.lit(change).cast("long").alias("change"))

    moves = [counted("first", False, 1), counted("first", True, -1), counted("old", False, -1), counted("old", True, 1)]
    return both.select(F.inline(F.array(*moves))).where("mask IS NOT NULL")


def count_failures(spark: SparkSession, files: str, labels: DataFrame, state: str) -> DataFrame:
    """Add the document files that the folder ``state`` hasn't seen to its
    counters.

    Returns ``part``, ``mask`` (failed filters) and how many documents have both:
    ``n``, and ``good`` and ``toxic`` ones among them."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("marked_id")).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    marks = stored(marks.where("marked_id IS NOT NULL"), "document-marks")
    docs = file_stream(spark, files).select(
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), own_faults().alias("mask"),
    )
    marked = docs.join(marks, F.col("doc_id") == F.col("marked_id"), "left")
    facts = marked.select("digest", "doc_id", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"), "mask")

    def keep_facts(batch: DataFrame, number: int) -> None:
        path = f"{state}/facts/batch={number}"
        batch.write.mode("overwrite").parquet(path)
        known = batch.sparkSession.read.schema(FACTS).parquet(path)
        mask = F.when(F.col("doc_id").isNull(), F.col("mask")).otherwise(F.col("mask").bitwiseOR(REPEAT))
        add_changes(known.withColumn("mask", mask).withColumn("change", F.lit(1).cast("long")), f"{state}/counters/kind=all/batch={number}")

    run_stream(facts, keep_facts, f"{state}/read")

    known = spark.readStream.schema(FACTS).option("maxFilesPerTrigger", max(1, -(-len(spark.read.parquet(f"{state}/facts").inputFiles()) // BATCHES)))
    known = known.parquet(f"{state}/facts").where("doc_id IS NOT NULL")
    firsts = known.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "good", "toxic", "mask")).alias("first"))

    def follow_firsts(batch: DataFrame, number: int) -> None:
        session, path = batch.sparkSession, f"{state}/firsts/batch={number}"
        batch.write.mode("overwrite").parquet(path)
        before = None
        if number:
            before = session.read.format("statestore").option("batchId", number - 1).load(f"{state}/texts")
            before = before.select("key.digest", F.col("value")[before.schema["value"].dataType.names[0]].alias("first"))
        add_changes(passing_changes(session.read.schema(batch.schema).parquet(path), before), f"{state}/counters/kind=first/batch={number}")

    run_stream(firsts, follow_firsts, f"{state}/texts")
    change = F.col("change")
    return (
        spark.read.schema(CHANGES).parquet(f"{state}/counters")
        .groupBy("part", "mask")
        .agg(F.sum(change).alias("n"), F.sum(change * F.col("good")).alias("good"), F.sum(change * F.col("toxic")).alias("toxic"))
        .where("n > 0")
    )


def filter_steps(spark: SparkSession) -> DataFrame:
    """Each step of each order: its filter, and the sets of filters applied
    before and after it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            rows.append(("".join(order), step, own, before, before | own))
            before |= own
    return spark.createDataFrame(rows, "filter_order string, step int, own int, before int, after int")


def compare_orders(failures: DataFrame) -> DataFrame:
    """What each filter does at each place of each order, from the result of
    :func:`count_failures`: ``part``, ``filter_order``, ``step``, and the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it, but were
    removed before), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed by it); ``shapley`` adds up ``removed`` of a filter over
    all orders."""
    spark, every = failures.sparkSession, (1 << len(FILTERS)) - 1
    # What is left after each set of filters, also where that is nothing.
    sets = spark.range((every + 1) ** 2).selectExpr(f"CAST(id DIV {every + 1} AS int) AS applied", f"CAST(id % {every + 1} AS int) AS mask")
    passes = (F.col("applied").bitwiseAND(F.col("mask")) == 0).cast("long")
    left = failures.join(F.broadcast(sets), "mask").groupBy("part", "applied").agg(*[F.sum(passes * F.col(c)).alias(c) for c in ("n", "good", "toxic")])
    left = stored(left, "documents-left")

    def after(name: str) -> DataFrame:
        return left.select(F.col("part").alias(f"{name}_part"), F.col("applied").alias(f"{name}_set"), F.struct("n", "good", "toxic").alias(name))

    steps = F.broadcast(filter_steps(spark))  # one for each place of each order
    table = left.select("part", "applied", F.struct("n", "good", "toxic").alias("start")).join(steps, F.col("applied") == F.col("before"))
    for name, chosen in (("end", F.col("after")), ("none", F.lit(0)), ("alone", F.col("own")), ("others", every - F.col("own")), ("all", F.lit(every))):
        table = table.join(after(name), (F.col("part") == F.col(f"{name}_part")) & (chosen == F.col(f"{name}_set")))
    removed = F.col("start.n") - F.col("end.n")
    return table.select(
        "part", "filter_order", "step", F.col("end.n").alias("kept"), removed.alias("removed"),
        (F.col("none.n") - F.col("alone.n") - removed).alias("redundant"),
        (F.col("others.n") - F.col("all.n")).alias("unique_fails"),
        (F.col("start.good") - F.col("end.good")).alias("good_lost"), (F.col("start.toxic") - F.col("end.toxic")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def audit_filters(spark: SparkSession, files: str, labels: DataFrame) -> DataFrame:
    """:func:`compare_orders` for all documents in the Parquet ``files`` (a file or
    a folder).

    Documents need ``doc_id``, ``text`` and ``source`` (the part); other columns
    are ignored.  A null text is empty and a null source an empty string.  Of rows
    that share the smallest ``doc_id`` of a text, one passes; rows without a
    ``doc_id`` neither repeat a text nor are repeated.  ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; a document is good or toxic if any of its labels says so.  Without
    documents there are no rows."""
    return compare_orders(count_failures(spark, files, labels, scratch_path(spark, "filter-state")))

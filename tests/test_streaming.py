"""Streaming jobs give the batch results however the batches are cut."""

from pyspark.sql import functions as F

from dimstack.plans import reports as R
from dimstack.plans.warehouse import Warehouse


def multiset(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    cols = ["transaction_id", "updated_at", "amount", "source_file", "loyalty_tier", "ingestion_ts"]
    batch = R.ingest_landing_drop(spark, sf001)
    stream = R.stream_ingest_landing(spark, sf001)
    restarted = R.restart_ingest_after_stop(spark, sf001)
    def key(t):
        return [(x is None, str(x)) for x in t]

    a = sorted(multiset(batch, cols), key=key)
    assert a == sorted(multiset(stream, cols), key=key) == sorted(multiset(restarted, cols), key=key)
    assert len(a) > 0


def test_many_landing_files_take_few_batches(spark, sf001):
    from dimstack.session import scratch_path
    from dimstack.streaming.feeds import read_batches
    from dimstack.streaming.jobs import landing_ingest

    w = Warehouse(spark, sf001)
    # Files made up for this test, each with one transaction.
    w.landing_files = spark.range(60).selectExpr(
        "concat('landing/2031/01/01/transactions-000-', id, '.csv') AS path", "timestamp_ntz'2031-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS modified_at",
        "concat('transaction_id,amount\n', 'T', id, ',1.5\n') AS content",
    )
    out = scratch_path(spark, "many_files")
    assert landing_ingest(w, R._landing_feed(spark, w), scratch_path(spark, "ckpt_many"), out)
    rows = read_batches(spark, out)
    assert sorted(r["transaction_id"] for r in rows.collect()) == sorted(f"T{i}" for i in range(60))
    assert 1 < rows.select("batch_id").distinct().count() <= 4


def test_stream_fact_equals_batch_fact(spark, sf001):
    cols = [c for c in R.FACT_COLUMNS if c != "loaded_at"]
    stream = R.stream_fact_upsert(spark, sf001).select(*cols)
    batch = Warehouse(spark, sf001).fact().select(*cols)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0


def test_stream_counts_equal_batch_counts(spark, sf001):
    w = Warehouse(spark, sf001)
    raw = w.raw_transactions
    got = {r.window_start.date(): (r.row_count, r.distinct_ids, r.null_amount_rows) for r in R.stream_daily_arrivals(spark, sf001).collect()}
    want = {
        r.d: (r.n, r.ids, r.nulls)
        for r in raw.groupBy(F.to_date("ingestion_ts").alias("d")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("transaction_id").alias("ids"), F.count_if(F.col("amount").isNull()).alias("nulls")
        ).collect()
    }
    assert got == want
    fails = R.stream_rule_failures(spark, sf001)
    assert fails.where("rows <= 0").count() == 0 and fails.count() > 0


def test_late_rows_are_counted(spark, sf001):
    from dimstack.session import scratch_path
    from dimstack.streaming.feeds import write_feed
    from dimstack.streaming.jobs import daily_arrivals

    raw = Warehouse(spark, sf001).raw_transactions.where("ingestion_ts >= '2026-05-20'")
    feed = scratch_path(spark, "mixed_feed")
    write_feed(raw, feed, "transaction_id", files=4)  # every batch has rows of old days
    got = daily_arrivals(Warehouse(spark, sf001), feed, scratch_path(spark, "ck"), scratch_path(spark, "late"), raw.schema)
    want = raw.groupBy(F.to_date("ingestion_ts").cast("timestamp_ntz")).agg(F.count(F.lit(1)), F.count_distinct("transaction_id"))
    assert sorted(map(tuple, got.select("window_start", "row_count", "distinct_ids").collect())) == sorted(map(tuple, want.collect()))


def test_an_upsert_rewrites_only_the_days_of_its_rows(spark, sf001):
    from dimstack.session import scratch_path
    from dimstack.streaming.jobs import fact_upsert

    w = Warehouse(spark, sf001)
    raw, members = w.raw_transactions, (w.dim_customer(), w.dim_branch())
    feed, checkpoint, state = (scratch_path(spark, name) for name in ("feed", "checkpoint", "fact"))
    raw.coalesce(1).write.parquet(feed)
    table = fact_upsert(w, feed, checkpoint, state, *members, raw.schema)
    before, rows = table.parts(), table.read().count()
    one = table.read().where("transaction_ts IS NOT NULL").orderBy("transaction_id").first()
    # The same transaction, delivered again later: made up for this test.
    again = raw.where(F.col("transaction_id") == one.transaction_id)
    again.withColumn("ingestion_ts", F.col("ingestion_ts") + F.expr("INTERVAL 400 DAYS")).write.mode("append").parquet(feed)
    table = fact_upsert(w, feed, checkpoint, state, *members, raw.schema)
    after = table.parts()
    assert {day for day in after if after[day] != before.get(day)} == {str(one.transaction_ts.date())}
    assert table.read().count() == rows

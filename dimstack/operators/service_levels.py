"""Service levels over the run history, failures over the build history, and
alerts for stored tables."""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.functions.columns import fractional_hours, parse_ts, ts_literal


def latest_as_of(points: DataFrame, at: str, value: str, times: DataFrame, time: str) -> DataFrame:
    """``times`` with the greatest ``value`` of all points up to each ``time``.

    One running maximum over both in order of time; no row is compared with a range
    of others.  Meant for tables of a few rows for each load or day, since the order
    is that of one task."""
    both = points.select(F.col(at).alias("at"), F.col(value).alias("value"), F.lit(None).cast(times.schema[time].dataType).alias(time))
    both = both.union(times.select(F.col(time).alias("at"), F.lit(None).alias("value"), time))
    running = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(value, F.max("value").over(running)).where(F.col(time).isNotNull()).select(time, value)


def slo_attainment(runs: DataFrame, raw: DataFrame, job: str, last_day: str, due_hour: int = 4, check_hour: int = 12, fresh_hours: int = 24,
                   targets: tuple[float, float, float] = (0.99, 0.99, 1.0)) -> DataFrame:
    """On how many days, from the first run of ``job`` to ``last_day``, each
    service level was met.

    * freshness: at ``check_hour`` the latest change in the mart is at most
      ``fresh_hours`` old.  The mart holds what was loaded when the latest
      successful run finished by then had started.
    * run_success: the day has runs, and all succeeded.
    * latency: a successful run finished by ``due_hour``.

    Days without runs count too.  ``targets`` are in this order."""
    runs = runs.where(F.col("job_name") == job).withColumn("day", F.to_date("started_at")).withColumn("good", F.col("status") == "SUCCESS")
    last = F.lit(last_day).cast("date")
    span = runs.agg(F.min("day").alias("first")).where(F.col("first") <= last)
    days = span.select(F.explode(F.sequence("first", last)).alias("day"))

    def hour(n: int):
        return F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(n))

    per_day = runs.groupBy("day").agg(F.every("good").alias("run_success"), F.coalesce(F.bool_or(F.col("good") & (F.col("finished_at") <= hour(due_hour))), F.lit(False)).alias("latency"))
    finished = runs.where("good AND finished_at IS NOT NULL").groupBy("finished_at").agg(F.max("started_at").alias("run_at"))
    checks = latest_as_of(finished, "finished_at", "run_at", days.select(hour(check_hour).alias("checked_at")), "checked_at")
    loads = raw.groupBy("ingestion_ts").agg(F.max(parse_ts("updated_at")).alias("changed_at"))
    marts = latest_as_of(loads, "ingestion_ts", "changed_at", checks.select("run_at").distinct(), "run_at")
    fresh = F.col("changed_at") >= F.col("checked_at") - F.make_dt_interval(hours=F.lit(fresh_hours))
    fresh = checks.join(marts, "run_at", "left").select(F.to_date("checked_at").alias("day"), F.coalesce(fresh, F.lit(False)).alias("freshness"))

    names = ["freshness", "run_success", "latency"]
    table = days.join(per_day, "day", "left").join(fresh, "day", "left").agg(F.count("*").alias("days"), *[F.count_if(n).alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(n).alias("slo"), F.col(n).alias("good_days"), F.lit(t).alias("target")) for n, t in zip(names, targets)])
    share = F.try_divide(F.col("good_days"), F.col("days"))
    return table.select("days", F.inline(rows)).select("slo", "days", "good_days", share.alias("attainment"), "target", (share >= F.col("target")).alias("met"))


def failing_nodes(builds: DataFrame) -> DataFrame:
    """Per model and test: counted and failed builds, whether the latest counted one
    failed, and since when it has failed without a break.

    A build in which all of a node's entries were skipped doesn't count for it.  The
    unbroken series starts with the first failure after the last build that
    passed."""
    order = F.struct("generated_at", "invocation_id")
    entries = builds.select(order.alias("build"), F.explode("results").alias("entry")).select("build", "entry.unique_id", "entry.status")
    entries = entries.where("unique_id IS NOT NULL AND status IS NOT NULL")
    nodes = entries.groupBy("unique_id", "build").agg(
        F.bool_or(F.col("status").isin("error", "fail")).alias("failed"), F.every(F.col("status") == "skipped").alias("skipped")
    )
    nodes = nodes.where("NOT skipped").withColumn("last_passed", F.max(F.when(~F.col("failed"), F.col("build"))).over(Window.partitionBy("unique_id")))
    open_failure = F.col("failed") & (F.col("last_passed").isNull() | (F.col("build") > F.col("last_passed")))
    since = F.min(F.when(open_failure, F.col("build")))["generated_at"]
    return nodes.groupBy("unique_id").agg(F.count("*").alias("builds"), F.count_if("failed").alias("failed_builds"), since.alias("failing_since")).select(
        "unique_id", "builds", "failed_builds", F.col("failing_since").isNotNull().alias("failing"), "failing_since"
    )


def table_freshness(spark: SparkSession, tables: dict[str, str], as_of: str, warn: float = 24, critical: float = 48) -> DataFrame:
    """Age of the latest change in each stored table (name to path), as an alert.

    Tables are checked one by one.  One that is missing, damaged or without an
    ``updated_at`` gets ``check_error`` and the reason, and the others are still
    checked."""
    rows = []
    for name, path in tables.items():
        try:
            rows.append((name, spark.read.parquet(path).agg(F.max("updated_at").cast("timestamp_ntz")).first()[0], None))
        except (PySparkException, Py4JError) as error:
            rows.append((name, None, str(error).strip() or type(error).__name__))
    found = spark.createDataFrame(rows, "table_name string, last_updated_at timestamp_ntz, error string")
    lag = fractional_hours("last_updated_at", ts_literal(as_of))
    rules = [
        (F.col("error").isNotNull(), "CRITICAL", "check_error", 2),
        (F.col("last_updated_at").isNull(), "CRITICAL", "no_data", 2),
        (lag > critical, "CRITICAL", "source_delay", 2),
        (lag > warn, "WARNING", "source_delay", 1),
        (F.lit(True), "OK", "healthy", 0),
    ]
    alert = F.coalesce(*[F.when(test, F.struct(F.lit(status).alias("status"), F.lit(signal).alias("signal"), F.lit(severity).alias("severity")))
                         for test, status, signal, severity in rules])
    return found.withColumn("alert", alert).select("table_name", "last_updated_at", lag.alias("lag_hours"), "alert.*", "error")

"""Structured Streaming jobs over a landing folder of raw report files.

Report files land in a folder over time; each job reads the folder as a file
stream under the declared raw schema (never inferred per file) and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
without reading a file twice or missing one. ``run_available`` processes what
has landed so far and stops, the way a scheduled streaming job runs.

Aggregating jobs keep their running totals in Spark's state store and emit the
changed keys of each micro-batch (update mode); those rows are upserted into a
Parquet target partitioned by period (by year for the small monthly tables, by
month for the per-area-day table, which needs no state), rewriting only the partitions
a batch touches. Appending jobs use the file sink, whose commit log makes them
exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epitally import tables
from epitally.functions import cleaned_record_columns, day_number
from epitally.plans.comparison import DEFAULT_PAIR
from epitally.plans.quality import flag_rule_breaks
from epitally.sources.sinks import DEFAULT_BATCH_SIZE, file_ceiling, write_parquet
from epitally.streaming.upsert import latest_rows, upsert_partitions
from epitally.workspace import path_exists, shared_root

CODE = "country_territory_code"


# A file may land with any date: Spark would skip one this much older than the newest it has seen.
MAX_FILE_AGE = "36500d"
# Files read by one micro-batch; each batch rewrites the target partitions it touches.
FILES_PER_BATCH = 1000
# Spark's setting for the most tasks that one lookup of files is split into.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def report_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Raw report rows of the Parquet files landing in ``landing_dir``, as a stream.

    Files are told apart by their paths, which the stream remembers for ``max_file_age``;
    an older file that lands later than newer ones is read like any other.
    """
    reader = spark.readStream.schema(tables.RAW_SCHEMA).option("pathGlobFilter", "*.parquet")
    reader = reader.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _start_available(spark: SparkSession, writer, name: str) -> StreamingQuery:
    """Process what has landed.

    Each micro-batch looks up its files in a job of its own, by default with one task for each
    file, which takes longer than reading small files.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return run_available(writer.trigger(availableNow=True).queryName(name).start())
    finally:
        spark.conf.set(LISTING_TASKS, before)


def monthly_totals_stream(stream: DataFrame) -> DataFrame:
    """Running cleaned totals per (year, code, month); late rows count like any other."""
    c = cleaned_record_columns(stream)
    return stream.groupBy(
        c["year"].alias("year"), c[CODE].alias(CODE), c["month"].alias("month")
    ).agg(F.sum(c["cases"]).alias("sum_cases"), F.sum(c["deaths"]).alias("sum_deaths"))


def stream_monthly_country_totals(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, target: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Maintain monthly totals of every code in ``target``, upserted by (year, code, month)."""
    agg = monthly_totals_stream(report_stream(spark, landing_dir, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, target, ["year", CODE, "month"], ["year"])

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _start_available(spark, writer, "monthly_country_totals")


def comparison_stream(stream: DataFrame, prefixes: dict[str, str] | None = None) -> DataFrame:
    """Running Europe GBR-NLD monthly totals per (year, month); a code's columns stay NULL until it reports."""
    prefixes = dict(prefixes or DEFAULT_PAIR)
    europe = stream.where(F.col("continent_exp") == "Europe").where(F.col(CODE).isin(list(prefixes)))
    c = cleaned_record_columns(europe)
    aggs = []
    for code, p in prefixes.items():
        hit = F.col(CODE) == F.lit(code)
        aggs.append(F.sum(F.when(hit, c["cases"])).alias(f"{p}_cases"))
        aggs.append(F.sum(F.when(hit, c["deaths"])).alias(f"{p}_death"))
    return europe.groupBy(c["year"].alias("year"), c["month"].alias("month")).agg(*aggs)


def stream_compare_gbr_nld(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, target: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep the GBR-NLD comparison current in ``target``, upserted by (year, month).

    A month enters the target once both codes have reported it; no row is dropped
    for arriving late, as the totals live in the state store without a watermark.
    """
    agg = comparison_stream(report_stream(spark, landing_dir, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        both = batch.where(F.col("gb_cases").isNotNull() & F.col("nl_cases").isNotNull())
        upsert_partitions(both, target, ["year", "month"], ["year"])

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _start_available(spark, writer, "compare_gbr_nld")


def stream_latest_per_area_day(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, target: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep the current record per (area_code, date_rep) in ``target``, upserted by key.

    The record with the latest load_date stays (ties: larger record id), so a record
    arriving late with an older load_date never replaces a newer one. The target itself
    says what is current; the stream keeps no state but the files it has read.
    """
    keys, latest_by = ["area_code", "date_rep"], ["load_date", "record_id"]
    columns = [*keys, "record_id", "cases", "deaths", "load_date"]
    stream = report_stream(spark, landing_dir, max_files_per_trigger).select(*columns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch, keys, latest_by).withColumn("rep_month", F.date_format("date_rep", "yyyy-MM"))
        upsert_partitions(latest, target, keys, ["rep_month"], latest_by)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _start_available(spark, writer, "latest_per_area_day")


def stream_dedupe_records(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    batch_size: int = DEFAULT_BATCH_SIZE,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Append each record once to ``output``, dropping repeats that arrive later.

    Seen record ids are kept in the state store (in the checkpoint), across
    micro-batches and restarts. By default every id is remembered for good, which
    is exact. With ``watermark_delay`` (for example ``"30 days"``) an id is
    forgotten once the stream's load times have moved that far past its
    ``load_date``; copies share their record's ``load_date``, so this bounds the
    state while still catching every copy that lands within the delay.
    """
    stream = report_stream(spark, landing_dir, max_files_per_trigger)
    if watermark_delay:
        stream = stream.withWatermark("load_date", watermark_delay).dropDuplicatesWithinWatermark(["record_id"])
    else:
        stream = stream.dropDuplicates(["record_id"])
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("maxRecordsPerFile", file_ceiling(batch_size))
        .option("path", output)
    )
    return _start_available(spark, writer, "dedupe_records")


def stream_ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> StreamingQuery:
    """Copy the rows of each newly landed file, unchanged, into the raw dataset ``output``.

    Files already processed are recorded in the checkpoint, so a restart neither
    reads a file twice nor misses one; the file sink commits each batch once.
    """
    stream = report_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("maxRecordsPerFile", file_ceiling(batch_size))
        .option("path", output)
    )
    return _start_available(spark, writer, "ingest_new_files")


def stream_filter_region(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output: str,
    column: str = "continent_exp",
    value: str = "Europe",
    max_files_per_trigger: int = FILES_PER_BATCH,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> StreamingQuery:
    """Append the landed rows whose ``column`` equals ``value`` exactly, all columns, to ``output``.

    The streaming form of the Europe filter: the predicate reaches the file scan,
    the file sink commits each micro-batch once, and the checkpoint records which
    files were read.
    """
    stream = report_stream(spark, landing_dir, max_files_per_trigger).where(F.col(column) == F.lit(value))
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("maxRecordsPerFile", file_ceiling(batch_size))
        .option("path", output)
    )
    return _start_available(spark, writer, "filter_region")


def stream_validate_quarantine(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    registry: DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Route streamed rows to a clean table or, with their reasons, to a quarantine table.

    Each micro-batch is written to a folder named by its batch id, overwriting
    that folder, so a batch replayed after a failure replaces its own earlier
    attempt instead of adding to it.
    """
    stream = report_stream(spark, landing_dir, max_files_per_trigger)
    flagged = flag_rule_breaks(stream, registry)

    def route(batch: DataFrame, batch_id: int) -> None:
        shared_root(batch.sparkSession)
        batch = batch.checkpoint()
        ok = F.size("reasons") == 0
        write_parquet(batch.where(ok).drop("reasons"), f"{clean_dir}/batch_id={batch_id}")
        write_parquet(batch.where(~ok), f"{quarantine_dir}/batch_id={batch_id}")

    writer = flagged.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(route)
    return _start_available(spark, writer, "validate_quarantine")


def daily_totals_with_watermark(stream: DataFrame, delay: str = "14 days") -> DataFrame:
    """Daily totals per code over report dates, dropping rows later than the watermark.

    The event time is the report date (midnight UTC). A day's totals are emitted
    once the watermark (latest report date seen minus ``delay``) passes its end;
    rows for days already past the watermark are dropped.
    """
    event = F.timestamp_seconds(day_number("date_rep").cast("long") * F.lit(86400))
    valid = stream.where(F.col("date_rep").isNotNull() & F.col(CODE).isNotNull() & (F.col(CODE) != ""))
    timed = valid.withColumn("event_time", event).withWatermark("event_time", delay)
    agg = timed.groupBy(F.window("event_time", "1 day"), CODE).agg(
        F.sum(F.coalesce("cases", F.lit(0).cast("long"))).alias("cases"),
        F.sum(F.coalesce("deaths", F.lit(0).cast("long"))).alias("deaths"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        CODE,
        F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("date_rep"),
        "cases",
        "deaths",
        "rows",
    )


def stream_daily_totals_watermark(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output: str,
    delay: str = "14 days",
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append finished daily totals per code to ``output``; too-late rows are dropped."""
    agg = daily_totals_with_watermark(report_stream(spark, landing_dir, max_files_per_trigger), delay)
    writer = (
        agg.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output)
    )
    return _start_available(spark, writer, "daily_totals_watermark")


# Schemas of the upserted targets; partition columns are read back with these types.
MONTHLY_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField(CODE, T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("sum_cases", T.LongType()),
        T.StructField("sum_deaths", T.LongType()),
    ]
)
COMPARISON_TARGET_SCHEMA = T.StructType(
    [T.StructField("year", T.LongType()), T.StructField("month", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("gb_cases", "gb_death", "nl_cases", "nl_death")]
)
LATEST_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("date_rep", T.DateType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("load_date", T.TimestampType()),
        T.StructField("rep_month", T.StringType()),
    ]
)


def read_upserted(spark: SparkSession, target: str, schema: T.StructType, columns: Sequence[str] | None = None):
    """Rows of an upserted target under its declared schema (partition values keep their text).

    A target that no batch has written to yet reads as an empty table.
    """
    df = spark.read.schema(schema).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], schema)
    return df.select(*(columns or schema.fieldNames()))

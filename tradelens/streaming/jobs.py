"""Streaming versions of the monthly trend, KPI record, late-line alerts, overdue exports and workbook ingest.

Every job writes through a checkpoint folder, so a stopped job restarted with
the same folders resumes from the last committed micro-batch. Sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writes keyed by the
batch id: each attempt at a batch writes a fresh ``batch_id=<n>/v=<id>``
folder and readers take one finished version per batch, so a replayed batch
never counts twice, a half-written one never counts and nothing is deleted. No watermark is used:
rows for long-past months must still count, so no state is ever dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.calendar import full_year, month_index, period_key
from tradelens.functions.missing import clean_lines
from tradelens.functions.tariff import DISTILLED, FERMENTED, tariff_category
from tradelens.operators.measures import ops_count, value_sum, with_year_category
from tradelens.operators.metrics import kpi_from_parts
from tradelens.operators.quality import period_from_index
from tradelens.session import finished_writes, path_exists
from tradelens.sources import xlsx


def _run(writer, trigger_once: bool) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        q.awaitTermination()
    return q


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}/v={uuid.uuid4().hex}"


def _finished(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of one finished attempt per batch written under ``root``.

    A batch may have several attempts after a restart. Finished ones hold the
    same rows, so any of them stands for the batch; unfinished ones never do.
    """
    return {int(path.rsplit("batch_id=", 1)[1].split("/")[0]): path
            for path in finished_writes(spark, f"{root.rstrip('/')}/batch_id=*/v=*")}


def _committed(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of every finished batch under ``root``, or of those before a given one."""
    paths = [path for batch_id, path in _finished(spark, root).items() if before is None or batch_id < before]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest finished batch under ``root``, or of the newest before a given one."""
    paths = {batch_id: path for batch_id, path in _finished(spark, root).items() if before is None or batch_id < before}
    return spark.read.schema(schema).parquet(paths[max(paths)]) if paths else spark.createDataFrame([], schema)


# ---- monthly trend: state-store aggregation, complete snapshots ----

TREND_SCHEMA = "year int, month int, category string, value double, ops bigint, weight double, period string"


def start_monthly_trend(lines_stream: DataFrame, store_dir: str, checkpoint_dir: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """Keep (year, month, category) sums in the state store; write each batch's full result.

    The state holds one row per calendar month and category, so it stays small
    however many rows arrive; every committed batch leaves a complete snapshot.
    """
    c = with_year_category(lines_stream).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    agg = c.groupBy("year", "month", "category").agg(
        value_sum("fob_usd").alias("value"), ops_count("doc_no").alias("ops"), value_sum("weight_kg").alias("weight"))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("year").cast("int"), F.col("month").cast("int"), "category", "value", "ops",
                           "weight", period_key("year", "month").alias("period"))
        out.write.parquet(_batch_path(store_dir, batch_id))

    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def read_monthly_trend(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest committed snapshot."""
    return _latest(spark, store_dir, TREND_SCHEMA)


# ---- KPI record: running sums plus an exact member set ----

SUMS_SCHEMA = ("total double, total_ops bigint, fermented double, distilled double, first_period string, "
               "last_period string, n_paises bigint, n_importadores bigint")
MEMBERS_SCHEMA = "kind string, member string"


def _new_members(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Countries and importers of the batch that no earlier batch had."""
    members = batch.select(F.explode(F.array(
        F.struct(F.lit("country").alias("kind"), F.col("origin_country").alias("member")),
        F.struct(F.lit("importer").alias("kind"), F.col("importer").alias("member")))).alias("m")).select("m.*")
    return members.where(F.col("member").isNotNull()).distinct().join(known, ["kind", "member"], "left_anti")


def start_kpi_summary(lines_stream: DataFrame, store_dir: str, checkpoint_dir: str,
                      trigger_once: bool = True) -> StreamingQuery:
    """Keep the headline record current: every batch stores the record of all lines so far.

    A batch adds its own sums and its new countries and importers to the state
    that the batch before it left, and writes the record last. Distinct counts
    stay exact because each member is stored once, by the batch it came with.
    """
    spark = lines_stream.sparkSession
    members_dir, sums_dir, record_dir = (f"{store_dir}/{name}" for name in ("members", "sums", "record"))

    def write(batch: DataFrame, batch_id: int) -> None:
        c = clean_lines(batch).withColumns({
            "category": tariff_category("tariff_code"),
            "period": period_key(full_year("year_raw"), F.col("month"))})
        new_members = _batch_path(members_dir, batch_id)
        _new_members(c, _committed(spark, members_dir, MEMBERS_SCHEMA, before=batch_id)).write.parquet(new_members)
        members = spark.read.schema(MEMBERS_SCHEMA).parquet(new_members).agg(
            F.count(F.when(F.col("kind") == "country", 1)).alias("n_paises"),
            F.count(F.when(F.col("kind") == "importer", 1)).alias("n_importadores"))
        added = c.agg(
            F.sum("fob_usd").alias("total"), F.count(F.lit(1)).alias("total_ops"),
            F.sum(F.when(F.col("category") == FERMENTED, F.col("fob_usd"))).alias("fermented"),
            F.sum(F.when(F.col("category") == DISTILLED, F.col("fob_usd"))).alias("distilled"),
            F.min("period").alias("first_period"), F.max("period").alias("last_period"))
        added = added.select("*", members.select("n_paises").scalar().alias("n_paises"),
                             members.select("n_importadores").scalar().alias("n_importadores"))
        sums = _latest(spark, sums_dir, SUMS_SCHEMA, before=batch_id).unionByName(added).agg(
            *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in (
                ("total", "double"), ("total_ops", "bigint"), ("fermented", "double"), ("distilled", "double"))],
            F.min("first_period").alias("first_period"), F.max("last_period").alias("last_period"),
            F.sum("n_paises").alias("n_paises"), F.sum("n_importadores").alias("n_importadores"))
        path = _batch_path(sums_dir, batch_id)
        sums.write.parquet(path)
        kpi_from_parts(spark.read.schema(SUMS_SCHEMA).parquet(path)).write.parquet(_batch_path(record_dir, batch_id))

    writer = lines_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def read_kpi_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored record of the latest finished batch; the record of no lines before the first one."""
    if finished := _finished(spark, f"{store_dir}/record"):
        return spark.read.parquet(finished[max(finished)])
    return kpi_from_parts(spark.createDataFrame([(0.0, 0, 0.0, 0.0, None, None, 0, 0)], SUMS_SCHEMA))


# ---- late-line alerts: stream-static join, exactly-once file sink ----

ALERT_SCHEMA = "export_id bigint, row_no int, period string, period_from date, months_late int"


def start_late_line_alerts(lines_stream: DataFrame, exports: DataFrame, alerts_dir: str, checkpoint_dir: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Emit one alert per late sheet row; copies arriving later are dropped by streaming dedup.

    The dedup state holds only keys of late rows. The exports table is joined
    as a static side, re-read every micro-batch.
    """
    c = lines_stream.select("export_id", "row_no", full_year("year_raw").alias("year"), "month") \
        .where(F.col("year").isNotNull() & F.col("month").isNotNull()) \
        .withColumn("m_idx", month_index("year", "month"))
    late = c.join(period_from_index(exports), "export_id").where(F.col("m_idx") < F.col("from_idx"))
    alerts = late.dropDuplicates(["export_id", "row_no"]).select(
        "export_id", "row_no", period_key("year", "month").alias("period"), "period_from",
        (F.col("from_idx") - F.col("m_idx")).cast("int").alias("months_late"))
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", alerts_dir).option("checkpointLocation", checkpoint_dir))
    return _run(writer, trigger_once)


def read_late_line_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    if not path_exists(spark, alerts_dir):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_dir)


# ---- overdue exports: deliveries per month so far, each alert once ----

DELIVERIES_SCHEMA = "month int, first_at timestamp, last_at timestamp"
OVERDUE_SCHEMA = "period string, due_at timestamp"


def start_overdue_exports(exports_stream: DataFrame, store_dir: str, checkpoint_dir: str, days: int = 60,
                          trigger_once: bool = True) -> StreamingQuery:
    """Alert once for every month that no primary export covers within ``days`` after its end.

    Exports arrive in the order in which they were made; those of the same moment
    belong in one batch. The latest primary one tells the time, so a month that nobody
    delivers is noticed with the next export. Months are expected from the
    earliest covered one on. A batch adds its deliveries to those that the batch before
    left, one row per month, and stores the alerts that no earlier batch raised.
    """
    spark = exports_stream.sparkSession
    deliveries_dir, alerts_dir = f"{store_dir}/deliveries", f"{store_dir}/alerts"
    start, end = (month_index(F.year(c), F.month(c)) - 1 for c in ("period_from", "period_to"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # An export that covers no month still tells the time, under a null month.
        arrived = batch.where("role = 'primary'").select(
            F.explode_outer(F.when(start <= end, F.sequence(start, end))).alias("month"),
            F.col("exported_at").alias("first_at"), F.col("exported_at").alias("last_at"))
        path = _batch_path(deliveries_dir, batch_id)
        _latest(spark, deliveries_dir, DELIVERIES_SCHEMA, before=batch_id).unionByName(arrived).groupBy("month").agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).write.parquet(path)
        deliveries = spark.read.schema(DELIVERIES_SCHEMA).parquet(path)
        now = deliveries.agg(F.min("month").alias("earliest"), F.max("last_at").alias("now"))
        this_month = month_index(F.year("now"), F.month("now"))
        next_month = F.make_date(F.floor((F.col("month") + 1) / 12).cast("int"), (F.col("month") + 1) % 12 + 1, F.lit(1))
        expected = now.where("earliest is not null").select("now", F.explode(F.sequence("earliest", F.greatest("earliest", this_month))).alias("month")).select(
            "*", F.timestamp_seconds((F.unix_date(next_month) + days) * 86400).alias("due_at"))
        overdue = expected.where("due_at <= now").join(deliveries.where("month is not null"), "month", "left").where(
            "first_at is null or first_at > due_at").select(
            period_key(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1).alias("period"), "due_at")
        overdue.join(_committed(spark, alerts_dir, OVERDUE_SCHEMA, before=batch_id), "period", "left_anti").write.parquet(
            _batch_path(alerts_dir, batch_id))

    writer = exports_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def read_overdue_exports(spark: SparkSession, store_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return _committed(spark, f"{store_dir}/alerts", OVERDUE_SCHEMA)


OVERDUE_EXPORTS_SQL = """WITH p AS (SELECT exported_at AT TIME ZONE 'UTC' AS made, period_from, period_to FROM exports WHERE role = 'primary'),
m AS (SELECT unnest(generate_series((SELECT MIN(period_from) FROM p WHERE period_from <= period_to), (SELECT MAX(made) FROM p), INTERVAL 1 MONTH)) AS month),
d AS (SELECT month, month + INTERVAL 1 MONTH + INTERVAL 60 DAY AS due_at FROM m)
SELECT strftime(month, '%Y-%m') AS period, due_at FROM d
WHERE due_at <= (SELECT MAX(made) FROM p)
  AND NOT EXISTS (SELECT 1 FROM p WHERE made <= due_at AND month BETWEEN period_from AND period_to)"""


# ---- workbook ingest: decode per batch, each export once ----

QUARANTINE_SCHEMA = "export_id bigint, file_name string, reason string"


def start_workbook_ingest(workbook_stream: DataFrame, store_dir: str, checkpoint_dir: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Decode arriving workbooks; append accepted rows and quarantine refused files.

    A workbook whose export id was already ingested by an earlier batch is
    skipped, so a file delivered twice still counts once. A refused one may come
    again: a corrected file under its id is read like a new one.
    """
    spark = workbook_stream.sparkSession
    lines_dir, quarantine_dir, seen_dir = (f"{store_dir}/{name}" for name in ("lines", "quarantine", "seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = _committed(spark, seen_dir, "export_id bigint", before=batch_id)
        fresh = batch.join(seen, "export_id", "left_anti").dropDuplicates(["export_id"])
        decoded = xlsx.decode_workbooks(fresh).persist()
        xlsx.workbook_rows(decoded).write.parquet(_batch_path(lines_dir, batch_id))
        xlsx.quarantine(decoded).write.parquet(_batch_path(quarantine_dir, batch_id))
        xlsx.workbook_check(decoded).where(~F.col("status").isin(*xlsx.REFUSED)).select("export_id").write.parquet(_batch_path(seen_dir, batch_id))
        decoded.unpersist()

    writer = workbook_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _run(writer, trigger_once)


def read_ingested_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    return _committed(spark, f"{store_dir}/lines", "export_id bigint, " + xlsx.DATA_SCHEMA)


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return _committed(spark, f"{store_dir}/quarantine", QUARANTINE_SCHEMA)

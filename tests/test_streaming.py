"""Streaming jobs: rows arriving in several batches, with a stop and restart, end equal to batch results."""

import glob
import os
import shutil
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_views
from tradelens.operators import metrics, quality
from tradelens.sources.tables import EXPORTS, SCHEMAS, lines, read_table
from tradelens.streaming import jobs as streams
from tradelens.streaming.sources import parquet_stream


def land(df, folder, parts):
    """Write ``df`` split into ``parts`` files arriving in a landing folder, oldest months last."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64("export_id", "row_no")) % parts)
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part-{p}"))


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    root = tempfile.mkdtemp(prefix="landing-")
    src = lines(spark, small_dir)
    land(src, root, 4)
    return root


def run_in_two_goes(spark, start, landed, **kw):
    """Process two landing parts, stop, then restart on all four with the same checkpoint."""
    work = tempfile.mkdtemp(prefix="stream-")
    first = os.path.join(work, "in")
    os.makedirs(first)
    for p in range(2):
        os.symlink(os.path.join(landed, f"part-{p}"), os.path.join(first, f"part-{p}"))
    ckpt, store = os.path.join(work, "ckpt"), os.path.join(work, "store")
    schema = spark.read.parquet(landed + "/part-0").schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(first + "/*")

    start(stream(), store, ckpt, **kw)
    for p in range(2, 4):
        os.symlink(os.path.join(landed, f"part-{p}"), os.path.join(first, f"part-{p}"))
    start(stream(), store, ckpt, **kw)
    # A third start with nothing new must change nothing.
    start(stream(), store, ckpt, **kw)
    return store


def test_monthly_trend_stream(spark, small_dir, landed):
    store = run_in_two_goes(spark, streams.start_monthly_trend, landed)
    assert_same_rows(streams.read_monthly_trend(spark, store), duck_views(small_dir), metrics.MONTHLY_TREND_SQL)


def leave_unfinished_attempts(spark, root):
    """Attempts that stopped half-way: some rows, but no completion marker; they sort before and after the finished ones."""
    for batch in glob.glob(os.path.join(root, "batch_id=*")) + [os.path.join(root, "batch_id=99")]:
        for name in ("v=0", "v=z"):
            source = glob.glob(os.path.join(root, "batch_id=*", "v=*", "*.parquet"))[0]
            os.makedirs(os.path.join(batch, name))
            shutil.copy(source, os.path.join(batch, name))


def test_unfinished_attempts_do_not_count(spark, small_dir, landed):
    store = run_in_two_goes(spark, streams.start_monthly_trend, landed)
    leave_unfinished_attempts(spark, store)
    assert_same_rows(streams.read_monthly_trend(spark, store), duck_views(small_dir), metrics.MONTHLY_TREND_SQL)


def test_kpi_stream(spark, small_dir, landed):
    def start(stream, store, ckpt):
        query = streams.start_kpi_summary(stream, store, ckpt)
        for name in ("sums", "members", "record"):
            if not os.path.isdir(os.path.join(store, name, "batch_id=99")):
                leave_unfinished_attempts(spark, os.path.join(store, name))
        return query

    store = run_in_two_goes(spark, start, landed)
    assert_same_rows(streams.read_kpi_summary(spark, store), duck_views(small_dir), metrics.KPI_SUMMARY_SQL)


def test_late_alerts_stream(spark, small_dir, landed):
    exports = read_table(spark, small_dir, EXPORTS)

    def start(stream, store, ckpt):
        return streams.start_late_line_alerts(stream, exports, store, ckpt)

    store = run_in_two_goes(spark, start, landed)
    assert_same_rows(streams.read_late_line_alerts(spark, store), duck_views(small_dir),
                     quality.LATE_LINES_REPORT_SQL)


def test_overdue_exports_alert_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        work = tempfile.mkdtemp(prefix="overdue-")
        exports = read_table(spark, folder, EXPORTS).orderBy("exported_at").collect()
        seen = set()
        for number, start in enumerate(range(0, len(exports), 10)):
            spark.createDataFrame(exports[start:start + 10], SCHEMAS[EXPORTS]).coalesce(1).write.parquet(f"{work}/in/part-{number}")
            # Every start resumes after the one before.
            streams.start_overdue_exports(parquet_stream(spark, f"{work}/in/*", schema=SCHEMAS[EXPORTS]), f"{work}/store", f"{work}/checkpoint")
            alerts = {r.period for r in streams.read_overdue_exports(spark, f"{work}/store").collect()}
            assert seen <= alerts
            seen = alerts
        assert_same_rows(streams.read_overdue_exports(spark, f"{work}/store"), duck_views(folder), streams.OVERDUE_EXPORTS_SQL)


def test_months_nobody_delivers_are_overdue(spark):
    def export(number, role, first, last, made):
        return number, "", role, "", date(*first, 1), date(*last, 1), datetime(*made), True, None

    rows = [export(1, "primary", (2024, 1), (2024, 1), (2024, 2, 10)), export(2, "secondary", (2024, 2), (2024, 3), (2024, 4, 1)),
            export(3, "primary", (2024, 4), (2024, 4), (2024, 5, 31)), export(4, "primary", (2024, 3), (2024, 3), (2024, 7, 1)),
            export(5, "primary", (2024, 1), (2024, 1), (2024, 7, 2))]
    work = tempfile.mkdtemp(prefix="overdue-")
    spark.createDataFrame(rows, SCHEMAS[EXPORTS]).write.parquet(f"{work}/in")
    streams.start_overdue_exports(parquet_stream(spark, f"{work}/in", schema=SCHEMAS[EXPORTS]), f"{work}/store", f"{work}/checkpoint")
    got = sorted((r.period, r.due_at.isoformat()) for r in streams.read_overdue_exports(spark, f"{work}/store").collect())
    assert got == [("2024-02", "2024-04-30T00:00:00"), ("2024-03", "2024-05-31T00:00:00")]


def test_stream_over_single_file_table(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    src = parquet_stream(spark, os.path.join(small_dir, "customs_lines.parquet"))
    streams.start_monthly_trend(src, work + "/store", work + "/ckpt")
    assert_same_rows(streams.read_monthly_trend(spark, work + "/store"), duck_views(small_dir),
                     metrics.MONTHLY_TREND_SQL)

"""Streams over small made-up arrivals: dedupe across batches, late rows, restarts."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewise.sources.csv import write_delimited
from tablewise.streaming import transfers as ts
from tablewise.streaming import words
from tablewise.workspace import new_work_dir

DDL = "txn_id bigint, ts timestamp_ntz, type string, amount double, isFraud int"
T0 = dt.datetime(2026, 3, 10, 12, 30)


def _deliver(spark, rows, incoming, name):
    staged = write_delimited(spark.createDataFrame(rows, DDL).coalesce(1), new_work_dir(spark, "stage"))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staged)
    fs = src.getFileSystem(conf)
    for st in fs.listStatus(src):
        if st.getPath().getName().startswith("part-"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{incoming}/{name}.csv"))


def test_pipeline_dedupes_counts_late_rows_and_restarts(spark):
    schema = spark.createDataFrame([], DDL).schema
    work = new_work_dir(spark, "stream-test")
    incoming = f"{work}/in"
    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(incoming).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(incoming))
    model = ts.ScoringModel(-1.0, {"amount": 0.5})
    batches = [
        [(1, T0, "A", 1.0, 0), (2, T0 + dt.timedelta(hours=1), "A", 2.0, 1), (2, T0 + dt.timedelta(hours=1), "A", 2.0, 1)],
        [(1, T0, "A", 1.0, 0), (3, T0 - dt.timedelta(days=9), "B", None, 0), (4, T0 + dt.timedelta(days=20), None, 4.0, 1)],
        [(3, T0 - dt.timedelta(days=9), "B", None, 0), (5, T0, "A", 3.0, 1)],
    ]
    for i, rows in enumerate(batches):
        _deliver(spark, rows, incoming, f"batch{i}")
        ts.start_transfer_pipeline(
            spark, incoming, schema, f"{work}/target", f"{work}/quarantine", f"{work}/ck",
            hourly_dir=f"{work}/hourly", scores_dir=f"{work}/scores", model=model,
        ).awaitTermination()
    target = sorted(tuple(r) for r in ts.ingested_transfers(spark, f"{work}/target", schema).collect())
    assert [r[0] for r in target] == [1, 2, 3, 4, 5]
    hourly = {(r["hour"], r["type"]): (r["transactions"], r["frauds"], r["amount_total"])
              for r in ts.hourly_totals(spark, f"{work}/hourly").collect()}
    assert hourly[(dt.datetime(2026, 3, 10, 12), "A")] == (2, 1, 4.0)
    assert hourly[(dt.datetime(2026, 3, 10, 13), "A")] == (1, 1, 2.0)
    assert hourly[(dt.datetime(2026, 3, 1, 12), "B")] == (1, 0, None)
    assert hourly[(dt.datetime(2026, 3, 30, 12), None)] == (1, 1, 4.0)
    scores = {r["txn_id"]: r["probability"] for r in ts.transfer_scores(spark, f"{work}/scores").collect()}
    assert sorted(scores) == [1, 2, 3, 4, 5] and scores[3] is None
    assert abs(scores[5] - 1 / (1 + 2.718281828459045 ** -0.5)) < 1e-12


def test_pipeline_quarantines_rows_that_do_not_fit(spark):
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "txn_id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "ts", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
        {"name": "type", "type": "string", "nullable": True, "metadata": {}},
        {"name": "amount", "type": "double", "nullable": True, "metadata": {}},
        {"name": "isFraud", "type": "integer", "nullable": True, "metadata": {}}]})
    work = new_work_dir(spark, "stream-bad")
    incoming = f"{work}/in"
    # A made-up file with one row whose amount is not a number.
    text = ["txn_id,ts,type,amount,isFraud", "1,2026-03-10T12:30:00.000000,A,1.5,0", "2,2026-03-10T12:31:00.000000,A,abc,0"]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(incoming)
    ts.start_transfer_pipeline(spark, incoming, schema, f"{work}/target", f"{work}/quarantine", f"{work}/ck").awaitTermination()
    assert [r["txn_id"] for r in ts.ingested_transfers(spark, f"{work}/target", schema).collect()] == [1]
    bad = ts.quarantined_rows(spark, f"{work}/quarantine", schema).collect()
    assert len(bad) == 1 and "abc" in bad[0][ts.CORRUPT]


def test_word_count_stream_resumes_without_recounting(spark):
    work = new_work_dir(spark, "words")
    incoming = f"{work}/in"
    spark.createDataFrame([("a b a",), ("Awesome awesome\r",)], "value string").coalesce(1).write.text(incoming)
    words.start_word_count(spark, incoming, f"{work}/out", f"{work}/ck").awaitTermination()
    words.start_word_count(spark, incoming, f"{work}/out", f"{work}/ck").awaitTermination()
    spark.createDataFrame([("b  c",)], "value string").coalesce(1).write.mode("append").text(incoming)
    words.start_word_count(spark, incoming, f"{work}/out", f"{work}/ck").awaitTermination()
    got = {r["word"]: r["count"] for r in words.word_totals(spark, f"{work}/out").collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "Awesome": 1, "awesome": 1}


def test_repeated_batch_lands_once_whatever_a_stop_left_behind(spark):
    schema = spark.createDataFrame([], DDL).schema
    work = new_work_dir(spark, "replay")
    batch = ts.TransferBatch(schema, f"{work}/target", f"{work}/bad", f"{work}/hourly", f"{work}/scores", ts.ScoringModel(0.0, {"amount": 1.0}))
    rows = spark.createDataFrame([(1, T0, "A", 1.0, 0), (2, T0, "A", 2.0, 1)], DDL).withColumn(ts.CORRUPT, F.lit(None).cast("string"))
    assert ts.ingested_transfers(spark, batch.target_dir, schema).count() == 0
    assert ts.hourly_totals(spark, batch.hourly_dir).count() == 0
    # Data files of a try that stopped before its marker was written.
    left = rows.drop(ts.CORRUPT).withColumn("ts_date", F.to_date("ts"))
    no_marker = spark.sparkContext._jsc.hadoopConfiguration()
    no_marker.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        left.write.partitionBy("ts_date").parquet(f"{batch.target_dir}/batch_id=0/attempt=stopped")
    finally:
        no_marker.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    for _ in range(2):
        batch(rows, 0)
    batch(rows, 1)
    assert sorted(r["txn_id"] for r in ts.ingested_transfers(spark, batch.target_dir, schema).collect()) == [1, 2]
    assert [r["transactions"] for r in ts.hourly_totals(spark, batch.hourly_dir).collect()] == [2]
    assert sorted(r["txn_id"] for r in ts.transfer_scores(spark, batch.scores_dir).collect()) == [1, 2]


def test_word_count_reads_folders_that_arrive_whole(spark):
    work = new_work_dir(spark, "word-folders")
    for i, line in enumerate(["a b a", "b c"]):
        spark.createDataFrame([(line, f"f{i}")], "value string, k string").write.partitionBy("k").text(f"{work}/in/arrival{i}")
        words.start_word_count(spark, f"{work}/in", f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    assert {tuple(r) for r in words.word_totals(spark, f"{work}/counts").collect()} == {("a", 2), ("b", 2), ("c", 1)}


def test_rows_of_a_date_land_in_one_file_per_batch(spark):
    schema = spark.createDataFrame([], DDL).schema
    batch = ts.TransferBatch(schema, *[new_work_dir(spark, f"few-files-{name}") for name in ("target", "bad")])
    rows = [(i, T0 + dt.timedelta(days=i % 3), "A", 1.0, 0) for i in range(300)]
    batch(spark.createDataFrame(rows, DDL).withColumn(ts.CORRUPT, F.lit(None).cast("string")), 0)
    stored = ts.ingested_transfers(spark, batch.target_dir, schema)
    assert stored.count() == 300
    assert stored.select(F.input_file_name()).distinct().count() == 3

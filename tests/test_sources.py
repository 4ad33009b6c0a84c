"""Readers and writers with edge-case rows: blanks, quotes, commas, nulls, microseconds."""

import datetime as dt
from pyspark.sql.types import StructType
from tablewise.plans.premises import NESTED_SCHEMA, flatten_nested_registry
from tablewise.sources.csv import (
    load_schema,
    read_csv_inferred,
    read_csv_pinned,
    read_csv_raw,
    schema_from_json,
    schema_to_json,
    store_schema,
    write_delimited,
)
from tablewise.sources import text
from tablewise.sources.json import read_json_records, write_json_records
from tablewise.sources.text import read_text_lines
from tablewise.workspace import new_work_dir

EDGE_ROWS = [
    (1, " lead", "trail ", "Peña, Inc.", 'say "hi"', dt.datetime(2026, 3, 1, 0, 0, 0, 123456), 0.1 + 0.2),
    (2, None, "", "O'Brien", "x", dt.datetime(2026, 3, 31, 23, 59, 59, 999999), -1e-300),
    (3, "CASH_IN ", "cash_in", None, None, None, None),
]
EDGE_DDL = "id bigint, a string, b string, c string, d string, t timestamp_ntz, x double"


def test_csv_round_trip_is_lossless(spark):
    df = spark.createDataFrame(EDGE_ROWS, EDGE_DDL)
    path = write_delimited(df, new_work_dir(spark, "edge-csv"))
    back = sorted(tuple(r) for r in read_csv_pinned(spark, path, df.schema).collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in EDGE_ROWS)
    assert back == want


def test_csv_inferred_and_raw_reads(spark):
    df = spark.createDataFrame([(3000000001, 1, "A, B", "8/10/1976"), (3000000002, 2, "C", None)],
                               "id bigint, authorId int, title string, releaseDate string")
    path = write_delimited(df.coalesce(1), new_work_dir(spark, "books-csv"))
    inferred = read_csv_inferred(spark, path)
    assert inferred.dtypes == [("id", "bigint"), ("authorId", "int"), ("title", "string"), ("releaseDate", "string")]
    raw = read_csv_raw(spark, path).collect()
    assert len(raw) == 3 and ("id", "authorId", "title", "releaseDate") in [tuple(r) for r in raw]


def test_schema_json_round_trip_and_pinned_read(spark):
    schema = StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": "OBJECTID", "type": "long", "nullable": True, "metadata": {}},
            {"name": "NAME", "type": "string", "nullable": True, "metadata": {}},
            {"name": "OPENED", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
        ]}
    )
    assert schema_from_json(schema_to_json(schema)) == schema
    stored = store_schema(spark, schema, new_work_dir(spark, "schema"))
    assert load_schema(spark, stored) == schema
    df = spark.createDataFrame([(1, "Rusty ", dt.datetime(2012, 9, 2)), (2, "bad", None)], schema)
    path = write_delimited(df, new_work_dir(spark, "pinned"))
    back = read_csv_pinned(spark, path, load_schema(spark, stored))
    assert back.schema == schema
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Rusty ", dt.datetime(2012, 9, 2)), (2, "bad", None)]


def test_pinned_read_nulls_unparsable_fields(spark):
    # A made-up batch where one id is not a number.
    path = new_work_dir(spark, "bad-batch")
    spark.createDataFrame([("OBJECTID,NAME",), ("1,A",), ("x,B",)], "value string").coalesce(1).write.text(path)
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "OBJECTID", "type": "long", "nullable": True, "metadata": {}},
        {"name": "NAME", "type": "string", "nullable": True, "metadata": {}}]})
    got = sorted((tuple(r) for r in read_csv_pinned(spark, path, schema).collect()), key=repr)
    assert got == sorted([(1, "A"), (None, "B")], key=repr)


def test_nested_json_flatten_edge_records(spark):
    recs = [
        ("r1", "ds", dt.datetime(2024, 1, 1), ("1", "A", "x", None, "Town", "NC", "27702-3898", "9", "2020-03-05", None,
                                            "1 - Restaurant", "ACTIVE", [35.9, -78.9]), ("Point", [-78.9, 35.9])),
        ("r2", "ds", dt.datetime(2024, 1, 2), ("2", "B", "y", None, "TOWN", None, "27705", None, "2011-04-19",
                                            "2019-01-01", "Food Stand", "CLOSED", [35.0]), None),
        ("r3", "ds", dt.datetime(2024, 1, 3), ("3", "C", "z", None, "t", "NC", None, None, None, None,
                                            "2 - Meat - Market", None, None), None),
    ]
    df = spark.createDataFrame(recs, NESTED_SCHEMA)
    path = write_json_records(df, new_work_dir(spark, "nested-json"))
    flat = flatten_nested_registry(read_json_records(spark, path, NESTED_SCHEMA)).orderBy("datasetId").collect()
    assert [r["type"] for r in flat] == ["Restaurant", None, "Meat"]
    assert [r["geoX"] for r in flat] == [35.9, 35.0, None] and [r["geoY"] for r in flat] == [-78.9, None, None]
    assert [r["id"] for r in flat] == ["NC_Durham_1", None, "NC_Durham_3"]
    assert flat[1]["dateEnd"] == dt.date(2019, 1, 1) and flat[0]["zip"] == "27702-3898"


def test_many_small_text_files_are_read_by_few_tasks(spark, monkeypatch, tmp_path):
    for i in range(300):
        (tmp_path / f"{i}.txt").write_text(f"{i}\nend\n")
    monkeypatch.setattr(text, "TASKS_PER_CORE", 1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        lines = read_text_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert sorted(r["value"] for r in lines.collect()) == sorted([*map(str, range(300)), *["end"] * 300])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_text_lines_drop_line_ends_keep_empty_lines(spark):
    path = new_work_dir(spark, "text")
    spark.createDataFrame([("a b\r",), ("",), ("  c",)], "value string").coalesce(1).write.text(path)
    assert [r["value"] for r in read_text_lines(spark, path).collect()] == ["a b", "", "  c"]


def test_schema_export_stores_loadable_schema(spark, sf01):
    from tablewise.plans.premises import premises_schema_export

    path = new_work_dir(spark, "schema-export")
    rows = premises_schema_export(spark, sf01, path).collect()
    assert load_schema(spark, path).fieldNames() == [r["column"] for r in sorted(rows, key=lambda r: r["position"])]


def test_awkward_texts_land_and_read_back(spark):
    from tablewise.plans.landing import land_and_read_back
    from tablewise.workspace import new_work_dir

    texts = ["two\nlines", "carriage\rreturn", "both\r\n", 'back\\slash "quote"', 'ends \\', '\\"', " blanks ", "a,b", None, "'"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    back = land_and_read_back(df, new_work_dir(spark, "awkward"))
    assert {r["id"]: r["text"] for r in back.collect()} == dict(enumerate(texts))


def test_inferred_schema_is_stored_for_later_reads(spark):
    from tablewise.sources.csv import load_schema, read_csv_inferred, write_delimited
    from tablewise.workspace import new_work_dir

    folder = write_delimited(spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string"), new_work_dir(spark, "inferred"))
    kept = new_work_dir(spark, "schema")
    read = read_csv_inferred(spark, folder, schema_path=kept)
    assert load_schema(spark, kept) == read.schema

"""Food-premise registries from two counties, harmonised into one fifteen-column table.

The flat registry (Wake) is a CSV-shaped table with upper-case headers; the nested one
(Durham) holds JSON records with a ``fields`` struct and a ``geometry`` point. Both are
mapped with a single ``select`` each, cast to the target schema, and stacked.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablewise.functions.columns import array_item, composite_key, split_item
from tablewise.operators.combine import round_robin, union_to_schema
from tablewise.operators.holdout import fit_holdout
from tablewise.operators.profile import partition_profile
from tablewise.operators.roc import exact_auc
from tablewise.sources.csv import schema_to_json, store_schema
from tablewise.tables import read_table
from tablewise.workspace import new_work_dir, stored

log = logging.getLogger(__name__)

HARMONISED = StructType(
    [StructField(n, StringType()) for n in ["datasetId", "name", "address1", "address2", "city", "state", "zip", "tel"]]
    + [StructField("dateStart", DateType()), StructField("dateEnd", DateType()), StructField("type", StringType())]
    + [StructField("geoX", DoubleType()), StructField("geoY", DoubleType())]
    + [StructField("county", StringType()), StructField("id", StringType())]
)

# Column names of the flat registry and the names they take in the clean table.
FLAT_RENAMES = {
    "HSISID": "datasetId",
    "NAME": "name",
    "ADDRESS1": "address1",
    "ADDRESS2": "address2",
    "CITY": "city",
    "STATE": "state",
    "POSTALCODE": "zip",
    "PHONENUMBER": "tel",
    "RESTAURANTOPENDATE": "dateStart",
    "FACILITYTYPE": "type",
    "X": "geoX",
    "Y": "geoY",
}
FLAT_DROPPED = ["OBJECTID", "PERMITID", "GEOCODESTATUS"]

# The nested schema read from JSON; only these fields are parsed.
_FIELDS = StructType(
    [
        StructField(n, StringType())
        for n in [
            "id", "premise_name", "premise_address1", "premise_address2", "premise_city", "premise_state",
            "premise_zip", "premise_phone", "opening_date", "closing_date", "type_description", "status",
        ]
    ]
    + [StructField("geolocation", ArrayType(DoubleType()))]
)
NESTED_SCHEMA = StructType(
    [
        StructField("recordid", StringType()),
        StructField("datasetid", StringType()),
        StructField("record_timestamp", TimestampNTZType()),
        StructField("fields", _FIELDS),
        StructField("geometry", StructType([StructField("type", StringType()),
                                            StructField("coordinates", ArrayType(DoubleType()))])),
    ]
)

def _with_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", composite_key([F.col("state"), F.col("county"), F.col("datasetId")]))


def clean_flat_registry(flat: DataFrame, county: str = "Wake") -> DataFrame:
    """Rename, drop internal columns, tag the county and add ``state_county_datasetId``."""
    out = flat.withColumnsRenamed(FLAT_RENAMES).drop(*FLAT_DROPPED).withColumn("county", F.lit(county))
    return _with_id(out).select(*FLAT_RENAMES.values(), "county", "id")


def flatten_nested_registry(nested: DataFrame, county: str = "Durham") -> DataFrame:
    """Lift nested fields to the harmonised layout.

    ``type`` is the text after the first ``' - '`` of the description; ``geoX`` and
    ``geoY`` are geolocation elements 0 and 1 as stored (the data lists latitude first).
    """
    f = F.col("fields")
    out = nested.select(
        f["id"].alias("datasetId"),
        f["premise_name"].alias("name"),
        f["premise_address1"].alias("address1"),
        f["premise_address2"].alias("address2"),
        f["premise_city"].alias("city"),
        f["premise_state"].alias("state"),
        f["premise_zip"].alias("zip"),
        f["premise_phone"].alias("tel"),
        F.try_to_timestamp(f["opening_date"], F.lit("yyyy-MM-dd")).cast("date").alias("dateStart"),
        F.try_to_timestamp(f["closing_date"], F.lit("yyyy-MM-dd")).cast("date").alias("dateEnd"),
        split_item(f["type_description"], " - ", 1).alias("type"),
        array_item(f["geolocation"], 0).alias("geoX"),
        array_item(f["geolocation"], 1).alias("geoY"),
        F.lit(county).alias("county"),
    )
    return _with_id(out).select(*HARMONISED.fieldNames())


def flat_to_harmonised(flat: DataFrame, county: str = "Wake") -> DataFrame:
    """The flat registry in the harmonised layout (text ids and ZIPs, dates, no end date)."""
    clean = clean_flat_registry(flat, county)
    return clean.withColumn("dateStart", F.to_date("dateStart")).withColumn(
        "dateEnd", F.lit(None).cast("date")
    )


def harmonise(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Both registries cast to the fifteen-column schema and stacked; all rows kept."""
    return union_to_schema([flat_to_harmonised(flat), flatten_nested_registry(nested)], HARMONISED)


def premises_flat_ingest(spark: SparkSession, tables_dir: str, schema_path: str | None = None) -> DataFrame:
    """The cleaned flat registry; its schema is exported as JSON text for later batches.

    The JSON is stored at ``schema_path`` (a new shared folder by default) and logged.
    """
    out = clean_flat_registry(read_table(spark, tables_dir, "premises_flat"))
    stored = store_schema(spark, out.schema, schema_path or new_work_dir(spark, "premises-flat-schema"))
    log.info("clean flat registry schema (stored at %s): %s", stored, schema_to_json(out.schema))
    return out


def premises_schema_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """``(position, column, type, schema_json)`` for the cleaned flat registry; no data read.

    The schema JSON is also stored at ``path`` (a new shared folder by default) so later
    batches can be read under it with ``read_csv_pinned(..., load_schema(spark, path))``.
    """
    schema = clean_flat_registry(read_table(spark, tables_dir, "premises_flat")).schema
    stored = store_schema(spark, schema, path or new_work_dir(spark, "premises-schema"))
    log.info("stored clean flat registry schema at %s", stored)
    text = schema_to_json(schema)
    rows = [(i, f.name, f.dataType.simpleString(), text) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, type string, schema_json string")


def premises_harmonize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat and nested registries in one table with a composite identifier."""
    return harmonise(read_table(spark, tables_dir, "premises_flat"), read_table(spark, tables_dir, "premises_nested"))


def premises_count_by_county_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(county, type, rows)`` over the harmonised registry."""
    return premises_harmonize(spark, tables_dir).groupBy("county", "type").agg(F.count(F.lit(1)).alias("rows"))


def premises_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite ids on two or more harmonised rows, with the number of distinct names."""
    h = premises_harmonize(spark, tables_dir).where(F.col("id").isNotNull())
    return (
        h.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("distinct_names"))
        .where(F.col("rows") >= 2)
    )


def premises_repartition_profile(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Rows per partition after spreading the harmonised registry round-robin."""
    return partition_profile(round_robin(premises_harmonize(spark, tables_dir), partitions))


def premises_nested_geo_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(recordid, lat, lon, swapped)``: is the geometry point the geolocation pair reversed?"""
    n = read_table(spark, tables_dir, "premises_nested")
    geo = F.col("fields.geolocation")
    coords = F.col("geometry.coordinates")
    lat, lon = F.get(geo, 0), F.get(geo, 1)
    swapped = F.coalesce(
        (coords == F.array(lon, lat)) & ~F.coalesce(coords == F.array(lat, lon), F.lit(False)), F.lit(False)
    )
    return n.where(F.col("geometry").isNotNull() & (F.size(geo) == 2)).select(
        "recordid", lat.alias("lat"), lon.alias("lon"), swapped.alias("swapped")
    )


def premises_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot of each nested premise, in the harmonised layout.

    Snapshots are compared while they are aggregated, so a premise with very many of them
    is reduced inside each task.
    """
    nested = read_table(spark, tables_dir, "premises_nested").where(F.col("fields.id").isNotNull())
    latest = F.max_by(F.struct("recordid", "fields"), F.struct("record_timestamp", "recordid")).alias("latest")
    return flatten_nested_registry(nested.groupBy("fields.id").agg(latest).select("latest.*"))


def premises_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed from one snapshot of a premise to the next, one row per text field.

    ``(recordid, datasetId, changed_at, field, old_value, new_value)``.
    """
    nested = read_table(spark, tables_dir, "premises_nested").where(F.col("fields.id").isNotNull())
    texts = [f.name for f in nested.schema["fields"].dataType if f.dataType == StringType() and f.name != "id"]
    order = Window.partitionBy("fields.id").orderBy("record_timestamp", "recordid")
    steps = nested.withColumns({"before": F.lag("fields").over(order), "place": F.row_number().over(order)}).where("place > 1")
    pairs = F.array(
        *(F.struct(F.lit(n).alias("field"), F.col(f"before.{n}").alias("old_value"), F.col(f"fields.{n}").alias("new_value")) for n in texts)
    )
    return steps.select(
        "recordid", F.col("fields.id").alias("datasetId"), F.col("record_timestamp").alias("changed_at"), F.inline(pairs)
    ).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def premises_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long premises of each type stay in business: ``(type, days, at_risk, closed, surviving)``.

    The Kaplan-Meier estimate: a premise that is still open counts as at risk until it was
    last seen. Premises are summed per type and life first, so the windows hold days.
    """
    nested = read_table(spark, tables_dir, "premises_nested")
    seen = nested.groupBy(F.col("fields.id").alias("datasetId")).agg(F.to_date(F.max("record_timestamp")).alias("seen"))
    lives = premises_current(spark, tables_dir).join(seen, "datasetId").select(
        "type", F.datediff(F.coalesce("dateEnd", "seen"), "dateStart").alias("days"), F.col("dateEnd").isNotNull().alias("ended")
    )
    counts = lives.where("days >= 0").groupBy("type", "days").agg(F.count(F.lit(1)).alias("premises"), F.count_if("ended").alias("closed"))
    longer = Window.partitionBy("type").orderBy(F.desc("days"))
    closings = counts.withColumn("at_risk", F.sum("premises").over(longer)).where("closed > 0")
    surviving = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.partitionBy("type").orderBy("days"))
    return closings.select("type", "days", "at_risk", "closed", surviving.alias("surviving"))


def premises_closure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well type, city and location tell closed premises: ``(n_train, n_test, auc)`` held out.

    ``auc`` is null if the training or the test rows are all closed or all open.
    """
    current = stored(premises_current(spark, tables_dir), "current-premises")
    rows = current.select("datasetId", "type", "city", "geoX", "geoY", F.col("dateEnd").isNotNull().cast("int").alias("closed"))
    model, test = fit_holdout(rows, "closed", "datasetId", penalty=0.001, scale=False)
    return exact_auc(model.score(test), "probability", "closed").select(
        F.lit(model.fitted_rows).cast("bigint").alias("n_train"),
        (F.col("positives") + F.col("negatives")).alias("n_test"),
        F.when(F.lit(model.classes == 2), F.col("auc")).alias("auc"),
    )

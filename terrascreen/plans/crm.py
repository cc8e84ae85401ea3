"""CRM export: landed result rows become CRM items, and delivery responses become outcomes.

Import rows arrive as text (``crm_import_rows``), delivery attempts as raw
HTTP responses (``crm_responses``). The jobs classify responses, settle one
outcome per row, summarize batches and counties, build item payloads and
check rows before delivery.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrascreen.functions.text import (
    PLAIN_DECIMAL, county_label, crm_group_title, is_plain_decimal, normalize_county_id,
    python_float_text, state_label,
)
from terrascreen.session import ensure_checkpoint_dir
from terrascreen.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2024, 1, 15)


# ---- responses ---------------------------------------------------------------------

def classify_delivery(responses: DataFrame) -> DataFrame:
    """Success or failure of every delivery response, with the created item id.

    A response succeeds only if its status is 200 and its body is JSON whose
    ``data.create_item`` is a non-empty object. Failure reasons:
    ``no_response`` (no status: the sender raised), ``http_<status>``,
    ``bad_json`` (body missing or not JSON) and ``no_item``.
    """
    # Inside brackets, text after the JSON makes the whole unreadable or a second element.
    body, strict = F.concat(F.lit("["), "body", F.lit("]")), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    responses = responses.withColumn("_read", F.from_json(body, "array<struct<data:struct<create_item:map<string,string>>>>", strict))
    # A body that is JSON, but no object, is read as text.
    parses = F.coalesce(F.size(F.col("_read")), F.size(F.from_json(body, "array<string>", strict))) == 1
    item = F.col("_read")[0]["data"]["create_item"]
    has_item = F.size(item) > 0
    status = F.col("http_status")
    success = F.coalesce((status == 200) & parses & has_item, F.lit(False))
    reason = (
        F.when(success, F.lit(None).cast("string"))
        .when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(~F.coalesce(parses, F.lit(False)), F.lit("bad_json"))
        .otherwise(F.lit("no_item"))
    )
    # Where a key repeats, the last one counts.
    item_id = F.when(success, F.try_element_at(F.map_values(F.map_filter(item, lambda k, _: k == "id")), F.lit(-1)))
    return responses.select(
        "response_id", "row_key", "attempt", "sent_at",
        success.alias("success"), item_id.alias("item_id"), reason.alias("reason"),
    )


def delivery_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_delivery(read_table(spark, base_dir, "crm_responses")).select(
        "response_id", "row_key", "success", "item_id", "reason")


def final_outcomes(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """One outcome per import row from its final attempt.

    The final response has the highest attempt, then the latest ``sent_at``,
    then the highest ``response_id``. Rows never sent get ``never_sent``.
    """
    cls = classify_delivery(responses)
    per_row = cls.groupBy("row_key").agg(
        F.count("*").alias("attempts"),
        F.max_by(F.struct("success", "reason"), F.struct("attempt", "sent_at", "response_id")).alias("_final"),
        F.max(F.col("success").cast("int")).alias("_any"),
    )
    out = rows.select("row_key", "batch_id").join(per_row, "row_key", "left")
    return out.select(
        "row_key", "batch_id",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("_final.success"), F.lit(False)).alias("success"),
        F.coalesce(F.col("_any") == 1, F.lit(False)).alias("ever_succeeded"),
        F.when(F.col("attempts").isNull(), F.lit("never_sent")).otherwise(F.col("_final.reason")).alias("reason"),
    )


def crm_final_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return final_outcomes(read_table(spark, base_dir, "crm_import_rows"), read_table(spark, base_dir, "crm_responses"))


def crm_retry_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with no successful attempt; resends that might duplicate an item are flagged."""
    out = crm_final_outcomes(spark, base_dir).where(~F.col("ever_succeeded"))
    reason = F.coalesce(F.col("reason"), F.lit("never_sent"))
    return out.select(
        "row_key", "batch_id", "attempts", reason.alias("last_reason"),
        (~reason.isin("no_item", "bad_json")).alias("retryable"),
    )


def crm_duplicate_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that created more than one item (a retried delivery must not)."""
    ok = classify_delivery(read_table(spark, base_dir, "crm_responses")).where(F.col("success"))
    dup = ok.groupBy("row_key").agg(
        F.count("*").alias("items"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return dup.where(F.col("items") >= 2)


def county_id_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """County codes of import rows as five-digit text with leading zeros."""
    rows = read_table(spark, base_dir, "crm_import_rows")
    norm = normalize_county_id("county_id")
    return rows.select(
        "row_key", "county_id", norm.alias("county_id_norm"),
        (F.col("county_id").isNull() | (norm != F.col("county_id"))).alias("changed"),
    )


def _pct(succeeded: Column, total: Column) -> Column:
    return F.try_divide(succeeded.cast("double"), total.cast("double")) * F.lit(100.0)


def crm_summary_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery totals per normalized county code."""
    rows = read_table(spark, base_dir, "crm_import_rows")
    out = final_outcomes(rows, read_table(spark, base_dir, "crm_responses")).join(
        rows.select("row_key", normalize_county_id("county_id").alias("county_id_norm")), "row_key"
    )
    agg = out.groupBy("county_id_norm").agg(
        F.count("*").alias("total"), F.count_if(F.col("ever_succeeded")).alias("succeeded"))
    return agg.select(
        "county_id_norm", "total", "succeeded", (F.col("total") - F.col("succeeded")).alias("failed"),
        _pct(F.col("succeeded"), F.col("total")).alias("success_pct"),
    )


@F.pandas_udf(T.StringType())
def _one_decimal(values: pd.Series) -> pd.Series:
    # Python's fixed-point formatting rounds the exact binary value, ties to even.
    return pd.Series([None if pd.isna(v) else f"{float(v):.1f}" for v in values], dtype=object)


def import_summary(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Per batch: total rows, rows that reached the CRM, failures, percentage and label."""
    ok_rows = classify_delivery(responses).where(F.col("success")).select("row_key").distinct()
    flagged = rows.select("row_key", "batch_id").join(
        ok_rows.withColumn("_ok", F.lit(1)), "row_key", "left")
    agg = flagged.groupBy("batch_id").agg(
        F.count("*").alias("total"), F.count("_ok").alias("succeeded"))
    pct = _pct(F.col("succeeded"), F.col("total"))
    return agg.select(
        "batch_id", "total", "succeeded", (F.col("total") - F.col("succeeded")).alias("failed"),
        pct.alias("success_pct"),
    ).withColumn("success_label", _one_decimal(F.col("success_pct")))


def crm_import_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return import_summary(read_table(spark, base_dir, "crm_import_rows"), read_table(spark, base_dir, "crm_responses"))


# ---- import rows ------------------------------------------------------------------

def batch_labels_frame(rows: DataFrame) -> DataFrame:
    """County and state label per batch from its first row, with a mixed-batch flag."""
    labelled = rows.select(
        "batch_id", "row_no", "row_key",
        county_label("county_name").alias("county_name"), state_label("state_abbr").alias("state_abbr"))
    agg = labelled.groupBy("batch_id").agg(
        F.min_by(F.struct("county_name", "state_abbr"), F.struct("row_no", "row_key")).alias("_first"),
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct("county_name", "state_abbr")).alias("_pairs"),
    )
    return agg.select(
        "batch_id", F.col("_first.county_name").alias("county_name"), F.col("_first.state_abbr").alias("state_abbr"),
        (F.col("_pairs") > 1).alias("mixed"), "row_count",
    )


def batch_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_labels_frame(read_table(spark, base_dir, "crm_import_rows"))


def crm_group_titles(spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The dated CRM groups a run creates: one per county and state label."""
    rows = read_table(spark, base_dir, "crm_import_rows").select(
        "batch_id", county_label("county_name").alias("county_name"), state_label("state_abbr").alias("state_abbr"))
    agg = rows.groupBy("county_name", "state_abbr").agg(
        F.count("*").alias("row_count"), F.count_distinct("batch_id").alias("batches"))
    return agg.select(
        "county_name", "state_abbr",
        crm_group_title(F.col("county_name"), F.col("state_abbr"), F.lit(run_date)).alias("group_title"),
        "row_count", "batches",
    )


def _trimmed(c: str) -> Column:
    return F.trim(F.col(c))


def validate_import_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split import rows into (problem rows with their reasons, clean rows).

    A number problem is a non-empty value that is not a plain decimal; a
    county problem is a code without any digit; a negative distance is also
    a problem. Empty or null numbers are allowed.
    """
    def bad_number(c: str) -> Column:
        t = _trimmed(c)
        return t.isNotNull() & (t != "") & ~t.rlike(PLAIN_DECIMAL)

    dist = _trimmed("distance_to_transmission_line_miles")
    checks = [
        ("county_id", F.col("county_id").isNull() | ~F.col("county_id").rlike("[0-9]")),
        ("acreage", bad_number("calc_acreage")),
        ("voltage", bad_number("voltage_of_closest_line")),
        ("distance", bad_number("distance_to_transmission_line_miles")),
        ("negative_distance", F.coalesce(dist.rlike(PLAIN_DECIMAL) & (dist.try_cast("double") < 0), F.lit(False))),
    ]
    problems = F.concat_ws(";", *[F.when(cond, F.lit(name)) for name, cond in checks])
    flagged = rows.withColumn("problems", problems)
    return (
        flagged.where(F.col("problems") != "").select("row_key", "batch_id", "problems"),
        flagged.where(F.col("problems") == "").drop("problems"),
    )


def hand_over_import_rows(rows: DataFrame, column_map: list[tuple[str, str, str]], run_date: dt.date, path: str) -> None:
    """Write problem rows to ``<path>/quarantine`` and the payloads of the clean ones to ``<path>/payloads``."""
    bad, clean = validate_import_rows(rows)
    bad.write.parquet(f"{path}/quarantine")
    build_payloads(clean, column_map, run_date).write.parquet(f"{path}/payloads")


def crm_import_validation(spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Check import rows, quarantine those that can't be read and build payloads of the rest; lists the quarantine."""
    path = scratch_path(spark, "checked-import")
    hand_over_import_rows(read_table(spark, base_dir, "crm_import_rows"), read_column_map(spark, base_dir), run_date, path)
    return spark.read.parquet(f"{path}/quarantine")


def _json_string(c: Column) -> Column:
    """A value as a JSON string literal, escaped by Spark's JSON writer."""
    listed = F.to_json(F.array(c))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def payload_value(value: Column, column_type: str) -> Column:
    """JSON fragment of one CRM column value by its type; ``""`` if missing."""
    if column_type == "number":
        num = F.when(F.trim(value).rlike(PLAIN_DECIMAL), F.trim(value).try_cast("double"))
        text = F.when(num.isNull(), F.lit("0")).otherwise(python_float_text(num))
        frag = _json_string(text)
    elif column_type == "long_text":
        frag = F.to_json(F.struct(value.alias("text")))
    elif column_type == "dropdown":
        frag = F.to_json(F.struct(F.array(value).alias("labels")))
    else:
        frag = _json_string(value)
    return F.when(_missing(value), F.lit('""')).otherwise(frag)


def build_payloads(rows: DataFrame, column_map: list[tuple[str, str, str]], run_date: dt.date,
                   key: Sequence[str] = ("row_key",), also: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One payload per row: group title, item name, JSON column values and an idempotency key.

    The columns of ``key`` name a row; those of ``also`` are passed through.

    ``column_map`` lists (source column, CRM column id, type). It is a short,
    fixed configuration, so it shapes a single projection: no join or
    shuffle is needed. The idempotency key is stable for a row and run date,
    so a retried task or resend can be recognized by the CRM.
    """
    prepared = rows.withColumn("county_id", normalize_county_id("county_id"))
    name_cols = [src for src, _, typ in column_map if typ == "name"]
    item_name = F.coalesce(F.col(name_cols[0]), F.lit("")) if name_cols else F.lit("")
    members = []
    for src, col_id, typ in sorted(column_map, key=lambda m: m[1]):
        if typ == "name":
            continue
        members.append(F.concat(_json_string(F.lit(col_id)), F.lit(":"), payload_value(F.col(src).cast("string"), typ)))
    values = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    title = crm_group_title(F.col("county_name"), F.col("state_abbr"), F.lit(run_date))
    unique = F.sha2(F.concat_ws("|", *[F.col(c).cast("string") for c in key], F.lit(run_date.isoformat())), 256)
    return prepared.select(
        *key, *also, title.alias("group_title"), item_name.alias("item_name"),
        values.alias("column_values"), unique.alias("idempotency_key"),
    )


def read_column_map(spark: SparkSession, base_dir: str) -> list[tuple[str, str, str]]:
    """The CRM column map, a fixed configuration table of a few rows."""
    return [(r.source_column, r.crm_column_id, r.column_type)
            for r in read_table(spark, base_dir, "crm_column_map").collect()]


def crm_payloads(spark: SparkSession, base_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    rows = read_table(spark, base_dir, "crm_import_rows")
    return build_payloads(rows, read_column_map(spark, base_dir), run_date).drop("idempotency_key")


# ---- CSV ----------------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": "",
}


def write_results_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and doubled quotes; geometry dropped; timestamps as UTC text."""
    out = df.drop("geom")
    for f in out.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            utc = F.to_utc_timestamp(F.col(f.name), F.current_timezone())
            out = out.withColumn(f.name, F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    out.write.options(**CSV_OPTIONS).csv(path)


def read_results_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read result CSV with every column as text (identifiers keep their zeros)."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        header = spark.read.options(**CSV_OPTIONS).csv(path).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return reader.schema(schema).csv(path)


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh output folder for a job under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/terrascreen-out/{job}/{uuid.uuid4().hex}"


def results_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write import rows as CSV and read them back as text."""
    rows = read_table(spark, base_dir, "crm_import_rows")
    path = scratch_path(spark, "results_csv")
    write_results_csv(rows, path)
    return read_results_csv(spark, path)


# DuckDB SQL stating the expected county code normalization, over the crm_import_rows table.
COUNTY_ID_NORMALIZE_SQL = """
WITH d AS (SELECT row_key, county_id, regexp_replace(coalesce(county_id, ''), '[^0-9]', '', 'g') AS digits
           FROM crm_import_rows)
SELECT row_key, county_id,
       CASE WHEN digits = '' THEN '00000' ELSE lpad(digits, CAST(greatest(length(digits), 5) AS INTEGER), '0') END AS county_id_norm,
       county_id IS NULL
         OR county_id <> CASE WHEN digits = '' THEN '00000' ELSE lpad(digits, CAST(greatest(length(digits), 5) AS INTEGER), '0') END
         AS changed
FROM d
"""


# DuckDB SQL stating the expected response classification, over the crm_responses table.
DELIVERY_CLASSIFICATION_SQL = """
WITH r AS (
  SELECT response_id, row_key, http_status, body,
         coalesce(json_valid(body), false) AS parses,
         CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.data.create_item') END AS item
  FROM crm_responses)
SELECT response_id, row_key,
       coalesce(http_status = 200 AND parses AND json_type(item) = 'OBJECT' AND len(json_keys(item)) > 0, false)
         AS success,
       CASE WHEN coalesce(http_status = 200 AND parses AND json_type(item) = 'OBJECT' AND len(json_keys(item)) > 0, false)
            THEN json_extract_string(item, '$.id') END AS item_id,
       CASE WHEN coalesce(http_status = 200 AND parses AND json_type(item) = 'OBJECT' AND len(json_keys(item)) > 0, false)
            THEN NULL
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
            WHEN NOT parses THEN 'bad_json'
            ELSE 'no_item' END AS reason
FROM r
"""

"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema skips inference, keeps column types stable
across files, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hazeflow.operators.sinks import path_exists

RAW_SCHEMA = (
    "id BIGINT, name STRING, type STRING, context STRING, raw_data STRING, "
    "pull_date DATE, pull_timestamp TIMESTAMP_NTZ, request_seq BIGINT, endpoint STRING"
)
REQUESTS_SCHEMA = (
    "request_seq BIGINT, source STRING, type STRING, context STRING, endpoint STRING, "
    "country_id BIGINT, sensor_id BIGINT, "
    "params STRUCT<format: STRING, date: STRING, datetime_from: STRING, datetime_to: STRING, per_page: INT>, "
    "api_key_ref STRING, run_date DATE, requested_at TIMESTAMP_NTZ"
)
RESPONSES_SCHEMA = (
    "response_id BIGINT, request_seq BIGINT, attempt INT, status_code INT, "
    "content_type STRING, body STRING, received_at TIMESTAMP_NTZ"
)
SENSORS_SCHEMA = (
    "sensor_id BIGINT, country_id BIGINT, city STRING, parameter STRING, units STRING, "
    "latitude DOUBLE, longitude DOUBLE, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"
)
COUNTRIES_SCHEMA = (
    "country_id BIGINT, iso3 STRING, country STRING, capital_city STRING, region STRING, "
    "utc_offset_hours INT"
)
SERIES_SCHEMA = (
    "series_id BIGINT, series_code STRING, context STRING, measure_column STRING, "
    "value_type STRING, unit STRING"
)
CONTRACTS_SCHEMA = (
    "contract_id BIGINT, model STRING, column_name STRING, ordinal INT, data_type STRING, "
    "max_length INT, primary_key BOOLEAN, not_null BOOLEAN, ref_model STRING, ref_column STRING"
)

SCHEMAS = {
    "data_source": RAW_SCHEMA,
    "fetch_requests": REQUESTS_SCHEMA,
    "http_responses": RESPONSES_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "indicator_series": SERIES_SCHEMA,
    "mart_contracts": CONTRACTS_SCHEMA,
}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: a ``name.parquet`` file or directory,
    else a plain ``name`` directory."""
    p = os.path.join(folder, f"{name}.parquet")
    if path_exists(spark, p):
        return p
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema when it has one."""
    path = table_path(spark, folder, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)

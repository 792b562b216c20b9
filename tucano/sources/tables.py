"""Read the landed feed tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a data folder provides, with the columns jobs rely on.
TABLE_SCHEMAS = {
    "visit_raw": "id bigint, source string, extracted_at timestamp_ntz, payload string",
    "raw_log": "id bigint, source string, extracted_at timestamp_ntz, payload string",
    "feed_responses": "url string, status int, fetched_at timestamp_ntz, body string",
    "arrival_lines": "file_name string, line_no bigint, ano string, mes string, pais_origem string, chegadas string",
    "staged_arrivals": "id bigint, reference_date date, visitors int, origin string, created_at timestamp_ntz",
    "stored_arrivals": "fact_id bigint, date_id bigint, origin_id bigint, visitors int, created_at timestamp_ntz",
    "stored_dates": "date_id bigint, date_value date, year int, month int, day int",
    "stored_origins": "origin_id bigint, origin string",
    "country_history": "date date, country string, visitors double",
    "tourism_daily": "date date, visitors bigint, revenue double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared column types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    cols = [part.strip().split(" ", 1) for part in schema.split(",")]
    return df.select(*[df[c].cast(t).alias(c) for c, t in cols])


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a landed table as a file stream.

    A table stored as a folder is streamed from that folder, so part files that
    land later are picked up; a table stored as one file is picked by its name.
    """
    path = table_path(folder, name)
    landed = spark.read.parquet(path)
    reader = spark.readStream.schema(landed.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(f.endswith(f"/{name}.parquet") for f in landed.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)

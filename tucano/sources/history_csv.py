"""Read daily visitors per country from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.functions.dates import iso_date

HISTORY_COLUMNS = ["date", "country", "visitors"]


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """``date, country, visitors`` of each record of the CSV file or folder at ``path``.

    The columns are found by the header's names, in any order; others are
    ignored.  A country stays as written, quoted line breaks and outer blanks
    included.  An empty cell is NULL, as is a date or count that is none.  A
    path without a file, or a header without one of the columns, is an error.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"')
    missing = [c for c in HISTORY_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return rows.select(iso_date(F.col("date")).alias("date"), "country", F.col("visitors").try_cast("double").alias("visitors"))

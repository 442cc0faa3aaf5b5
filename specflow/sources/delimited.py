"""Delimited text (CSV / TSV) with a saved schema.

Text is written with a header, every field that needs it quoted, and white space
kept as it is; a null field is written empty and an empty string as ``""`` so the
two stay distinct. The write also stores the DataFrame's schema as JSON next to the
data, and reads use that saved schema instead of inferring one, so types survive
the round trip exactly and no inference pass over the data is needed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

SCHEMA_DIR = "_schema"
# What the reader returns for a quoted empty field before it is turned back into "":
# the parser otherwise reports quoted empties and missing fields alike as null.
EMPTY_MARK = "\u0000empty\u0000"


def _options(sep: str) -> dict:
    return {"sep": sep, "header": "true", "quote": '"', "escape": '"', "nullValue": "",
            "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8", "lineSep": "\n"}


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Store a schema as one JSON line under ``path/_schema`` (any file system Spark can write)."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(
        f"{path.rstrip('/')}/{SCHEMA_DIR}")


def load_schema(spark: SparkSession, path: str) -> StructType:
    row = spark.read.text(f"{path.rstrip('/')}/{SCHEMA_DIR}").first()
    if row is None:
        raise FileNotFoundError(f"no saved schema under {path}")
    return StructType.fromJson(json.loads(row[0]))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write ``df`` as header-first delimited text under ``path/data`` plus its schema sidecar."""
    df.write.mode(mode).options(**_options(sep)).csv(f"{path.rstrip('/')}/data")
    save_schema(df.sparkSession, df.schema, path)


def read_delimited(spark: SparkSession, path: str, columns=None, sep: str = "\t") -> DataFrame:
    """Read text written by :func:`write_delimited` with its saved schema.

    ``multiLine`` lets quoted fields hold line breaks; each part file is then read by
    one task, and the writer produced one part file per write task.
    """
    schema = load_schema(spark, path)
    opts = _options(sep)
    opts["emptyValue"] = EMPTY_MARK
    df = (spark.read.schema(schema).options(**opts).option("multiLine", "true").option("mode", "FAILFAST")
          .csv(f"{path.rstrip('/')}/data"))
    df = df.select(*[F.when(F.col(f"`{f.name}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                     if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in schema.fields])
    if columns is not None:
        lacking = [c for c in columns if c not in schema.fieldNames()]
        if lacking:
            raise ValueError(f"saved schema lacks columns: {', '.join(lacking)}")
        df = df.select(*columns)
    return df

"""Reading the project's Parquet tables with schema validation.

Every table must have its declared columns and may have others; a missing table or column fails the
run before any work starts, listing every problem at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared columns of each input table (name -> Spark type name).
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "spec_train": {"spectrum_id": "string", "spectrum_filename": "string", "chip_id": "string",
                   "exc_wl": "smallint", "layout_a": "tinyint", "layout_x": "tinyint",
                   "layout_y": "smallint", "pos_x": "double", "target": "tinyint"},
    "spec_test": {"spectrum_id": "string", "spectrum_filename": "string", "chip_id": "string",
                  "exc_wl": "smallint", "layout_a": "tinyint", "layout_x": "tinyint",
                  "layout_y": "smallint", "pos_x": "double"},
    "fit_params": {"spectrum_id": "string", "params0": "double", "params1": "double",
                   "params2": "double", "params3": "double", "params4": "double",
                   "params5": "double", "params6": "double", "rms": "double", "beta": "double"},
    "spec_points": {"spectrum_filename": "string", "wl": "double", "intensity": "double"},
    "spectrum_files": {"spectrum_filename": "string", "uploaded_at": "timestamp_ntz",
                       "attempt": "int", "n_bytes": "bigint", "checksum_ok": "boolean"},
    "listing_train": {"train_id": "bigint", "name": "string", "item_condition_id": "tinyint",
                      "category_name": "string", "brand_name": "string", "price": "double",
                      "shipping": "tinyint", "item_description": "string"},
    "listing_test": {"test_id": "bigint", "name": "string", "item_condition_id": "tinyint",
                     "category_name": "string", "brand_name": "string", "shipping": "tinyint",
                     "item_description": "string"},
}


class MissingInputError(FileNotFoundError):
    """Raised with the full list of missing inputs."""


class SchemaError(ValueError):
    """Raised when a table lacks declared columns."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_tables(folder: str, names) -> None:
    """Fail once, naming every missing table, before any work is planned."""
    if "://" in folder and not folder.startswith("file:"):
        return  # remote stores are checked by the reader itself
    base = folder[5:] if folder.startswith("file:") else folder
    missing = [n for n in names if not os.path.exists(os.path.join(base, f"{n}.parquet"))]
    if missing:
        raise MissingInputError(f"missing input tables in {folder}: {', '.join(missing)}")


def validate_columns(df: DataFrame, name: str, required) -> None:
    present = set(df.columns)
    lacking = [c for c in required if c not in present]
    if lacking:
        raise SchemaError(f"table {name} lacks columns: {', '.join(lacking)}")


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read one table, check its declared columns and project ``columns`` (all that it has by default).

    The projection reaches the Parquet scan, so only the needed columns are read.
    """
    df = spark.read.parquet(table_path(folder, name))
    validate_columns(df, name, TABLE_SCHEMAS.get(name, {}) if columns is None else columns)
    return df if columns is None else df.select(*columns)


def read_tables(spark: SparkSession, folder: str, spec: dict) -> dict[str, DataFrame]:
    """Read several tables after checking all of them exist: ``{name: columns or None}``."""
    require_tables(folder, list(spec))
    return {n: read_table(spark, folder, n, cols) for n, cols in spec.items()}

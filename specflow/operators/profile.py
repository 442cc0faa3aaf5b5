"""Table profiles and numeric narrowing.

Each profile is one aggregation pass per table (partial aggregates are combined
across tasks), turned into one row per column with ``stack``; only a summary of
one row per column ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, NumericType, ShortType)

PROFILE_COLUMNS = ["table_name", "column_name", "data_type", "n_rows", "n_non_null", "n_distinct"]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, data_type, n_rows, n_non_null, n_distinct) for every column.

    n_non_null counts NaN as a value; n_distinct counts exact distinct non-null
    values with NaN as one value (Spark compares NaN equal to itself).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        c = F.col(_quote(f.name))
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_nd{i}")]
    wide = df.agg(*aggs)
    rows = [(_lit(f.name), _lit(f.dataType.simpleString()), f"_nn{i}", f"_nd{i}") for i, f in enumerate(fields)]
    flat = ", ".join(", ".join(r) for r in rows)
    return wide.select(F.lit(table).alias("table_name"), F.col("_n").alias("n_rows"),
                       F.expr(f"stack({len(rows)}, {flat}) AS (column_name, data_type, n_non_null, n_distinct)")
                       ).select(*PROFILE_COLUMNS)


def approx_profile_table(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """(table_name, column_name, n_rows, approx_distinct) from HyperLogLog++ sketches.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the error
    within 5% with a wide margin while each sketch stays a few kilobytes.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.approx_count_distinct(F.col(_quote(f.name)), rsd).alias(f"_ad{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    flat = ", ".join(f"{_lit(f.name)}, _ad{i}" for i, f in enumerate(fields))
    return wide.select(F.lit(table).alias("table_name"), F.col("_n").alias("n_rows"),
                       F.expr(f"stack({len(fields)}, {flat}) AS (column_name, approx_distinct)")
                       ).select("table_name", "column_name", "n_rows", "approx_distinct")


# Open bounds of each integer type: a column narrows to the first type whose range
# strictly contains its minimum and maximum (so 127 needs smallint).
INTEGER_LADDER = [("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2147483648, 2147483647)]
FLOAT_LIMIT = 3.4028235e38  # largest finite single-precision value


def narrowest_types(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, source_type, narrowed_type) for every numeric column.

    Min and max ignore nulls and NaN; a column without such a value keeps its type.
    """
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if not numeric:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, source_type string, narrowed_type string")
    aggs = []
    for i, f in enumerate(numeric):
        c = F.col(_quote(f.name))
        if isinstance(f.dataType, (FloatType, DoubleType)):
            c = F.when(~F.isnan(c), c)
        aggs += [F.min(c).cast("double").alias(f"_lo{i}"), F.max(c).cast("double").alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    outs = []
    for i, f in enumerate(numeric):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        src = f.dataType.simpleString()
        if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)):
            t = F.lit("bigint")
            for name, a, b in reversed(INTEGER_LADDER):
                t = F.when((lo > a) & (hi < b), F.lit(name)).otherwise(t)
        elif isinstance(f.dataType, (FloatType, DoubleType)):
            t = F.when((lo > -FLOAT_LIMIT) & (hi < FLOAT_LIMIT), F.lit("float")).otherwise(F.lit("double"))
        else:
            t = F.lit(src)
        t = F.when(lo.isNull(), F.lit(src)).otherwise(t)
        outs.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(src).alias("source_type"),
                             t.alias("narrowed_type")))
    return wide.select(F.lit(table).alias("table_name"), F.explode(F.array(*outs)).alias("_c")).select(
        "table_name", "_c.column_name", "_c.source_type", "_c.narrowed_type")


def downcast(df: DataFrame, narrowed: DataFrame) -> DataFrame:
    """Cast every column to its narrowed type (a table of at most one row per column)."""
    types = {r["column_name"]: r["narrowed_type"] for r in narrowed.collect()}
    return df.select(*[F.col(_quote(c)).cast(types[c]).alias(c) if c in types else F.col(_quote(c)) for c in df.columns])

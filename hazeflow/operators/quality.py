"""Data-quality checks and schema contracts.

Every check returns a DataFrame: either violation rows (empty means pass) or a
one-row summary with a ``passed`` column.  ``require`` turns a result into a
gate that raises before a write.  Checks are aggregates or anti-joins over
pruned columns; none collects data to the driver except ``require``, which
fetches at most a handful of violation rows for its error message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CheckFailed(RuntimeError):
    """A data-quality gate found violations."""


def require(result: DataFrame, name: str) -> None:
    """Raise ``CheckFailed`` when ``result`` has a row, or a false ``passed``."""
    if "passed" in result.columns:
        bad = result.where(~F.col("passed")).limit(5).collect()
    else:
        bad = result.limit(5).collect()
    if bad:
        raise CheckFailed(f"{name} failed: {[r.asDict() for r in bad]}")


def check_null_count(df: DataFrame, column: str, expected: int = 0) -> DataFrame:
    """One row: the SQL-null count of ``column`` against its expected value."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_count")).select(
        F.lit(column).alias("column_name"), "null_count",
        F.lit(expected).cast("long").alias("expected"),
        (F.col("null_count") == F.lit(expected)).alias("passed"))


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count("*").alias(count_name)).where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """One row per row and listed column that is SQL null: the row id and column name."""
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(F.col(id_column), F.explode(flags).alias("column_name"))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Row count, non-null keys and distinct keys; passes when all three agree."""
    return df.agg(
        F.count("*").alias("n_rows"), F.count(key).alias("n_non_null"),
        F.count_distinct(key).alias("n_distinct"),
    ).withColumn("passed", (F.col("n_rows") == F.col("n_non_null")) & (F.col("n_non_null") == F.col("n_distinct")))


def check_foreign_key(fact: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Non-null fact values absent from the dimension key, with their fact row counts.

    The fact is reduced to its distinct key values first, so only those (not
    fact rows) meet the dimension in the anti-join.
    """
    counts = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_rows"))
    keys = dim.select(F.col(key).alias(column)).distinct()
    orphans = counts.join(keys, column, "left_anti")
    return orphans.select(F.lit(column).alias("column_name"), F.col(column).alias("orphan_key"), "n_rows")


# ------------------------------------------------------------------ contracts

# Declared type names and the Spark types they accept.
CONTRACT_TYPES = {
    "varchar": ("string",),
    "integer": ("int", "bigint"),
    "float": ("double",),
}


def _accepts(declared: str, actual: T.DataType) -> bool:
    return actual.simpleString() in CONTRACT_TYPES.get(declared.lower(), (declared.lower(),))


def declared_columns(contracts: DataFrame, model: str) -> list[dict]:
    """The declared columns of one model.  Contracts are metadata of a few rows
    per model, so they are read to the driver."""
    rows = contracts.where(F.col("model") == model).orderBy("ordinal").collect()
    return [r.asDict() for r in rows]


def schema_problems(declared: list[dict], schema: T.StructType) -> list[tuple[str, str]]:
    """``(column_name, problem)`` pairs for missing, extra and retyped columns."""
    actual = {f.name: f.dataType for f in schema.fields}
    names = [d["column_name"] for d in declared]
    out = []
    for d in declared:
        c = d["column_name"]
        if c not in actual:
            out.append((c, "missing"))
        elif not _accepts(d["data_type"], actual[c]):
            out.append((c, "type"))
    out += [(c, "extra") for c in actual if c not in names]
    return out


def check_contract(spark: SparkSession, df: DataFrame, model: str, declared: list[dict]) -> DataFrame:
    """Problems of ``df`` against its declared contract.

    ``missing``, ``extra`` and ``type`` come from the schema alone; ``too_long``
    counts rows whose text exceeds the declared length, in characters, with one
    aggregate over the bounded text columns.
    """
    schema = "model string, column_name string, problem string, n_rows bigint"
    meta = [(model, c, p, None) for c, p in schema_problems(declared, df.schema)]
    out = spark.createDataFrame(meta, schema)
    actual = set(df.columns)
    bounded = [d for d in declared if d.get("max_length") and d["column_name"] in actual]
    if bounded:
        counts = df.agg(*[
            F.count_if(F.char_length(F.col(d["column_name"]).cast("string")) > d["max_length"])
            .alias(d["column_name"]) for d in bounded])
        stack = F.explode(F.array(*[
            F.struct(F.lit(d["column_name"]).alias("column_name"), F.col(d["column_name"]).alias("n_rows"))
            for d in bounded]))
        long_rows = counts.select(stack.alias("s")).select(
            F.lit(model).alias("model"), "s.column_name", F.lit("too_long").alias("problem"), "s.n_rows"
        ).where(F.col("n_rows") > 0)
        out = out.unionByName(long_rows)
    return out


def check_schema_change(spark: SparkSession, stored: T.StructType | list[dict],
                        incoming: T.StructType) -> DataFrame:
    """Columns added, removed or retyped between a stored and an incoming schema.

    ``stored`` is a schema or a list of declared columns; nullability is ignored.
    """
    if isinstance(stored, T.StructType):
        declared = [{"column_name": f.name, "data_type": f.dataType.simpleString()} for f in stored.fields]
    else:
        declared = stored
    rows = []
    for c, p in schema_problems(declared, incoming):
        rows.append((c, {"missing": "removed", "extra": "added", "type": "retyped"}[p]))
    return spark.createDataFrame(rows, "column_name string, change string")

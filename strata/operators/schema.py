"""Schema evolution, enforcement and typed catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of two column types: integers widen to bigint, mixed numbers to double, structs
    field by field and arrays by their elements, and whatever else differs to string."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        return T.DoubleType()
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(widen(a.elementType, b.elementType))
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        have, more = ({f.name: f.dataType for f in x.fields} for x in (a, b))
        return T.StructType([T.StructField(n, widen(have.get(n, T.NullType()), more.get(n, T.NullType()))) for n in sorted({*have, *more})])
    return T.StringType()


def conform(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """``value`` as the wider type ``want``: absent fields become null, text in place of a structure is its JSON."""
    if have == want:
        return value
    if isinstance(have, T.NullType):
        return F.lit(None).cast(want)
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        fields = {f.name: f.dataType for f in have.fields}
        inner = [(conform(value.getField(f.name), fields[f.name], f.dataType) if f.name in fields else F.lit(None).cast(f.dataType)).alias(f.name)
                 for f in want.fields]
        return F.when(value.isNotNull(), F.struct(*inner))
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return F.transform(value, lambda x: conform(x, have.elementType, want.elementType))
    if isinstance(have, (T.StructType, T.ArrayType, T.MapType)) and isinstance(want, T.StringType):
        return F.to_json(value)
    return value.cast(want)


def evolve_schema(*dfs: DataFrame) -> DataFrame:
    """Combine loads by column name: a column missing from a load is null there, and a
    column whose type differs is widened (see ``widen``)."""
    if not dfs:
        raise ValueError("no loads to combine")
    target: dict[str, T.DataType] = {}
    for df in dfs:
        for f in df.schema.fields:
            target[f.name] = widen(target[f.name], f.dataType) if f.name in target else f.dataType
    out = None
    for df in dfs:
        have = {f.name: f.dataType for f in df.schema.fields}
        cols = [conform(F.col(f"`{n}`"), have[n], t).alias(n)
                if n in have else F.lit(None).cast(t).alias(n) for n, t in target.items()]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def enforce_schema(df: DataFrame, schema: T.StructType, checks: dict[str, F.Column] | None = None) -> DataFrame:
    """Cast each column of ``schema`` with ``try_cast``; add ``rejected_columns``.

    A value that is null stays null and is valid. A non-null value is rejected when
    the cast gives null or when its entry in ``checks`` (a validity condition on the
    raw column) is false. Raises when a schema column is missing from ``df``.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    checks = checks or {}
    typed, bad = [], []
    for f in schema.fields:
        raw = F.col(f.name)
        cast = raw if f.dataType == T.StringType() else raw.try_cast(f.dataType)
        ok = raw.isNull() | cast.isNotNull()
        if f.name in checks:
            ok = raw.isNull() | (F.coalesce(checks[f.name], F.lit(False)) & cast.isNotNull())
        typed.append(F.when(ok, cast).alias(f.name))
        bad.append(F.when(~ok, F.lit(f.name)))
    rejected = F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("rejected_columns")
    others = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*others, *typed, rejected)


def create_typed_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "parquet",
                       location: str | None = None) -> None:
    """Create the table's namespace and the table itself if missing (one statement per call)."""
    parts = name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(parts[:-1])}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{loc}")

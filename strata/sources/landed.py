"""Landed JSON-lines files held as rows of (file_path, line_no, line).

Parsing works on the line column with Spark's JSON parser, so the file path
and line number stay beside every parsed record (lineage), and nothing is
collected to the driver except the inferred schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.frames import evaluate_once
from strata.functions.jsontext import holds_one_value, is_blank
from strata.session import new_run_folder

CORRUPT = "_corrupt_record"

# Date of a Hive-style partition folder such as .../dt=2026-03-01/...
DT_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})"


def partition_date(path: Column, pattern: str = DT_PATTERN) -> Column:
    """Date written in a partition folder of a file path (``dt=YYYY-MM-DD``)."""
    return F.to_date(F.nullif(F.regexp_extract(path, pattern, 1), F.lit("")))


def non_blank(lines: DataFrame, line: str = "line") -> DataFrame:
    return lines.where(~is_blank(F.col(line)))


def distinct_names(kind: T.DataType, taken: set[str] = frozenset()) -> T.DataType:
    """``kind`` with field names that differ by more than case, as tables need.

    A later field of a struct whose name is in use, or one of ``taken``, gets a number at its end.
    """
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(distinct_names(kind.elementType), kind.containsNull)
    if not isinstance(kind, T.StructType):
        return kind
    used, fields = {t.lower() for t in taken}, []
    for f in kind.fields:
        stem = f.name or "_"
        name, n = stem, 1
        while name.lower() in used:
            n += 1
            name = f"{stem}_{n}"
        used.add(name.lower())
        fields.append(T.StructField(name, distinct_names(f.dataType), f.nullable))
    return T.StructType(fields)


def infer_json_schema(lines: DataFrame, line: str = "line") -> T.StructType:
    """Schema Spark's JSON reader infers over all complete lines (columns sorted by name).

    The lines are written as text once and inferred from there, which stays inside the JVM.
    The corrupt-record column is not part of the returned schema.
    """
    spark = lines.sparkSession
    target = new_run_folder(spark, "json-schema") + "/lines"
    non_blank(lines, line).where(holds_one_value(F.col(line))).select(line).write.option("lineSep", "\n").option("compression", "snappy").text(target)
    case_sensitive = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")  # two spellings of a name are two fields
    try:
        inferred = spark.read.option("lineSep", "\n").json(target).schema
    finally:
        spark.conf.set("spark.sql.caseSensitive", case_sensitive)
    return T.StructType([f for f in inferred.fields if f.name != CORRUPT])


def parse_json_lines(lines: DataFrame, schema: T.StructType, line: str = "line", keep: list[str] | None = None,
                     reserved: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-blank line: ``keep`` columns, the schema's fields and ``_corrupt_record``.

    A line that is not one JSON object has null fields and its text in ``_corrupt_record``.
    Fields named like one of the ``keep`` or ``reserved`` columns, or like another field but for
    case, get a number at the end of their name.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line]
    parse_schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    columns = distinct_names(schema, {*keep, *reserved, CORRUPT}).fields
    by_place = T.StructType([T.StructField(f"_{i}", f.dataType) for i, f in enumerate(columns)] + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.col(line), parse_schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).cast(by_place)
    whole = F.when(~holds_one_value(F.col(line)), F.col(line))
    rows = non_blank(lines, line).select(*keep, parsed.alias("_j"), whole.alias("_more"))
    text = F.coalesce(f"_j.{CORRUPT}", "_more")
    corrupt = text.isNotNull()
    fields = [F.when(~corrupt, F.col(f"_j._{i}")).alias(f.name) for i, f in enumerate(columns)]
    return evaluate_once(rows.select(*keep, *fields, text.alias(CORRUPT)))


def corrupt_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Non-blank lines that are not one JSON object."""
    probe = T.StructType([T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.col(line), probe, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return non_blank(lines, line).where(parsed[CORRUPT].isNotNull() | ~holds_one_value(F.col(line)))

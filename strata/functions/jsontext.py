"""Classifying JSON text: blank lines, objects, and the JSON type of each top-level value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line holding only white space (or nothing).
BLANK_PATTERN = r"^\s*$"


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(BLANK_PATTERN)


def holds_one_value(text: Column) -> Column:
    """False where anything follows the first JSON value, which Spark's JSON parser lets pass.

    The text is placed inside another object: only a single complete value leaves its two keys as they are.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')))
    return F.coalesce(keys == F.array(F.lit("v"), F.lit("end")), F.lit(False))


def field_kinds(line: Column) -> Column:
    """Map of top-level field name to its JSON type name, or null when ``line`` is no JSON object.

    Types are 'string', 'integer' (a number without fraction or exponent), 'number',
    'boolean', 'object', 'array' and 'null'.  The kind comes from Spark's variant
    parser; integer and number are told apart on the raw token text, since the
    variant form of ``1.0`` is an integral decimal.
    """
    raw = F.from_json(line, "map<string,string>")
    typed = F.from_json(line, "map<string,variant>")

    def kind(k, v):
        t = F.schema_of_variant(v)
        text = F.element_at(raw, k)
        return (
            F.when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(text.rlike(r"^-?\d+$"), F.lit("integer"))
            .otherwise(F.lit("number"))
        )

    return F.when(holds_one_value(line), F.transform_values(typed, kind))

"""JSON texts whose fields differ from load to load: their types, and parsing them with those.

Types come from Spark's variant values, which tell a field that is always null or an empty array
from one that holds text.  So a load in which a field has no value yet does not fix its type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.jsontext import holds_one_value

_KEYWORDS = re.compile(r"`(?:[^`]|``)*`|OBJECT<|VARIANT")
_TYPES = {"OBJECT<": "struct<", "VARIANT": "string", "``": "`_`"}


def _plain(kind: T.DataType) -> T.DataType:
    """Whole numbers as bigint, others as double."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_plain(kind.elementType))
    return T.DoubleType() if isinstance(kind, (T.DecimalType, T.FloatType)) else kind


def infer_payload_type(texts: DataFrame, text: str = "line") -> T.StructType:
    """The fields of complete JSON objects and their types; what has no value anywhere is of no type yet (void)."""
    objects = texts.where(is_object(F.col(text)))
    found = objects.agg(F.schema_of_variant_agg(F.try_parse_json(text))).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return T.StructType([])
    return _plain(T.DataType.fromDDL(_KEYWORDS.sub(lambda m: _TYPES.get(m[0], m[0]), found)))


def is_object(text: Column) -> Column:
    """True for one complete JSON object."""
    return text.isNotNull() & F.json_object_keys(text).isNotNull() & holds_one_value(text)


def storable(kind: T.DataType) -> T.DataType:
    """``kind`` as files can hold it: text in place of fields without a type and of structs without fields."""
    if isinstance(kind, T.StructType) and kind.fields:
        return T.StructType([T.StructField(f.name, storable(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(storable(kind.elementType))
    return T.StringType() if isinstance(kind, (T.NullType, T.StructType)) else kind


def parse_payload(text: Column, kind: T.StructType) -> Column:
    """A struct of the object's fields; null for what is not one complete JSON object."""
    return F.when(is_object(text), F.from_json(text, storable(kind)))

"""JSON value kinds and exact typing of open JSON documents.

Feed messages are parsed once into a VARIANT.  ``json_kind`` names the JSON
type of a value (``null``, ``string``, ``integer``, ``number``, ``boolean``,
``object``, ``array``), or NULL when the field is absent, which is how the
typing and validation jobs tell an absent field from an explicit null and a
wrong type from a right one.  Everything stays inside Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variant type name (without parameters) -> JSON kind.  Scale-0 decimals are
# renamed to BIGINT first, so they count as whole numbers.
_KINDS = {
    "VOID": "null", "STRING": "string", "BOOLEAN": "boolean",
    "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer", "TINYINT": "integer",
    "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
    "OBJECT": "object", "ARRAY": "array",
}


def parse_document(text: Column) -> Column:
    """The JSON value that is the whole of ``text``, as a variant; NULL if there is none.

    Of repeated keys the last one counts.  Spark's parser stops after the first
    value and ignores the rest, so the text is parsed as the first element of an
    array.  A hash of the text follows as the second, which no text holds itself:
    it stands there only if the text was one value and nothing else.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """The variant value of a top-level field; NULL when absent, a variant null when null."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def json_kind(v: Column) -> Column:
    """JSON type of a variant value.

    Whole numbers (including ``90.0``, which parses to a scale-0 decimal, and
    ``1e2``, a double) are ``integer``; other numbers are ``number``.
    """
    # One schema_of_variant call; the type name is cut before any parameters.
    whole = F.regexp_replace(F.schema_of_variant(v), r"^DECIMAL\(\d+,0\)$", "BIGINT")
    name = F.regexp_replace(whole, r"[<(].*$", "")
    kinds = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    double = F.when(name == "DOUBLE", F.try_variant_get(v, "$", "double"))
    return F.when(F.rint(double) == double, F.lit("integer")) \
        .otherwise(F.coalesce(F.try_element_at(kinds, name), F.when(v.isNotNull(), F.lit("other"))))


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def typed_value(v: Column, dtype: T.DataType, raw_text: Column | None = None) -> Column:
    """The value of ``v`` as ``dtype``, NULL when its JSON type is wrong.

    A string field holding an object or array keeps that JSON as text
    (``raw_text`` is used when given: it keeps the original key order).
    A number given as text, text given as a number, and so on, give NULL
    for that field only.  Arrays keep every element in order; wrongly typed
    elements become NULL.
    """
    k = json_kind(v)
    if isinstance(dtype, T.StringType):
        text = raw_text if raw_text is not None else F.to_json(v)
        return (F.when(k == "string", F.try_variant_get(v, "$", "string"))
                .when(k.isin("object", "array"), text))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(k == "integer", F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, T.DoubleType):
        return F.when(k.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        return F.when(k == "array", F.transform(as_array(v), lambda x: typed_value(x, elem)))
    if isinstance(dtype, T.StructType):
        fields = [typed_value(field(v, f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(k == "object", F.struct(*fields))
    raise TypeError(f"unsupported type {dtype}")


def object_keys(v: Column) -> Column:
    """Top-level keys of a JSON object (NULL for other values)."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def undeclared_json(v: Column, declared: list[str]) -> Column:
    """JSON object text of the top-level fields not in ``declared``; NULL when there are none."""
    m = F.try_variant_get(v, "$", "map<string,variant>")
    names = F.array(*[F.lit(n) for n in declared])
    extra = F.map_filter(m, lambda key, _: ~F.array_contains(names, key))
    return F.when(F.size(extra) > 0, F.to_json(extra))

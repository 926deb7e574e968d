"""Schema-tagged JSON values, as written to and read from keyed topics.

A value is a short header (by default the five bytes 00 00 00 00 01: a magic
byte and a four-byte schema id) followed by the UTF-8 JSON text of the row.
Null fields are written as ``null`` so a row round-trips exactly.  The header
is a parameter: this library claims no wire compatibility with any schema
registry, it only keeps the framing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Magic byte 0 followed by schema id 1 (big-endian).
DEFAULT_HEADER = bytes([0, 0, 0, 0, 1])

# JSON writer options: keep null fields; timestamps without zone as ISO text.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def row_json(columns: Sequence[str]) -> Column:
    """JSON object text of the named columns, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def registry_value(columns: Sequence[str], header: bytes = DEFAULT_HEADER) -> Column:
    """The header bytes, then the named columns as JSON."""
    return F.concat(F.lit(bytearray(header)), F.encode(row_json(columns), "UTF-8"))


def encode_registry_json(df: DataFrame, key_column: str | None,
                         header: bytes = DEFAULT_HEADER) -> DataFrame:
    """``(key, value)`` records: the header bytes then the row as JSON."""
    value = registry_value(df.columns, header)
    key = F.col(key_column).cast("string") if key_column else F.lit(None).cast("string")
    return df.select(key.alias("key"), value.alias("value"))


def registry_payload(records: DataFrame, header_length: int = len(DEFAULT_HEADER),
                     value_column: str = "value") -> DataFrame:
    """The JSON text of each schema-tagged value (the header skipped), as column ``json``.

    The text is the row exactly as encoded: every column under its name,
    nulls included, timestamps as ISO text.
    """
    body = F.expr(f"substring(`{value_column}`, {header_length + 1})")
    return records.select(F.decode(body, "UTF-8").alias("json"))


def decode_registry_json(records: DataFrame, schema: T.StructType,
                         header_length: int = len(DEFAULT_HEADER),
                         value_column: str = "value") -> DataFrame:
    """Rows of ``schema`` from schema-tagged values: skip the header, parse the JSON."""
    body = F.expr(f"substring(`{value_column}`, {header_length + 1})")
    parsed = F.from_json(F.decode(body, "UTF-8"), schema, JSON_OPTIONS)
    return records.select(parsed.alias("_row")).select("_row.*")

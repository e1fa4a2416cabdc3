"""Packed-decimal encoding for lists of strings or integers, using half a byte per digit.

An array uses 16 bytes for an eight-digit id, and shuffle compression saves little of that. Here
each value is encoded as a *code* of hex digits other than F, and F delimits the codes in a list.
Digit strings encode as themselves; any other string is an A followed by its bytes in hex, with E
and F escaped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    split,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import DataType


def to_code(value: Column) -> Column:
    """Encode a string, an integer or null as a hex code."""
    text = value.cast("string")
    escaped = replace(replace(F.hex(text), lit("E"), lit("E0")), lit("F"), lit("E1"))
    fallback_code = coalesce(concat(lit("A"), escaped), lit("B"))
    return when(text.rlike(r"\A[0-9]*\z"), text).otherwise(fallback_code)


def encode_values(*values: Column) -> Column:
    """Encode several values as one element for ``pack``; ``unpack`` returns separate codes."""
    return concat_ws("F", *map(to_code, values))


def decode_value(code: Column, data_type: DataType) -> Column:
    """Decode ``code`` into a value of ``data_type``."""
    escaped = substr(code, lit(2))
    unescaped = replace(replace(escaped, lit("E1"), lit("F")), lit("E0"), lit("E"))
    return (
        when(code < "A", code)
        .when(code < "B", unhex(unescaped).cast("string"))
        .cast(data_type)
    )


def pack(codes: Column | str) -> Column:
    """Pack an array of codes into a single binary value."""
    return unhex(concat_ws("F", lit(""), codes))


def unpack(packed: Column | str) -> Column:
    """Unpack a binary value into codes, starting at index 1. Index 0 is byte-alignment padding."""
    return split(F.hex(packed), "F")

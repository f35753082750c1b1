"""JSON decoding helpers for schemaless topic payloads.

Spark's JSON functions read the first value of a text and ignore what follows,
and ``from_json`` gives an all-null struct for arrays and scalars.  Payloads are
therefore parsed as the only element of an array that is followed by one more
field: text after the object breaks the array or is counted as an element.
Fields whose JSON type matters are read as ``variant``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.  Used for readings sent either as JSON numbers or as
# numeric strings.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A string of digits only, for integer ids sent as strings.
DIGITS_TEXT = r"^[0-9]+\z"


CORRUPT = "_corrupt_record"


def enclosed(text: Column) -> Column:
    """``text`` as the one element of an array, with a field after it that only a whole document has."""
    return F.concat(F.lit('{"one":['), text, F.lit('],"end":1}'))


def with_parsed(df: DataFrame, payload: str, schema: str, name: str = "_p") -> DataFrame:
    """``df`` with the payload's object as struct column ``name``, parsed once.

    The struct is null unless the payload is one JSON object and nothing else:
    null, empty, truncated and malformed texts, arrays, scalars, several
    objects, and an object with text after it all give null.

    The parse sits behind a one-element ``explode``: filters on the parsed
    fields cannot be pushed below a generator, so the optimizer does not copy
    the parse into pushed-down filters and the payload is parsed exactly once.
    """
    whole = f"one array<struct<{schema}>>, end int, {CORRUPT} string"
    parsed = F.from_json(enclosed(F.col(payload)), whole, {"columnNameOfCorruptRecord": CORRUPT})
    rows = df.select("*", F.explode(F.array(parsed)).alias("_whole"))
    single = F.col(f"_whole.{CORRUPT}").isNull() & (F.col("_whole.end") == 1) & (F.size("_whole.one") == 1)
    return rows.withColumn(name, F.when(single, F.get("_whole.one", 0))).drop("_whole")


def parse_array_text(text: Column) -> Column:
    """The elements of a text that is one JSON array and nothing else, as variants; null otherwise."""
    whole = F.try_parse_json(enclosed(text))
    single = F.try_variant_get(whole, "$.end", "int").isNotNull() & F.try_variant_get(whole, "$.one[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(whole, "$.one[0]", "array<variant>"))


def decimal_text_to_double(text: Column) -> Column:
    """The double a numeric text (from a JSON number or a numeric string)
    denotes; null for anything else, including ``NaN`` and ``true``."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def variant_type(v: Column) -> Column:
    """The JSON type name of a variant value (``BIGINT``, ``STRING``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID``)."""
    return F.schema_of_variant(v)


def variant_integer(v: Column) -> Column:
    """Integer value of a JSON integer, or of a string made only of digits.

    Any other JSON value (a fraction, a signed string, an object, null) and
    integers beyond 64 bits give null.
    """
    t = variant_type(v)
    as_string = F.try_variant_get(v, "$", "string")
    return (
        F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
        .when((t == "STRING") & as_string.rlike(DIGITS_TEXT), as_string.try_cast("bigint"))
    )


def variant_json_text(v: Column) -> Column:
    """The JSON text of a variant value; null when missing or JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def variant_string(v: Column) -> Column:
    """The value of a JSON string; null for any other JSON type."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_number(v: Column) -> Column:
    """The value of a JSON number as a double; null for any other JSON type."""
    t = variant_type(v)
    is_number = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))

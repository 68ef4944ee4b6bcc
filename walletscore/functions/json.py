"""Column expressions over parsed JSON (Spark VARIANT) values.

Dump records are parsed once into a VARIANT column; every field the jobs need
is read from it with these helpers. They are plain built-in expressions, so
they run inside the JVM with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading word of a variant's type name -> JSON type of the value.
_KINDS = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
    "TINYINT": "number", "SMALLINT": "number", "INT": "number", "BIGINT": "number",
    "FLOAT": "number", "DOUBLE": "number", "DECIMAL": "number",
}


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])

# A plain decimal number inside a JSON string: optional sign, digits with an
# optional fraction or a fraction alone, optional exponent, outer white space.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Text up to the next number with a fraction or exponent, then that number. Strings and whole numbers are passed over.
NEXT_NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]]|$)"
)
# What a JSON parser may have rendered anew: 1.60E9 as 1.6E9, 12.50 as 12.5.
RENDERED_NUMBER = r"^-?([0-9]+[.eE]|Infinity)"
# A code point that no text may use, so that it can tell numbers in quotes from strings.
MARK = "\ufdd0"


def numbers_in_quotes(json: Column, mark: str = "") -> Column:
    """JSON text with its fractional numbers as strings, so that a parser keeps them as written."""
    return F.regexp_replace(json, NEXT_NUMBER, f'$1"{mark}$2"')


def marked_numbers_restored(json: Column) -> Column:
    """Undoes ``numbers_in_quotes(..., MARK)``."""
    return F.regexp_replace(json, f'"{MARK}([^"]*)"', "$1")


def as_written(value: Column, record: Column, *members: str) -> Column:
    """``value``, the text of the first of these members that ``record`` has; a number as the record writes it."""
    schema = "struct<" + ", ".join(f"`{m}`: string" for m in members) + ">"
    again = F.from_json(numbers_in_quotes(record), schema)
    return F.when(value.rlike(RENDERED_NUMBER), F.coalesce(*[again.getField(m) for m in members])).otherwise(value)


def field(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as VARIANT.

    SQL NULL when the member is absent (or ``v`` is not an object); a JSON
    null member gives a variant null, which is not SQL NULL.
    """
    return F.variant_get(v, f"$.{name}", "variant")


def present(v: Column, name: str) -> Column:
    """True when the object has the member, whatever its value (null included)."""
    return field(v, name).isNotNull()


def kind(x: Column) -> Column:
    """JSON type of a VARIANT value: object, array, string, number, boolean or null.

    SQL NULL for a missing value. Only use it on small values: the type name of
    an object lists all of its members.
    """
    # The type name's leading word decides; one lookup in a small literal map.
    head = F.regexp_extract(F.schema_of_variant(x), r"^([A-Z]+)", 1)
    return F.try_element_at(_kind_map(), head)


def text(x: Column) -> Column:
    """A VARIANT rendered as text: a string's content, otherwise its JSON text.

    Integers and decimals keep the digits as written; JSON null gives NULL.
    """
    return F.try_variant_get(x, "$", "string")


def non_null(x: Column) -> Column:
    """The VARIANT, or SQL NULL when it is missing or a JSON null."""
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None)).otherwise(x)


def finite(d: Column) -> Column:
    """NULL for NaN and infinite doubles, the value otherwise."""
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def parse_decimal_text(s: Column) -> Column:
    """Strictly parse a plain decimal number held in a string, else NULL.

    Rejects what a lenient cast would accept: 'NaN', 'inf', '1d', dates,
    empty strings. Overflow to infinity also gives NULL.
    """
    value = F.trim(s, F.lit(" \t\n\r\f\u000b")).try_cast("double")
    return F.when(s.rlike(PLAIN_DECIMAL), finite(value))


def number_from(json_kind: Column, as_text: Column) -> Column:
    """``number`` for a value whose JSON type and text are already computed."""
    return F.when(json_kind.isin("number", "string"), parse_decimal_text(as_text)).otherwise(
        F.lit(None).cast("double")
    )


def number(x: Column) -> Column:
    """A JSON number, or a string holding a plain decimal number, as DOUBLE.

    Anything else (objects, booleans, null, missing, unparsable text) is NULL.
    Numbers go through their exact decimal text so the double is correctly
    rounded.
    """
    return number_from(kind(x), text(x))

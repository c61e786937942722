"""Lax JSON path access and typed casts over Spark's VARIANT type.

A landed line is parsed once into a VARIANT.  Fields are then picked by path:
a missing path, a JSON null, an object or an array gives NULL where a scalar
is expected, and a scalar may arrive quoted (``"45"``) or bare (``45``).
Text that does not cast to the column type gives NULL; the strict checks in
:mod:`parkpulse.operators.validation` report those values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, optional time with optional fraction, optional
# zone ("Z" or a numeric offset).  Spark alone would also read "2025" as an instant.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
# A line is a JSON object when, after JSON whitespace, it opens with a brace.
OBJECT_START = r"^[ \t\r\n]*\{"


def parse_line(line: Column) -> Column:
    """The line as a VARIANT, or NULL when it is not exactly one JSON value.

    The parser stops after the first value and ignores what follows.  As the
    only element of an array and as the only field of an object, a value with
    anything but white space after it is an error in at least one of the two.
    Both checks only skim the text.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(line))


# A quoted number or boolean that is the value of a key.  Quotes inside of texts are
# escaped, so that no part of a text looks like this.
QUOTED_SCALAR = r'":\s*"(0|-?[1-9]\d{0,17}|true|false)"'
# A value that reads otherwise as text than as a VARIANT: a number that is no plain
# integer, or an object or array under a key that should not hold one.
UNUSUAL_VALUE = r':(?<=["\s]:)(?<!"(?:%s)":)\s*(?:[{\[]|-0|-?\d+[.eE]|-?\d{19})'


def declared_fields(line: Column, fields: str, nested: tuple[str, ...]) -> Column:
    """The ``fields`` of a line that is one JSON object, as a struct, or NULL where only
    :func:`parse_line` tells what the line holds.

    Reading declared types costs less than parsing the line into a VARIANT and
    casting each value.  Only the keys ``nested`` may hold arrays or objects.
    """

    def read(text: Column) -> Column:
        found = F.from_json(
            F.concat(F.lit('{"v":'), text, F.lit("}")), f"v struct<{fields}>, _corrupt_record string",
            {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
        return F.get(F.filter(F.array(found), lambda f: f["_corrupt_record"].isNull()), F.lit(0))["v"]

    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    # Numbers are seldom quoted, so that few lines are read twice.
    return F.when(
        alone & ~line.rlike(UNUSUAL_VALUE % "|".join(nested)), F.coalesce(read(line), read(F.regexp_replace(line, QUOTED_SCALAR, '":$1'))))


def _at(v: Column, path: str) -> Column:
    return v if path == "$" else F.try_variant_get(v, path, "variant")


def json_kind(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path``: STRING, BIGINT, BOOLEAN, VOID (null),
    OBJECT<...>, ARRAY<...>, ... ; NULL when the path is missing."""
    return F.schema_of_variant(_at(v, path))


def is_container(v: Column) -> Column:
    """Whether a value is an object or an array; NULL when it is missing."""
    return F.substring(F.schema_of_variant(v), 1, 5).isin("OBJEC", "ARRAY")


def json_scalar(v: Column, path: str = "$") -> Column:
    """The scalar at ``path`` as text; NULL if missing, null, an object or an array."""
    text = F.try_variant_get(v, path, "string")
    # Describing a value's type is slow; only text that opens like a container needs it.
    return F.when(~F.substring(text, 1, 1).isin("{", "[") | ~is_container(_at(v, path)), text)


def json_array(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ARRAY<VARIANT>; NULL when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def as_long(text: Column) -> Column:
    """Integer text to BIGINT; fractions such as 12.5 and other text give NULL."""
    return _try_cast(text, "bigint")


def _try_cast(text: Column, type_name: str) -> Column:
    return text.try_cast(type_name)


def as_double(text: Column) -> Column:
    """Numeric text to DOUBLE; other text gives NULL."""
    return _try_cast(text, "double")


def as_bool(text: Column) -> Column:
    """Only 'true' and 'false', in any case, are booleans."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def as_instant(text: Column) -> Column:
    """An ISO-8601 instant to a UTC TIMESTAMP; other text gives NULL."""
    return F.when(text.rlike(ISO_INSTANT), _try_cast(text, "timestamp"))


_CASTS = {"bigint": as_long, "double": as_double, "boolean": as_bool, "timestamp": as_instant}


def typed(text: Column, type_name: str) -> Column:
    """Cast scalar text with the lax rule of ``type_name``; strings pass through."""
    return _CASTS[type_name](text) if type_name in _CASTS else text


def scalar_offence(text: Column, type_name: str) -> Column:
    """True when a present, non-null scalar does not cast to ``type_name``."""
    return text.isNotNull() & typed(text, type_name).isNull()


def is_object_line(line: Column) -> Column:
    return line.rlike(OBJECT_START)

"""Strict parsing of a single CSV line.

`from_csv` silently repairs invalid quoting and needs the number of fields in advance, so it can neither
detect a malformed line nor count its fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive quantifiers keep the
# regex engine from recursing on fields of thousands of characters.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def is_well_formed(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner quotes. Return null for an empty field."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )

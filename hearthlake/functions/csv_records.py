"""Strict parsing of CSV records stored in a string column.

``from_csv`` repairs malformed quoting and accepts numbers such as ``NaN`` or ``12d``. Feed
ingestion must reject both, so records are parsed with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid recursion on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+)'
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"


def split_csv_record(line: Column, num_fields: int) -> Column:
    """Split a CSV record into fields; return null if it is malformed or has the wrong field count.

    An unquoted empty field is null, while a quoted one is the empty string.
    """
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(is_well_formed, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to a string, double or integer type; return null if invalid or out of range."""
    if data_type == "string":
        return text
    number = F.trim(text).try_cast(data_type)
    if data_type == "double":
        return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
    return F.when(text.rlike(_INTEGER), number)

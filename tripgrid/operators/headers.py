"""Binding the fields of delimited lines by the names in their file's header.

A header may hold any number of other columns, in any order.  Each line is cut into an
array of texts, from which a field takes the one at its name's place in the header.  So
files of every layout pass through one plan, which needn't know their widths beforehand.

A field in double quotes may hold the separator; its quotes aren't part of the value, and
a doubled quote stands for one.  Empty fields, and those missing because a line stops
early, are NULL.  All other text stays as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from tripgrid.schemas import RAW_FIELDS


def split_fields(line: Column, sep: str = ";") -> Column:
    """The texts between the separators of ``line``, quotes and all."""
    one = re.escape(sep)
    # A separator is put before the line, so that every match starts with one and none is empty.
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf'{one}("[^"]*+(?:""[^"]*+)*+"|[^{one}]*+)'), F.lit(1))


def _unquoted(text: Column) -> Column:
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
    inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(text), F.lit(""))


def header_places(header: Column, sep: str = ";") -> Column:
    """For each trip field, its place in a header line, from 0; -1 if the header lacks it."""
    # Some editors put a byte-order mark at the very start of a file.
    names = F.transform(split_fields(F.regexp_replace(F.coalesce(header, F.lit("")), "^\ufeff", ""), sep), _unquoted)
    return F.transform(F.array(*map(F.lit, RAW_FIELDS)), lambda name: (F.array_position(names, name) - 1).cast("int"))


def missing_fields(places: Column) -> Column:
    """The names of the trip fields that a header lacks, given :func:`header_places`."""
    return F.array_compact(F.array(*(F.when(F.get(places, F.lit(i)) < 0, F.lit(name)) for i, name in enumerate(RAW_FIELDS))))


def bound_fields(values: Column, places: Column) -> list[Column]:
    """The trip fields of a line, given :func:`split_fields` of it and the places in its header."""
    return [_unquoted(F.get(values, F.get(places, F.lit(i)))).alias(name) for i, name in enumerate(RAW_FIELDS)]

"""Code-to-label lookups as literal map expressions.

A literal map keeps the lookup inside whole-stage codegen and costs no join.
Numeric codes are compared as doubles, so 1, 1.0 and '1' find the same label
while 1.5 finds none; text codes are compared exactly (case and spaces count).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_numeric(mapping: Mapping) -> bool:
    return all(isinstance(k, (int, float)) and not isinstance(k, bool) for k in mapping)


def numeric_key(col: Column) -> Column:
    """The code as a double; text that is not a number becomes NULL."""
    return col.try_cast("double")


def _lookup(col: Column, mapping: Mapping) -> Column:
    if _is_numeric(mapping):
        pairs = [x for k, v in mapping.items() for x in (F.lit(float(k)), F.lit(v))]
        key = numeric_key(col)
    else:
        pairs = [x for k, v in mapping.items() for x in (F.lit(str(k)), F.lit(v))]
        key = col.cast("string")
    return F.try_element_at(F.create_map(*pairs), key)


def decode(col: Column, mapping: Mapping, default: str | None = None) -> Column:
    """Label of each code; `default` (NULL unless given) for unmapped and NULL codes."""
    label = _lookup(col, mapping)
    return label if default is None else F.coalesce(label, F.lit(default))


def keep_unmapped(col: Column, mapping: Mapping) -> Column:
    """Label of each code; an unmapped code keeps its own text, NULL stays NULL."""
    return F.coalesce(_lookup(col, mapping), col.cast("string"))

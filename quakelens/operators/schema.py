"""Aligning a stored table's columns with a changed model before a merge.

New model columns are added as typed nulls, columns the model no longer has
are dropped, and columns whose type changed are cast. A stored value that does
not fit its new type fails the run and is named in the error, so no value is lost
without notice. The result has exactly the model's columns, in the model's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fitted(column: str, old: T.DataType, new: T.DataType) -> Column:
    """A column in its new type; a value that doesn't fit, or a number that would lose its fraction, is an error."""
    value = F.col(column)
    cast = value.try_cast(new)
    lost = cast.isNull()
    if isinstance(old, T.NumericType) and isinstance(new, T.IntegralType):
        lost = lost | (cast.cast(old) != value)
    message = F.concat(F.lit(f"Column {column}: no {new.simpleString()} can hold the stored value "), value.cast("string"))
    return F.when(value.isNotNull() & lost, F.raise_error(message).cast(new)).otherwise(cast).alias(column)


def schema_sync(stored: DataFrame, model: T.StructType) -> DataFrame:
    """``stored`` reshaped to ``model``: add new columns, drop removed ones, follow types."""
    have = {f.name: f.dataType for f in stored.schema.fields}
    cols = []
    for f in model.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] != f.dataType:
            cols.append(fitted(f.name, have[f.name], f.dataType))
        else:
            cols.append(F.col(f.name))
    return stored.select(*cols)


def schema_changes(stored: T.StructType, model: T.StructType) -> list[tuple[str, str, str]]:
    """The changes :func:`schema_sync` makes: (column, 'add'|'drop'|'retype', detail)."""
    have = {f.name: f.dataType for f in stored.fields}
    want = {f.name: f.dataType for f in model.fields}
    out = [(n, "add", want[n].simpleString()) for n in want if n not in have]
    out += [(n, "drop", have[n].simpleString()) for n in have if n not in want]
    out += [(n, "retype", f"{have[n].simpleString()} -> {want[n].simpleString()}")
            for n in want if n in have and have[n] != want[n]]
    return out

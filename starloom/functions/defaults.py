"""Unknown-member defaults: the one place where NULL attributes are replaced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.model import FLAG, Attribute

UNKNOWN = "Unknown"


def default_text(col: str | Column, default: str = UNKNOWN) -> Column:
    """NULL text becomes ``default``; other values are kept exactly as stored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(default))


def default_flag(col: str | Column) -> Column:
    """A NULL flag becomes false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def defaulted(attr: Attribute, text_default: str = UNKNOWN) -> Column:
    """The source column of ``attr`` with its unknown-member default, named ``attr.name``."""
    if attr.kind == FLAG:
        return default_flag(attr.source).alias(attr.name)
    return default_text(attr.source, text_default).alias(attr.name)


def flag_label(attr: Attribute) -> Column:
    """The text label of a (defaulted) flag attribute."""
    column, when_true, when_false = attr.label
    return F.when(F.col(attr.name), F.lit(when_true)).otherwise(F.lit(when_false)).alias(column)

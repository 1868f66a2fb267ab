"""Column-level cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, length, lit, lower, rpad, when

from freightloom.schema import INSENSITIVE, NO_DELAY_REASON, SENSITIVE

ID_PAD_CHAR = "x"


def pad_id(identifier: Column, width: int) -> Column:
    """Right-pad an id to ``width`` characters. Longer ids are never truncated, and nulls are preserved."""
    return rpad(identifier, greatest(length(identifier), lit(width)), ID_PAD_CHAR)


def sensitivity_label(is_sensitive: Column) -> Column:
    """Map the temperature sensitivity flag to its stored label. Null is treated as insensitive."""
    return when(is_sensitive, SENSITIVE).otherwise(INSENSITIVE)


def delay_reason_or_default(reason: Column) -> Column:
    """Lowercase the delay reason, defaulting to ``NO_DELAY_REASON`` when it is null."""
    return coalesce(lower(reason), lit(NO_DELAY_REASON))

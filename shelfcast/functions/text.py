"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    java_method,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

# Spark has no function for Unicode normalization, but it ships this class for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def fold_spelling(text: Column) -> Column:
    """Normalize text to Unicode NFC, lowercase it, and trim and collapse spaces."""
    composed = java_method(lit(_NORMALIZER_CLASS), lit("compose"), text, lit(False))
    lowercased = collate(lower(collate(composed, "UNICODE")), "UTF8_BINARY")
    return when(text.isNotNull(), trim(regexp_replace(lowercased, " +", " ")))


def week_label(week_no: Column) -> Column:
    """Format a selling week number as a label, e.g. ``Week12``."""
    return concat(lit("Week"), week_no.cast("string"))

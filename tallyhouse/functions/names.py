"""Extract and normalize quoted names from lines of text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    pandas_udf,
    regexp_replace,
    substring_index,
    trim,
    when,
)


def quoted_name(line: Column | str) -> Column:
    """Extract the text between the first double quote and the next one or the end of the line.

    Return an empty string if the line has no double quote.
    """
    name = substring_index(substring_index(line, '"', 2), '"', -1)
    return when(contains(line, lit('"')), name).otherwise("")


def fold_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapsing and trimming spaces and tabs."""

    # Spark has no Unicode normalization, and its lowercasing can depend on configuration.
    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_lowercase_nfc(name), "[ \t]+", " "))

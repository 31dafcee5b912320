"""Text standardization.

Everything except Unicode decomposition runs as built-in JVM expressions.  Spark has no
built-in NFKD normalization, so ``fold_accents`` is a small Arrow-batched pandas UDF that
decomposes each value and drops its combining marks; it sees one column batch at a time
and holds no state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space inside names: any run of Unicode white-space characters.
_SPACE_RUN = r"(?U)\s+"
# Characters that make a text blank: space, tab, CR and LF.
_BLANK_CHARS = " \t\r\n"


def _fold_udf():
    """The folding UDF, built from a closure so it is shipped to the Python workers by
    value and needs no installed copy of this package there."""
    import unicodedata as ud

    def fold(values: pd.Series) -> pd.Series:
        def one(value: str) -> str:
            decomposed = ud.normalize("NFKD", value)
            return "".join(ch for ch in decomposed if not ud.category(ch).startswith("M"))
        return values.map(one, na_action="ignore")

    return pandas_udf(fold, StringType())


_fold_batch = _fold_udf()


def fold_accents(col: Column | str) -> Column:
    """NFKD-decompose the text and remove its combining marks (accents)."""
    return _fold_batch(F.col(col) if isinstance(col, str) else col)


def blank_to_null(col: Column) -> Column:
    """'' becomes NULL; other values pass through."""
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)


def standardize_name(col: Column | str) -> Column:
    """Fold a place name: NFKD, marks removed, lower case, white space trimmed and
    collapsed to single spaces, '' as NULL.  Case, accents (composed or combining) and
    spacing never change the result."""
    folded = F.lower(fold_accents(col))
    spaced = F.trim(F.regexp_replace(folded, _SPACE_RUN, " "))
    return blank_to_null(spaced)


def lower_trim(col: Column | str) -> Column:
    """Trimmed lower case with '' as NULL (status and category codes)."""
    c = F.col(col) if isinstance(col, str) else col
    return blank_to_null(F.lower(F.trim(c)))


def upper_trim(col: Column | str) -> Column:
    """Trimmed upper case with '' as NULL (state codes)."""
    c = F.col(col) if isinstance(col, str) else col
    return blank_to_null(F.upper(F.trim(c)))


def is_blank(col: Column | str) -> Column:
    """True for a non-NULL text made only of spaces, tabs, CR and LF (or empty).

    Deleting those four characters and testing for an empty rest is a plain string
    operation, cheaper than a regular expression on every value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.translate(c, _BLANK_CHARS, "")) == 0


def with_standard_name(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """``df`` with ``name`` (default: ``col``) replaced by :func:`standardize_name` of
    ``col``, folding each distinct spelling once.

    Place names repeat heavily, so the Python fold runs over the distinct spellings and
    the result is joined back on the raw value; Spark broadcasts the spelling table
    when its measured size allows and shuffles otherwise.
    """
    name = name or col
    spellings = (df.select(F.col(col).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
                 .withColumn("_std", standardize_name(F.col("_raw"))))
    joined = df.join(spellings, df[col] == spellings["_raw"], "left")
    return joined.withColumn(name, F.col("_std")).drop("_raw", "_std")

"""Missing-value markers of text extracts.

Extract files mark missing values with an empty field or one of the markers that
spreadsheet and dataframe tools write. Loads turn exactly these strings into nulls;
anything else, such as ``' NA'`` or ``'Null'``, is data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The default missing-value markers, matched exactly (case and spaces included).
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_token_to_null(col: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """``col`` with every value equal to one of ``tokens`` replaced by null."""
    if not tokens:
        return col
    return F.when(col.isin(list(tokens)), F.lit(None).cast(StringType())).otherwise(col)


def normalize_null_tokens(
    df: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Null out the missing-value markers in the string columns of ``df``.

    Only string columns are touched; other columns and the column order are kept.
    Applying it twice gives the same frame.
    """
    wanted = None if columns is None else set(columns)
    targets = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and (wanted is None or f.name in wanted)
    ]
    if not targets:
        return df
    return df.withColumns({c: null_token_to_null(F.col(c), tokens) for c in targets})

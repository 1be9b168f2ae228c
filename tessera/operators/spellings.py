"""Different spellings of one name, told apart from different names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ids import assign_ids


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def folded(text: Column) -> Column:
    """The text with accents composed, spaces around it and repeated ones removed, in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(_composed(text), " +", " "))), F.lit(""))


def unify_spellings(df: DataFrame, column: str) -> DataFrame:
    """Every distinct text of a column with the name it stands for.

    Texts are spellings of one name if ``folded`` gives the same for both.  The spelling that most rows carry
    stands for all, in a tie the first in code-point order.  Result: name (the text as it is), row_count,
    kept_name, and name_id, which numbers the kept names from 1 in code-point order.  Null and blank texts are left out.
    """
    # Only distinct texts are folded, never whole rows.
    texts = df.groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("row_count")).withColumn("_folded", folded(F.col("name")))
    texts = texts.where("_folded IS NOT NULL")
    kept = texts.groupBy("_folded").agg(F.min(F.struct(-F.col("row_count"), "name"))["name"].alias("kept_name"))
    return texts.join(assign_ids(kept, [F.col("kept_name")], name="name_id"), "_folded").select("name", "row_count", "kept_name", "name_id")

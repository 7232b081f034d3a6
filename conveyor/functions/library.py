"""Ready-made user functions and steps, registered by import path like user code."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@pandas_udf("string")
def normalize_city(s: pd.Series) -> pd.Series:
    """City text trimmed, inner white space collapsed and lower-cased (NULL stays NULL)."""
    return s.str.strip().str.replace(r"\s+", " ", regex=True).str.lower()


@pandas_udf("double")
def sum_of_squares(v: pd.Series) -> float:
    """Sum of squared values (NULLs skipped): an associative aggregate, so partial results add up."""
    return float((v.dropna().astype("float64") ** 2).sum())


def flag_large_orders(spark: SparkSession, df: DataFrame, options: dict) -> DataFrame:
    """Custom transform step: flag orders whose amount reaches ``threshold`` (default 500)."""
    threshold = float(options.get("threshold", 500))
    return df.withColumn("is_large", F.coalesce(F.col("amount") >= F.lit(threshold), F.lit(False)))

"""Register user-written functions by name so later SQL steps can call them.

A function is given as an import path ``package.module:attribute``.  Scalar and
aggregate functions are (preferably Arrow-batched) ``pandas_udf`` objects;
table functions are Python UDTF classes.
"""

from __future__ import annotations

import importlib

from pyspark.sql import SparkSession


def load_object(path: str):
    """The attribute an import path ``package.module:attribute`` (or ``package.module.attribute``) names."""
    if ":" in path:
        module, attr = path.split(":", 1)
    else:
        module, _, attr = path.rpartition(".")
    return getattr(importlib.import_module(module), attr)


def register_function(spark: SparkSession, name: str, path: str) -> None:
    """Register a scalar or aggregate user function for SQL under ``name``."""
    spark.udf.register(name, load_object(path))


def register_table_function(spark: SparkSession, name: str, path: str) -> None:
    """Register a Python UDTF class for SQL (``LATERAL name(...)``) under ``name``."""
    from pyspark.sql.functions import udtf

    obj = load_object(path)
    fn = obj if hasattr(obj, "func") else udtf(obj, returnType=getattr(obj, "returnType", None))
    spark.udtf.register(name, fn)

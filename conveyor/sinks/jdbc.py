"""Database sinks: save-mode writes, staged upserts and increments, and statements around a load.

Rows are written in parallel by Spark's JDBC writer into a staging table; the
merge into the target is then one set-based statement run by the database, so
no row passes through the driver and the merge is atomic on the database side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, save_mode: str = "error", driver: str | None = None,
               create_table_options: str | None = None, create_table_column_types: str | None = None,
               isolation_level: str = "READ_UNCOMMITTED", batch_size: int = 1000, options: dict | None = None) -> None:
    """Insert rows with a save mode, creating the table (with declared column types) when needed."""
    w = df.write.format("jdbc").mode(save_mode).option("url", url).option("dbtable", table)
    w = w.option("isolationLevel", isolation_level).option("batchsize", batch_size)
    if driver:
        w = w.option("driver", driver)
    if create_table_options:
        w = w.option("createTableOptions", create_table_options)
    if create_table_column_types:
        w = w.option("createTableColumnTypes", create_table_column_types)
    w.options(**(options or {})).save()


def execute_statements(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run SQL statements on the database in one transaction through a JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str], increments: list[str] | None = None,
                    keep_old_on_null: bool = False) -> str:
    """A standard SQL MERGE from the staging table into the target.

    ``increments`` columns become old + new (NULL on either side gives NULL);
    with ``keep_old_on_null`` a NULL incoming value keeps the stored one.
    """
    inc = set(increments or [])
    on = " AND ".join(f't."{k}" = s."{k}"' for k in keys)
    sets = []
    for c in columns:
        if c in keys:
            continue
        if c in inc:
            sets.append(f't."{c}" = t."{c}" + s."{c}"')
        elif keep_old_on_null:
            sets.append(f't."{c}" = COALESCE(s."{c}", t."{c}")')
        else:
            sets.append(f't."{c}" = s."{c}"')
    cols = ", ".join(f'"{c}"' for c in columns)
    vals = ", ".join(f's."{c}"' for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(sets)} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def staged_upsert(spark: SparkSession, reduced: DataFrame, url: str, target: str, keys: list[str], staging: str | None = None,
                  increments: list[str] | None = None, keep_old_on_null: bool = False, properties: dict | None = None) -> None:
    """Write rows already reduced to one per key to a staging table, then MERGE them into ``target``."""
    staging = staging or f"{target}_stage"
    write_jdbc(reduced, url, staging, "overwrite", options=properties)
    execute_statements(spark, url, [merge_statement(target, staging, keys, reduced.columns, increments, keep_old_on_null)], properties)


def load_with_hooks(spark: SparkSession, df: DataFrame, url: str, table: str, pre_sql: list[str] | None = None,
                    post_sql: list[str] | None = None, ignore_post_sql_exceptions: bool = False, properties: dict | None = None) -> None:
    """Run ``pre_sql``, append ``df`` to ``table``, then ``post_sql`` only when the load succeeded."""
    if pre_sql:
        execute_statements(spark, url, pre_sql, properties)
    write_jdbc(df, url, table, "append", options=properties)
    if post_sql:
        try:
            execute_statements(spark, url, post_sql, properties)
        except Exception:
            if not ignore_post_sql_exceptions:
                raise

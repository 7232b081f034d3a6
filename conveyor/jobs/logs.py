"""Jobs over landed access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.functions.text import drop_trailing_cr, java_trim, split_padded
from conveyor.operators.replace import replace
from conveyor.operators.split import split_struct
from conveyor.sinks.files import write_files
from conveyor.session import scratch_path
from conveyor.sources.files import read_files
from conveyor.sources.tables import read_table

ACCESS_FIELDS = ["event_time", "city", "method", "path", "status", "latency_ms", "agent"]


def file_day(c: str = "file_path"):
    """The yyyy-MM-dd folder name that follows /landing/access/ in a landed file path."""
    return F.regexp_extract(F.col(c), r"/landing/access/([^/]+)/", 1)


def parse_access_lines(df: DataFrame) -> DataFrame:
    """Split each access-log line on "," into the seven trimmed text fields, plus the file's day ``dt``."""
    line = drop_trailing_cr("raw_message")
    parts = split_padded(line, ",", len(ACCESS_FIELDS))
    return df.select(
        "file_path", "line_no", "landed_at", *[p.alias(n) for n, p in zip(ACCESS_FIELDS, parts)], file_day().alias("dt")
    )


def access_log_split_to_daily_folders(spark: SparkSession, base_dir: str, out_dir: str | None = None, save_mode: str = "error") -> DataFrame:
    """Land access lines as text, split them into fields and write Parquet folders per file day.

    The lines are written as text files and read back with the text reader (one
    row per line), split, then written partitioned by ``dt``.  Returns the rows
    read back from the written folder.
    """
    logs = read_table(spark, base_dir, "log_lines")
    out = out_dir or scratch_path(spark, "access-daily")
    parsed = parse_access_lines(logs)
    write_files(parsed, out, "parquet", save_mode=save_mode, partition_by=["dt"])
    back = read_files(spark, out, "parquet")
    return back.select("file_path", "line_no", "landed_at", *ACCESS_FIELDS, F.col("dt").cast("string").alias("dt"))


def log_lines_split_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut each line at its first two commas into an untrimmed struct (f1, f2, f3)."""
    logs = read_table(spark, base_dir, "log_lines")
    out = split_struct(logs, ["f1", "f2", "f3"], "parts", ",", "raw_message")
    return out.select("file_path", "line_no", "landed_at", "parts")


def log_lines_replace_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite every literal /api/v1/ to /api/v2/, and separately only the first comma to " | "."""
    logs = read_table(spark, base_dir, "log_lines")
    out = replace(logs, "all_replaced", "/api/v1/", "/api/v2/")
    out = replace(out, "first_replaced", ",", " | ", replace_first=True)
    return out.select("file_path", "line_no", "landed_at", "all_replaced", "first_replaced")


def log_lines_replace_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mask every /digits with /:id, and reorder only the first yyyy-MM-dd date to dd/MM/yyyy."""
    logs = read_table(spark, base_dir, "log_lines")
    out = replace(logs, "masked", "/[0-9]+", "/:id", is_regex=True)
    out = replace(out, "first_date", "([0-9]{4})-([0-9]{2})-([0-9]{2})", "$3/$2/$1", is_regex=True, replace_first=True)
    return out.select("file_path", "line_no", "landed_at", "masked", "first_date")


def log_lines_text_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write lines (one trailing CR removed) as a text file set and read them back, one row per line."""
    logs = read_table(spark, base_dir, "log_lines")
    out = out_dir or scratch_path(spark, "log-text")
    write_files(logs.select(drop_trailing_cr("raw_message").alias("value")), out, "text")
    return read_files(spark, out, "text")


def log_lines_named_computed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish log lines under new column names and add computed columns from SQL expressions."""
    from conveyor.plans.job import apply_field_names, apply_computed

    logs = read_table(spark, base_dir, "log_lines").select("file_path", "line_no", "raw_message", "landed_at")
    renamed = apply_field_names(logs, "f,n,msg,arrived")
    return apply_computed(
        renamed,
        {
            "day": "regexp_extract(f, '/landing/access/([^/]+)/', 1)",
            "length": "char_length(msg)",
            "is_comment": "startswith(msg, '#')",
        },
    )


def distinct_lines(parsed: DataFrame) -> DataFrame:
    """Count re-landed copies of a file once: one row per (file_path, line_no)."""
    return parsed.dropDuplicates(["file_path", "line_no"])


def request_latency_percentiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per day and method (rank error at most 1/accuracy of the group)."""
    parsed = distinct_lines(parse_access_lines(read_table(spark, base_dir, "log_lines")))
    ok = parsed.where(F.col("latency_ms").rlike(r"^[0-9]+$")).select(
        F.col("dt").alias("day"), F.upper("method").alias("method"), F.col("latency_ms").try_cast("bigint").alias("lat")
    )
    pct = F.percentile_approx("lat", [0.5, 0.95, 0.99], accuracy)
    agg = ok.groupBy("day", "method").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
    return agg.select("day", "method", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def endpoint_of(path_col) -> F.Column:
    """Path without its query string, each all-digit segment replaced by :id."""
    no_query = F.regexp_replace(path_col, r"\?.*\z", "")
    return F.regexp_replace(no_query, r"/[0-9]+(?=/|\z)", "/:id")


def top_paths_by_hits(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` endpoints by hits (ties by endpoint), with error counts; a top-k report."""
    parsed = distinct_lines(parse_access_lines(read_table(spark, base_dir, "log_lines")))
    hits = (
        parsed.where(F.col("path") != "")
        .groupBy(endpoint_of(F.col("path")).alias("endpoint"))
        .agg(F.count(F.lit(1)).alias("hits"), F.count(F.when(F.col("status").startswith("5"), 1)).alias("errors"))
    )
    ranked = hits.orderBy(F.desc("hits"), F.asc("endpoint")).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("hits"), F.asc("endpoint"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "endpoint", "hits", "errors")


def _jtrim(e: str) -> str:
    """DuckDB text of a Java-style trim of characters up to U+0020."""
    return f"regexp_replace({e}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_ACCESS_PARTS_SQL = """
  SELECT file_path, line_no, landed_at,
         regexp_extract(file_path, '/landing/access/([^/]+)/', 1) AS dt,
         string_split(regexp_replace(raw_message, '\\r$', ''), ',') AS p
  FROM log_lines
"""

# Reference SQL (DuckDB): lines split into trimmed parts.
ACCESS_LOG_FIELDS_SQL = f"""
WITH s AS ({_ACCESS_PARTS_SQL})
SELECT file_path, line_no, landed_at,
  {", ".join(f"coalesce({_jtrim(f'p[{i + 1}]')}, '') AS {n}" for i, n in enumerate(ACCESS_FIELDS))}, dt
FROM s
"""

# Reference SQL (DuckDB): hits and errors of the top twenty endpoints.
TOP_PATHS_BY_HITS_SQL = f"""
WITH f AS ({ACCESS_LOG_FIELDS_SQL}),
d AS (SELECT DISTINCT ON (file_path, line_no) * FROM f),
e AS (
  SELECT regexp_replace(regexp_replace(path, '\\?.*$', ''), '/[0-9]+(/|$)', '/:id\\1', 'g') AS endpoint, status
  FROM d WHERE path <> ''
),
g AS (SELECT endpoint, count(*) AS hits, count(*) FILTER (WHERE starts_with(status, '5')) AS errors FROM e GROUP BY endpoint)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, endpoint) AS INTEGER) AS rank, endpoint, hits, errors
FROM g ORDER BY hits DESC, endpoint LIMIT 20
"""

# Reference SQL (DuckDB): exact group sizes for the latency percentiles.
LATENCY_COUNTS_SQL = f"""
WITH f AS ({ACCESS_LOG_FIELDS_SQL}),
d AS (SELECT DISTINCT ON (file_path, line_no) * FROM f)
SELECT dt AS day, upper(method) AS method, count(*) AS n
FROM d WHERE regexp_full_match(latency_ms, '[0-9]+') GROUP BY 1, 2
"""

# Reference SQL (DuckDB): renamed log lines with computed columns.
LOG_LINES_COMPUTED_SQL = """
SELECT file_path AS f, line_no AS n, raw_message AS msg, landed_at AS arrived,
  regexp_extract(file_path, '/landing/access/([^/]+)/', 1) AS day,
  CAST(length(raw_message) AS INTEGER) AS length, starts_with(raw_message, '#') AS is_comment
FROM log_lines
"""

# Reference SQL (DuckDB): literal replacements in log lines.
LOG_LINES_REPLACE_LITERAL_SQL = """
SELECT file_path, line_no, landed_at, replace(raw_message, '/api/v1/', '/api/v2/') AS all_replaced,
  CASE WHEN strpos(raw_message, ',') > 0
       THEN substr(raw_message, 1, strpos(raw_message, ',') - 1) || ' | ' || substr(raw_message, strpos(raw_message, ',') + 1)
       ELSE raw_message END AS first_replaced
FROM log_lines
"""

# Reference SQL (DuckDB): regex replacements in log lines.
LOG_LINES_REPLACE_REGEX_SQL = """
SELECT file_path, line_no, landed_at, regexp_replace(raw_message, '/[0-9]+', '/:id', 'g') AS masked,
  regexp_replace(raw_message, '([0-9]{4})-([0-9]{2})-([0-9]{2})', '\\3/\\2/\\1') AS first_date
FROM log_lines
"""

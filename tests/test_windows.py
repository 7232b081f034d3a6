from pyspark.sql import Window
from pyspark.sql import functions as F

from conveyor.operators.windows import sequence_neighbours


def test_chunked_scan_matches_plain_window_on_one_hot_key(spark):
    # Made-up rows: one key holds most rows, with NULL values and ties, over many chunks.
    rows = [("hot", i, None if i % 7 == 0 else float(i % 5)) for i in range(400)]
    rows += [("cold", i, float(i)) for i in range(5)] + [("solo", 0, None)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = sequence_neighbours(df, "k", [F.col("t")], "v", chunks=16, sum_col="v", lookback=2)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k", "t",
        F.row_number().over(w).alias("seq"),
        F.lag("v", 1).over(w).alias("prev_1"),
        F.lag("v", 2).over(w).alias("prev_2"),
        F.lead("v", 1).over(w).alias("next_1"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_sum"),
    )
    cols = ["k", "t", "seq", "prev_1", "prev_2", "next_1", "run_sum"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    assert got.select("__chunk" if "__chunk" in got.columns else "k").count() == len(rows)

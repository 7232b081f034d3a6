import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from conveyor.streaming.landing import land_slices
from conveyor.streaming.paths import NEVER, PURCHASE, TOUCH, follow, purchase_paths, state_on_disk
from conveyor.streaming.run import run_to_files
from conveyor.streaming.sources import read_landed


def test_idle_users_start_anew_after_a_restart(spark, tmp_out):
    """Made-up messages: one user pauses for over a day, one for exactly a day, one is always active."""
    start, rows = dt.datetime(2024, 3, 1), []

    def add(user, seconds, kind):
        rows.append(("app_events", 0, len(rows), user, kind and f'{{"type": "{kind}"}}', start + dt.timedelta(seconds=seconds)))

    day = 86_400
    for user, pause in (("idle", day + 1), ("just", day)):
        for seconds, kind in ((0, " VIEW"), (5, "click"), (5 + pause, "view"), (6 + pause, "purchase"), (7 + pause, "purchase")):
            add(user, seconds, kind)
    for hour in range(0, 240, 12):
        add("active", 3600 * hour, None if hour % 24 else "view")
    add("active", 240 * 3600, "purchase")
    schema = "topic string, kafka_partition int, msg_offset bigint, msg_key string, raw_message string, broker_ts timestamp"
    messages = spark.createDataFrame(rows + rows[:7], schema)
    with state_on_disk(spark):
        for _ in land_slices(messages, "broker_ts", f"{tmp_out}/in", 5):  # every slice restarts the query
            run_to_files(purchase_paths(read_landed(spark, f"{tmp_out}/in", messages.schema)), f"{tmp_out}/out", f"{tmp_out}/ckpt")
    found = spark.read.parquet(f"{tmp_out}/out").withColumn("first", F.unix_seconds("first_touch_at") - int(start.replace(tzinfo=dt.timezone.utc).timestamp()))
    got = sorted((r.msg_key, r.msg_offset, r.touches, r.first) for r in found.collect())
    assert got == [("active", 30, 10, 0), ("idle", 3, 1, 6 + day), ("idle", 4, 0, None), ("just", 8, 3, 0), ("just", 9, 0, None)]


def test_users_of_a_group_are_followed_together():
    """Made-up messages of many users in one group, some delivered again, against a plain walk through each user's own."""
    random.seed(11)
    messages = [(f"u{random.randrange(40)}", at, at % 3, at, random.choice([0, TOUCH, TOUCH, PURCHASE])) for at in range(0, 6000, 3)]
    want, memory = [], {}
    for user, at, partition, offset, kind in messages:
        last, touches, first = memory.get(user, (at, 0, None))
        if at - last > 200:
            touches, first = 0, None
        if kind == PURCHASE:
            want.append((partition, offset, user, at, touches, first))
            touches, first = 0, None
        elif kind == TOUCH:
            touches, first = touches + 1, at if first is None else first
        memory[user] = at, touches, first
    got, known = [], None
    for start in range(0, len(messages), 500):
        part = messages[max(0, start - 50) : start + 500]
        rows = pd.DataFrame(random.sample(part, len(part)) + part[:20], columns=["msg_key", "at", "kafka_partition", "msg_offset", "kind"])
        rows["touches"] = (rows["kind"] == TOUCH).astype("int64")
        rows["first_at"] = rows["at"].where(rows["kind"] == TOUCH, NEVER)
        found, known = follow(rows, known, 200)
        got += [tuple(None if pd.isna(x) else x for x in row) for row in found.itertuples(index=False)]
    assert sorted(got, key=lambda r: r[1]) == want
    assert {r.msg_key: (r.at, r.touches, None if r.first_at == NEVER else r.first_at) for r in known.itertuples()} == memory

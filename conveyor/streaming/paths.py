"""What led to a purchase: per-user memory of a message stream that expires when the user stays idle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from conveyor.functions.json import is_json_object
from conveyor.functions.text import norm_lower

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KNOWN, TOUCH, PURCHASE = -1, 1, 2
#: Users are remembered in so many groups.
GROUPS = 256
#: What orders a user's messages.
PLACE = ["at", "kafka_partition", "msg_offset"]
NEVER = np.iinfo(np.int64).max
PATHS = "kafka_partition int, msg_offset bigint, msg_key string, purchased_at bigint, touches bigint, first_touch_at bigint"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile keep their state in RocksDB, on disk and in the checkpoint, not in the executors' heap."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def _stored(memory: pd.DataFrame) -> tuple[bytes]:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(memory, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return (sink.getvalue().to_pybytes(),)


class PurchasePaths(StatefulProcessor):
    """Remembers each user's touches since the last purchase, or since a pause longer than ``idle`` microseconds.

    A key is a group of users.  Their memory is one value, read and written once a micro-batch, and their
    messages are followed together.  Users who were idle for too long are dropped whenever the group has messages,
    or by the group's timer.
    """

    def __init__(self, idle: int):
        self.idle = idle

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.memory = handle, handle.getValueState("memory", "users binary")

    def _known(self) -> pd.DataFrame:
        return pa.ipc.open_stream(self.memory.get()[0]).read_pandas()

    def _active(self, memory: pd.DataFrame, timerValues) -> pd.DataFrame:
        return memory[(memory["at"] + self.idle) // 1000 >= timerValues.getCurrentWatermarkInMs()]

    def _watch(self, memory: pd.DataFrame) -> None:
        self.handle.registerTimer((int(memory["at"].max()) + self.idle) // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        messages = pd.concat([r[["msg_key", *PLACE, "kind"]] for r in rows], ignore_index=True)
        messages["touches"] = (messages["kind"] == TOUCH).astype("int64")
        messages["first_at"] = messages["at"].where(messages["kind"] == TOUCH, NEVER)
        known = self._known() if self.memory.exists() else None
        found, memory = follow(messages, known, self.idle)
        if known is None:
            self._watch(memory)
        self.memory.update(_stored(self._active(memory, timerValues)))
        if len(found):
            yield found

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        memory = self._active(self._known(), timerValues)
        if len(memory):
            self.memory.update(_stored(memory))
            self._watch(memory)
        else:
            self.memory.clear()
        return iter(())

    def close(self) -> None:
        pass


def follow(messages: pd.DataFrame, known: pd.DataFrame | None, idle: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The purchases among the messages of some users, and what to remember of each user after them.

    What is known of a user stands in the place of the user's last message.
    """
    rows = messages if known is None else pd.concat([known.assign(kind=KNOWN), messages], ignore_index=True)
    rows["user"] = pd.factorize(rows["msg_key"])[0]
    order = np.lexsort([rows["kind"] != KNOWN, *(rows[c] for c in reversed(PLACE)), rows["user"]])
    rows = rows.iloc[order].drop_duplicates(["user", *PLACE])
    if known is not None:  # what is not after a user's last message was delivered again
        is_known = rows["kind"] == KNOWN
        by_user = is_known.groupby(rows["user"])
        rows = rows[by_user.cummax() | ~by_user.transform("any")]
    user, at, kind = (rows[c].to_numpy() for c in ("user", "at", "kind"))
    other = np.diff(user) != 0
    starts = np.flatnonzero(np.concatenate([[True], other | (np.diff(at) > idle) | (kind[:-1] == PURCHASE)]))
    ends = np.append(starts[1:], len(rows)) - 1
    paths = rows.iloc[ends].assign(
        touches=np.add.reduceat(rows["touches"].to_numpy(), starts), first_at=np.minimum.reduceat(rows["first_at"].to_numpy(), starts)
    )
    bought = paths["kind"] == PURCHASE
    found = paths[bought].rename(columns={"at": "purchased_at", "first_at": "first_touch_at"})
    found["first_touch_at"] = found["first_touch_at"].astype("Int64").mask(found["first_touch_at"] == NEVER)
    memory = paths.drop_duplicates("user", keep="last")
    emptied = memory["kind"] == PURCHASE
    memory = memory.assign(touches=memory["touches"].mask(emptied, 0), first_at=memory["first_at"].mask(emptied, NEVER))
    return found[["kafka_partition", "msg_offset", "msg_key", "purchased_at", "touches", "first_touch_at"]], memory[["msg_key", *PLACE, "touches", "first_at"]]


def purchase_paths(stream: DataFrame, idle_seconds: int = 86_400) -> DataFrame:
    """One row for each purchase: how many views and clicks its user had before it, and when the first was.

    A purchase empties the user's memory, and so does a pause of more than ``idle_seconds``
    between two messages of any kind.  Messages must arrive in the order of ``broker_ts``, though in any
    order within a micro-batch; one that is not after the user's last is a redelivered copy.  Start
    the query within :func:`state_on_disk`.
    """
    kind = F.when(is_json_object("raw_message"), norm_lower(F.from_json("raw_message", "type string")["type"]))
    rows = stream.where("topic = 'app_events' and msg_key is not null").withWatermark("broker_ts", "0 seconds").select(
        "msg_key", "broker_ts", F.unix_micros("broker_ts").alias("at"), "kafka_partition", "msg_offset",
        F.when(kind.isin("view", "click"), TOUCH).when(kind == "purchase", PURCHASE).otherwise(0).alias("kind"),
    )
    rows = rows.withColumn("users", F.pmod(F.xxhash64("msg_key"), F.lit(GROUPS)))
    found = rows.groupBy("users").transformWithStateInPandas(PurchasePaths(1_000_000 * idle_seconds), PATHS, "append", "eventTime")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("purchased_at", "first_touch_at")})

"""Debouncing page visits continuously as the request log streams in.

Requests may arrive up to ``delay`` behind the latest time already seen, and
they are placed by time, not dropped.  So each micro-batch:

1. adds the new tracked requests to the pending rows of earlier batches;
2. advances the clock to the latest time seen; every pending row older than
   ``clock - delay`` can no longer be preceded by a later arrival, so it is
   released;
3. runs the same sorted debounce as the batch job over the released rows,
   seeded per (session, URL) with the last kept time from the state table
   (identical repeats count once, as no time passes between them);
4. appends the writable kept rows to the visit table (partitioned by date),
   and writes the new state: pending rows, last kept time per key (keys whose
   last kept time is 30 s behind the release point are expired - no later row
   can fall within 30 s of it) and the clock.

At the end of input, :meth:`VisitStream.flush` releases what is still pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortfall.operators import visits as V
from shortfall.operators.joins import keyed_join
from shortfall.streaming.store import BatchStore

KEY_STATE = T.StructType([
    T.StructField("session_key", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("last_kept_us", T.LongType()),
])
CLOCK = T.StructType([T.StructField("clock_us", T.LongType())])
PENDING = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("session_key", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("full_url", T.StringType()), T.StructField("ip_address", T.StringType()),
    T.StructField("referer", T.StringType()), T.StructField("user_agent", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("timestamp", T.TimestampType()),
])


class VisitStream:
    def __init__(self, spark: SparkSession, out_dir: str, delay_seconds: int = 600,
                 seconds: int = V.DEBOUNCE_SECONDS):
        self.spark = spark
        self.store = BatchStore(spark, f"{out_dir}/batches")
        self.final = BatchStore(spark, f"{out_dir}/final")
        self.delay_us = delay_seconds * 1_000_000
        self.seconds = seconds

    def _state(self, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        prev = self.store.latest_before(batch_id)
        if prev is None:
            empty = self.spark.createDataFrame
            return empty([], PENDING), empty([], KEY_STATE), empty([(None,)], CLOCK)
        return (self.store.read(prev, "pending", PENDING), self.store.read(prev, "key_state", KEY_STATE),
                self.store.read(prev, "clock", CLOCK))

    def _release(self, pending: DataFrame, keys: DataFrame, release_us) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Debounce rows older than ``release_us``; returns (visits, new key state, still pending)."""
        ready = pending.filter(F.unix_micros("timestamp") < release_us)
        waiting = pending.filter(F.unix_micros("timestamp") >= release_us)
        seeded = keyed_join(ready, keys, V.VISIT_KEY, "left")
        kept = V.debounce(seeded, seconds=self.seconds, prev_kept="last_kept_us").checkpoint(eager=True)
        latest = kept.select(*V.VISIT_KEY, F.unix_micros("timestamp").alias("last_kept_us"))
        live = (keys.unionByName(latest).filter(F.col("last_kept_us") + F.lit(self.seconds * 1_000_000) > release_us)
                .groupBy(*V.VISIT_KEY).agg(F.max("last_kept_us").alias("last_kept_us")))
        return V.writable(kept).select(*V.VISIT_COLUMNS), live, waiting

    def _write(self, store: BatchStore, batch_id: int, visits: DataFrame, keys: DataFrame,
               waiting: DataFrame, clock: DataFrame) -> None:
        folder = store.begin(batch_id)
        (visits.withColumn("visit_date", F.to_date("timestamp"))
         .write.partitionBy("visit_date").parquet(f"{folder}/page_visits"))
        keys.write.parquet(f"{folder}/key_state")
        waiting.write.parquet(f"{folder}/pending")
        clock.write.parquet(f"{folder}/clock")
        store.commit(folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pending, keys, clock = self._state(batch_id)
        fresh = V.shape_visits(V.tracked_requests(batch)).select(*PENDING.fieldNames())
        buffer = pending.unionByName(fresh).checkpoint(eager=True)
        seen = buffer.agg(F.max(F.unix_micros("timestamp")).alias("m")).first()["m"]
        before = clock.first()["clock_us"]
        known = [v for v in (seen, before) if v is not None]
        now = max(known) if known else None
        release_us = (now - self.delay_us) if now is not None else None
        if release_us is None:
            visits, live, waiting = buffer.limit(0), keys, buffer
        else:
            visits, live, waiting = self._release(buffer, keys, F.lit(release_us))
        new_clock = self.spark.createDataFrame([(now,)], CLOCK)
        self._write(self.store, batch_id, visits, live, waiting, new_clock)

    def flush(self) -> None:
        """End of input: release every pending row."""
        done = self.store.committed()
        if not done:
            return
        last = done[max(done)]
        pending = self.store.read(last, "pending", PENDING)
        keys = self.store.read(last, "key_state", KEY_STATE)
        clock = self.store.read(last, "clock", CLOCK)
        visits, live, waiting = self._release(pending, keys, F.lit(2 ** 62))
        self._write(self.final, max(done), visits, live, waiting, clock)

    def visits(self) -> DataFrame:
        # Rows flushed after an earlier batch were still pending, so later batches have released them too.
        last = max(self.store.committed(), default=None)
        flushed = self.final.committed().get(last)
        parts = [self.store.read_all("page_visits"),
                 self.final.read(flushed, "page_visits").withColumn("batch_id", F.lit(last)) if flushed else None]
        frames = [p for p in parts if p is not None]
        if not frames:
            return self.spark.createDataFrame([], PENDING)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*V.VISIT_COLUMNS)

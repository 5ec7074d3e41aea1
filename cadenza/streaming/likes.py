"""Like stream: keep event log, counter and trailing top list current.

Raw likes arrive as Parquet files in a landing folder. Each micro-batch is
applied as one catalog version (see `cadenza.plans.likes.apply_likes`):
accepted likes are appended to the log, rejects to the reject table, the
counter is updated and the trailing top list is recomputed as of the latest
`received_at` consumed so far. All four are published together, so readers
always see a log, counter and list that describe the same likes.

Exactly once: the version records the stream and its micro-batch id. A batch
that Spark replays after a restart finds its id already published and is
skipped; a stream with a new checkpoint starts anew, and likes that are in the
log already are dropped by event id.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza import schemas
from cadenza.operators import likes as L
from cadenza.plans.likes import apply_likes
from cadenza.sources import catalog_store
from cadenza.streaming.progress import stream_id, stream_progress, with_stream

PROGRESS_BATCH = "like_batch"
PROGRESS_AS_OF = "max_received_at"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def read_like_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw likes (event_id, track_id, created_at, received_at) as files arrive."""
    return (spark.readStream.schema(schemas.LIKE_EVENTS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def like_batch_writer(store_root: str, checkpoint_dir: str, catalog: dict[str, DataFrame],
                      window_minutes: int = L.DEFAULT_WINDOW, limit: int = L.DEFAULT_LIMIT):
    """The foreachBatch function that applies one micro-batch exactly once."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = catalog_store.latest_manifest(spark, store_root)
        stream = stream_id(spark, checkpoint_dir)
        if int(stream_progress(last, stream).get(PROGRESS_BATCH, -1)) >= batch_id:
            return
        micros = batch.agg(F.unix_micros(F.max("received_at"))).first()[0]
        newest = _EPOCH + timedelta(microseconds=micros) if micros is not None else None
        previous = last.progress.get(PROGRESS_AS_OF) if last is not None else None
        as_of = _later(newest, datetime.fromisoformat(previous) if previous else None)
        if as_of is None:
            return
        apply_likes(spark, store_root, batch, catalog, top_as_of=as_of, window_minutes=window_minutes,
                    limit=limit, base=last,
                    progress={PROGRESS_AS_OF: as_of.isoformat()} | with_stream(last, stream, {PROGRESS_BATCH: batch_id}))

    return apply_batch


def _later(a: datetime | None, b: datetime | None) -> datetime | None:
    vals = [_utc(v) for v in (a, b) if v is not None]
    return max(vals) if vals else None


def _utc(v: datetime) -> datetime:
    return v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc)


def run_like_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str,
                    catalog: dict[str, DataFrame], *, window_minutes: int = L.DEFAULT_WINDOW,
                    limit: int = L.DEFAULT_LIMIT, max_files_per_trigger: int = 1,
                    available_now: bool = True) -> StreamingQuery:
    """Start the like stream; with `available_now` it stops once the landing folder is consumed."""
    writer = (read_like_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(like_batch_writer(store_root, checkpoint_dir, catalog, window_minutes, limit))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

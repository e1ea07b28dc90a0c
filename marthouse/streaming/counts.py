"""Streaming daily counts of chat messages and posted payments.

Both streams may deliver a row more than once.  Messages arrive at most four
days after they were sent, so their duplicates are dropped with state kept
for the watermark delay only; payments carry no such bound, so every posted
payment id is remembered (a large-state job: run it with the RocksDB state
store, which the recommended session settings select).  The aggregates are
small (days × types) and kept in complete mode; each batch writes the whole
result as a new version, which makes replays harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.streaming.storage import read_snapshot, stream_table, write_snapshot

# Messages arrive at most this long after they were sent.
MESSAGE_DELAY = "4 days"

MESSAGE_COUNTS = "day date, message_type string, messages bigint, chats bigint"
PAYMENT_TOTALS = "day date, payment_type string, payments bigint, amount double"


def _run(df: DataFrame, root: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, root, batch_id)

    (df.writeStream.outputMode("complete").foreachBatch(write)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _timed_messages(spark: SparkSession, base: str, max_files: int | None) -> DataFrame:
    return (stream_table(spark, base, "chat_messages", max_files)
            .withColumn("_event_at", F.col("sent_at").cast("timestamp"))
            .withWatermark("_event_at", MESSAGE_DELAY)
            .withColumn("day", F.to_date("sent_at")))


def run_staff_message_counts(spark: SparkSession, base: str, root: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Two deduplicating streams: one message per id, one row per chat, day and type."""
    messages = (_timed_messages(spark, base, max_files_per_trigger)
                .dropDuplicatesWithinWatermark(["message_id"])
                .groupBy("day", "message_type").agg(F.count(F.lit(1)).alias("messages")))
    chats = (_timed_messages(spark, base, max_files_per_trigger)
             .dropDuplicatesWithinWatermark(["chat_id", "day", "message_type"])
             .groupBy("day", "message_type").agg(F.count(F.lit(1)).alias("chats")))
    _run(messages, f"{root}/messages", f"{root}/_checkpoints/messages")
    _run(chats, f"{root}/chats", f"{root}/_checkpoints/chats")


def read_staff_message_counts(spark: SparkSession, root: str) -> DataFrame:
    messages = read_snapshot(spark, f"{root}/messages",
                             "day date, message_type string, messages bigint")
    chats = read_snapshot(spark, f"{root}/chats", "day date, message_type string, chats bigint")
    joined = messages.join(chats, (messages.day == chats.day)
                           & messages.message_type.eqNullSafe(chats.message_type), "full")
    return joined.select(F.coalesce(messages.day, chats.day).alias("day"),
                         F.coalesce(messages.message_type, chats.message_type)
                         .alias("message_type"),
                         F.coalesce(messages.messages, F.lit(0)).alias("messages"),
                         F.coalesce(chats.chats, F.lit(0)).alias("chats"))


def run_payment_daily_totals(spark: SparkSession, base: str, root: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Posted payments (status > 0, paid) once per id, totalled per day and type."""
    posted = (stream_table(spark, base, "payments", max_files_per_trigger)
              .where((F.col("status") > 0) & F.col("paid_at").isNotNull())
              .dropDuplicates(["payment_id"]))
    totals = (posted.groupBy(F.to_date("paid_at").alias("day"), "payment_type")
              .agg(F.count(F.lit(1)).alias("payments"),
                   F.sum("amount").alias("amount")))
    _run(totals, f"{root}/totals", f"{root}/_checkpoints/totals")


def read_payment_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    totals = read_snapshot(spark, f"{root}/totals", PAYMENT_TOTALS)
    return totals.select("day", "payment_type", "payments",
                         F.col("amount").cast("double").alias("amount"))

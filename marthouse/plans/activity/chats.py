"""Staff chat activity, reply times and the per-employee activity summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse import config
from marthouse.functions.columns import full_name_padded
from marthouse.plans.activity.payments import (attribute_payments, daily_receipts_refunds,
                                               invoice_totals_daily)
from marthouse.sources.tables import Sources


def staff_messages(messages: DataFrame, employees: DataFrame) -> DataFrame:
    """Staff messages (not from clients; plain or audio) whose author is a known employee."""
    names = employees.select(full_name_padded().alias("author_name")).distinct()
    kept = messages.where((F.col("message_type") != config.CLIENT_MESSAGE)
                          & (F.col("service_type").isNull()
                             | (F.col("service_type") == config.AUDIO_MESSAGE)))
    return kept.join(names, "author_name", "left_semi")


def staff_chat_activity(messages: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct staff messages per day and distinct chats per month, per author."""
    staff = staff_messages(messages, employees)
    per_day = (staff.groupBy(F.to_date("sent_at").alias("day"), "author_name")
               .agg(F.count_distinct("message_id").alias("count"))
               .withColumn("kind", F.lit("messages")))
    per_month = (staff.groupBy(F.trunc(F.to_date("sent_at"), "MM").alias("day"), "author_name")
                 .agg(F.count_distinct("chat_id").alias("count"))
                 .withColumn("kind", F.lit("chats")))
    return per_day.unionByName(per_month).select("kind", "day", "author_name", "count")


def first_response_times(messages: DataFrame) -> DataFrame:
    """Client waits for the first operator reply, summarised per chat and month.

    A client message opens a wait when the message before it (among client
    and operator messages of the chat, by sent_at then message_id) is not a
    client message.  The wait ends at the next operator message.

    A busy chat is not sorted in one task: messages are ordered within
    (chat, day) slices, and what crosses a slice boundary comes from a small
    per-chat-day summary (the type of the day's last message and the day's
    first operator message), ordered per chat over its days only.
    """
    talk = (messages.dropDuplicates(["message_id"])
            .where(F.col("message_type").isin(config.CLIENT_MESSAGE, config.OPERATOR_MESSAGE))
            .withColumn("_day", F.to_date("sent_at")))
    operator_at = F.when(F.col("message_type") == config.OPERATOR_MESSAGE, F.col("sent_at"))
    days = (talk.groupBy("chat_id", "_day")
            .agg(F.max_by("message_type", F.struct("sent_at", "message_id")).alias("_last_type"),
                 F.min(operator_at).alias("_first_reply")))
    by_day = Window.partitionBy("chat_id").orderBy("_day")
    later_days = (Window.partitionBy("chat_id").orderBy(F.col("_day").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    edges = days.select(
        "chat_id", "_day",
        F.lag("_last_type").over(by_day).alias("_type_before"),
        F.last("_first_reply", ignorenulls=True).over(later_days).alias("_reply_after"))
    forward = Window.partitionBy("chat_id", "_day").orderBy("sent_at", "message_id")
    backward = (Window.partitionBy("chat_id", "_day")
                .orderBy(F.col("sent_at").desc(), F.col("message_id").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    marked = (talk.join(edges, ["chat_id", "_day"])
              .withColumn("_prev", F.coalesce(F.lag("message_type").over(forward),
                                              F.col("_type_before")))
              .withColumn("_reply", F.coalesce(F.last(operator_at, ignorenulls=True)
                                               .over(backward), F.col("_reply_after"))))
    is_client = F.col("message_type") == config.CLIENT_MESSAGE
    waits = (marked.where(is_client & (F.col("_prev").isNull()
                                       | (F.col("_prev") != config.CLIENT_MESSAGE))
                          & F.col("_reply").isNotNull())
             .select("chat_id", F.trunc("_day", "MM").alias("month"),
                     ((F.unix_micros(F.col("_reply").cast("timestamp"))
                       - F.unix_micros(F.col("sent_at").cast("timestamp"))) / 1e6)
                     .alias("seconds")))
    return (waits.groupBy("chat_id", "month")
            .agg(F.count(F.lit(1)).alias("waits"),
                 F.percentile("seconds", 0.5).alias("median_seconds"),
                 F.max("seconds").alias("max_seconds")))


def activity_summary(payments: DataFrame, docs: DataFrame, employees: DataFrame,
                     messages: DataFrame) -> DataFrame:
    """Finance, message and chat rows per employee and day, stacked unmerged."""
    receipts = daily_receipts_refunds(attribute_payments(payments, docs))
    invoices = invoice_totals_daily(docs)
    zero_l, zero_d = F.lit(0).cast("bigint"), F.lit(0.0)
    finance = (invoices.select("day", "employee_id", "count_outbills", "outbill_summ",
                               zero_l.alias("count_payments"), zero_d.alias("revenue"),
                               zero_l.alias("count_returns"), zero_d.alias("returns"))
               .unionByName(receipts.select("day", "employee_id",
                                            zero_l.alias("count_outbills"),
                                            zero_d.alias("outbill_summ"),
                                            "count_payments", "revenue",
                                            "count_returns", "returns"))
               .groupBy("day", "employee_id")
               .agg(*[F.sum(c).alias(c) for c in
                      ("count_outbills", "outbill_summ", "count_payments", "revenue",
                       "count_returns", "returns")]))
    staff = employees.select("employee_id", full_name_padded().alias("_name"))
    finance_rows = (finance.join(staff, "employee_id", "left")
                    .select("day",
                            F.when(F.col("_name").isNull(), F.lit(config.UNKNOWN_EMPLOYEE))
                            .otherwise(F.col("_name")).alias("employee_name"),
                            zero_l.alias("count_chats"), zero_l.alias("count_messages"),
                            "count_outbills", F.coalesce("outbill_summ", zero_d).alias("outbill_summ"),
                            "count_payments", "revenue", "count_returns", "returns"))
    activity = staff_chat_activity(messages, employees)

    def chat_rows(kind: str, target: str) -> DataFrame:
        other = "count_chats" if target == "count_messages" else "count_messages"
        return (activity.where(F.col("kind") == kind)
                .select("day", F.col("author_name").alias("employee_name"),
                        F.col("count").alias(target), zero_l.alias(other),
                        zero_l.alias("count_outbills"), zero_d.alias("outbill_summ"),
                        zero_l.alias("count_payments"), zero_d.alias("revenue"),
                        zero_l.alias("count_returns"), zero_d.alias("returns")))

    return (finance_rows
            .unionByName(chat_rows("messages", "count_messages"))
            .unionByName(chat_rows("chats", "count_chats")))


def staff_chat_activity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return staff_chat_activity(src.chat_messages, src.employees)


def chat_first_response_time_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return first_response_times(Sources(spark, sf_dir).chat_messages)


def employee_activity_summary_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return activity_summary(src.payments, src.trade_docs, src.employees, src.chat_messages)

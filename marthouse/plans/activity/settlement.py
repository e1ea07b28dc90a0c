"""Clients' invoices and refunds settled with their payments, oldest first.

Both flows of a client are laid end to end on one line of money: what a client
owes from the oldest debit on, and what came in from the oldest credit on.  A
debit and a credit that cover the same stretch of the line settle each other, so
the matching needs two running totals and no pairs of documents and payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse import config
from marthouse.operators.running import carry_forward, running_total
from marthouse.sources.tables import Sources

REFUND = "refund"


def money_flows(docs: DataFrame, payments: DataFrame) -> DataFrame:
    """client_id, is_debit, at, kind, id and amount of every posted debit and credit.

    A payment belongs to the client of the live invoice or delivery that it
    names; of several with one key the first counts.
    """
    live = docs.where(F.col("deleted") == 0)
    owner = (live.where(F.col("doc_type").isin(config.INVOICE, config.DELIVERY))
             .groupBy("doc_key").agg(F.min_by("client_id", "doc_id").alias("client_id")))
    refund = F.col("payment_type") == config.PAYMENT_OUTGOING
    posted = (payments.dropDuplicates(["payment_id"])
              .where((F.col("status") > 0) & (F.col("amount") > 0) & F.col("paid_at").isNotNull())
              .where(refund | F.col("payment_type").isin(config.PAYMENT_INCOMING, config.PAYMENT_CARD)))
    paid = posted.join(owner, "doc_key").select(
        "client_id", refund.alias("is_debit"), F.col("paid_at").alias("at"), F.lit(REFUND).alias("kind"),
        F.col("payment_id").alias("id"), "amount")
    owed = live.where((F.col("doc_type") == config.INVOICE) & (F.col("invoice_total") > 0)).select(
        "client_id", F.lit(True).alias("is_debit"), F.col("doc_date").alias("at"), F.lit(config.INVOICE).alias("kind"),
        F.col("doc_id").alias("id"), F.col("invoice_total").alias("amount"))
    return owed.unionByName(paid)


def settle(flows: DataFrame) -> DataFrame:
    """One row for each debit and credit that share money, with the shared amount and the delay in days."""
    placed = running_total(flows, ["client_id", "is_debit"], ["at", "kind", "id"], "amount", "start")
    entry = F.struct("kind", "id", "at", (F.col("start") + F.col("amount")).alias("end"))
    # a stretch of the line begins where a debit or a credit begins; no two of one side begin together
    begins = placed.groupBy("client_id", "start").agg(F.max(F.when(F.col("is_debit"), entry)).alias("debit"),
                                                      F.max(F.when(~F.col("is_debit"), entry)).alias("credit"))
    covered = carry_forward(begins, ["client_id"], "start", ["debit", "credit"])
    shared = F.least("debit.end", "credit.end") - F.col("start")
    return (covered.where(F.col("debit").isNotNull() & F.col("credit").isNotNull() & (shared > 0))
            .select("client_id", F.col("debit.kind").alias("debit_type"), F.col("debit.id").alias("debit_id"),
                    F.col("credit.id").alias("payment_id"), shared.cast("decimal(16,2)").alias("settled"),
                    F.datediff("credit.at", "debit.at").cast("bigint").alias("days")))


def client_account_settlement_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return settle(money_flows(src.trade_docs, src.payments))

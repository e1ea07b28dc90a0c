"""Staff names as people write them, linked to employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse import config
from marthouse.functions.columns import full_name_strict, plain_name
from marthouse.sources.tables import Sources

CHAT, PLAN = "chat", "plan"


def written_names(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """source, written_name and uses of every staff name in chats and employee plans.

    Repeated messages are told apart before names are counted, so a busy author's
    messages never meet in one task.
    """
    chats = (messages.where((F.col("message_type") != config.CLIENT_MESSAGE) & F.col("author_name").isNotNull())
             .select("message_id", F.col("author_name").alias("written_name")).distinct()
             .select(F.lit(CHAT).alias("source"), "written_name"))
    planned = (plans.where((F.col("plan_level") == "employee") & F.col("employee").isNotNull())
               .select(F.lit(PLAN).alias("source"), F.col("employee").alias("written_name")))
    return (chats.unionByName(planned).groupBy("source", "written_name").agg(F.count(F.lit(1)).alias("uses")))


def employee_names(employees: DataFrame) -> DataFrame:
    """Each name that an employee may go by, in plain form, with the number of employees who do."""
    short = F.concat("last_name", F.lit(" "), "first_name")
    forms = F.explode(F.array_distinct(F.array(plain_name(full_name_strict()), plain_name(short))))
    return (employees.select("employee_id", forms.alias("name")).where(F.col("name").isNotNull())
            .groupBy("name").agg(F.count(F.lit(1)).alias("matches"), F.min("employee_id").alias("first")))


def resolve_names(written: DataFrame, employees: DataFrame) -> DataFrame:
    """``written`` with the number of employees that a name fits, and the employee where it is one."""
    return (written.withColumn("name", plain_name("written_name")).join(employee_names(employees), "name", "left")
            .select("source", "written_name", "uses", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.when(F.col("matches") == 1, F.col("first")).alias("employee_id")))


def staff_name_resolution_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    return resolve_names(written_names(src.chat_messages, src.sales_plans), src.employees)

"""Typed tables and the schemas of the comma-separated exports they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ATTENDANCE = T.StructType([
    T.StructField("emp_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept_no", T.LongType()),
    T.StructField("dept", T.StringType()),
    T.StructField("day", T.DateType()),
])

STAFF_CONTACTS = T.StructType([
    T.StructField("emp_id", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
])

EXCLUDED_STAFF = T.StructType([T.StructField("emp_id", T.StringType())])

PAYROLL = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("emp_id", T.StringType()),
    T.StructField("salary", T.LongType()),
])

CARD_STATEMENTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("relationship_id", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("max_limit", T.LongType()),
    T.StructField("spent", T.LongType()),
    T.StructField("cash_withdrawn", T.LongType()),
    T.StructField("payment_cleared", T.LongType()),
    T.StructField("payment_date", T.DateType()),
])

LOAN_PAYMENTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("customer_category", T.StringType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("amount", T.LongType()),
    T.StructField("payment_date", T.DateType()),
])

# Envelope of a message as it arrived on a topic: the payload stays undecoded.
MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# Messages that carry their event time in an attribute.
TILL_MESSAGES = T.StructType([
    *MESSAGES.fields,
    T.StructField("attributes", T.StructType([T.StructField("event_time", T.StringType()),
                                              T.StructField("till", T.StringType())])),
])

SCHEMAS = {
    "attendance": ATTENDANCE,
    "staff_contacts": STAFF_CONTACTS,
    "excluded_staff": EXCLUDED_STAFF,
    "payroll": PAYROLL,
    "card_statements": CARD_STATEMENTS,
    "loan_payments": LOAN_PAYMENTS,
    "store_sale_messages": MESSAGES,
    "battle_messages": MESSAGES,
    "relay_messages": MESSAGES,
    "till_sale_messages": TILL_MESSAGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder, with its declared schema.

    Declaring the schema skips inference and keeps the column types fixed no
    matter which writer produced the files.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))

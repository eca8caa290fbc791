"""Schemas of the payment tables.

Money is held as ``decimal(18,2)`` so sums are exact and independent of partition order; window
totals, which add many rows, are ``decimal(28,2)``. All columns are nullable, as Parquet reads them.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

TRANSACTION_COLUMNS = (
    "transaction_id", "user_id", "amount", "currency", "merchant_name", "merchant_category",
    "card_type", "transaction_type", "is_flagged", "timestamp",
)

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("is_flagged", T.BooleanType()),
    T.StructField("timestamp", T.TimestampType()),
])

TRANSACTIONS_BY_DATE = T.StructType([*TRANSACTIONS.fields, T.StructField("event_date", T.DateType())])

MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

MESSAGE_REJECTS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
])

# Settlement CSV field order, which is also the column order of the settlement table.
SETTLEMENT_COLUMNS = (
    "settlement_id", "transaction_id", "settled_amount", "fee_amount", "net_amount",
    "settlement_status", "settlement_date", "bank_reference", "merchant_name", "card_type",
)

SETTLEMENTS = T.StructType([
    T.StructField("settlement_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("settled_amount", MONEY),
    T.StructField("fee_amount", MONEY),
    T.StructField("net_amount", MONEY),
    T.StructField("settlement_status", T.StringType()),
    T.StructField("settlement_date", T.DateType()),
    T.StructField("bank_reference", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("card_type", T.StringType()),
])

SETTLEMENT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

SETTLEMENT_REJECTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

SETTLEMENT_CHARGES = T.StructType([
    T.StructField("charge_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("charged_amount", MONEY),
    T.StructField("fee_rate", T.DoubleType()),
    T.StructField("settlement_status", T.StringType()),
    T.StructField("settlement_date", T.DateType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("card_type", T.StringType()),
])

MERCHANTS = T.StructType([
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
])

FRAUD_WINDOW_COLUMNS = (
    "window_start", "window_end", "total_transactions", "total_volume", "flagged_transactions",
    "flagged_volume", "fraud_rate_pct", "risk_level", "top_merchant", "top_card_type",
)

FRAUD_WINDOWS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_volume", MONEY_SUM),
    T.StructField("flagged_transactions", T.LongType()),
    T.StructField("flagged_volume", MONEY_SUM),
    T.StructField("fraud_rate_pct", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("top_merchant", T.StringType()),
    T.StructField("top_card_type", T.StringType()),
])

TABLE_SCHEMAS = {
    "transactions_raw": TRANSACTIONS,
    "tx_messages": MESSAGES,
    "settlement_lines": SETTLEMENT_LINES,
    "settlements_daily": SETTLEMENTS,
    "settlement_charges": SETTLEMENT_CHARGES,
    "merchants": MERCHANTS,
    "fraud_windows": FRAUD_WINDOWS,
}

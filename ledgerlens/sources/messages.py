"""Transaction messages: decoding the JSON payload, setting bad messages aside.

A message is accepted when its bytes are UTF-8, the text is exactly one JSON object (white space
around it allowed, nothing after it), its text fields are strings or null, its amount is a number
or null, and its timestamp is a real ISO date and time. Every other message becomes a dead letter
with the first reason that applies: ``bad_utf8``, ``bad_json`` or ``bad_timestamp``.

Parsing uses Spark's VARIANT type, so the payload's JSON types stay visible: the string ``"7"``
is not mistaken for the number 7, and ``is_flagged`` keeps Python-style truthiness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timestamps import iso_utc_timestamp
from ledgerlens.schemas import TRANSACTION_COLUMNS

TEXT_FIELDS = (
    "transaction_id", "user_id", "currency", "merchant_name", "merchant_category",
    "card_type", "transaction_type",
)

REJECT_REASONS = ("bad_utf8", "bad_json", "bad_timestamp")

_NUMERIC_TYPES = "^(VOID|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _truthy(v: Column, t: Column) -> Column:
    """Python truthiness of a JSON value ``v`` of variant type name ``t``: false for missing, null,
    false, 0, '', [] and {}."""
    return (F.when(t.isNull() | (t == "VOID"), F.lit(False))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(t == "STRING", F.try_variant_get(v, "$", "string") != "")
            .when(t.startswith("ARRAY"), F.to_json(v) != "[]")
            .when(t.startswith("OBJECT"), F.to_json(v) != "{}")
            .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0.0, F.lit(True))))


def _f(key: str) -> str:
    return f"_fields.{key}"


def _t(key: str) -> str:
    return f"_t_{key}"


def decode_messages(messages: DataFrame, payload: str = "data") -> DataFrame:
    """Add the ten transaction columns and ``reject_reason`` (null when accepted) to each message.

    Of a key that an object repeats, the last value counts; Spark's parser accepts such objects only
    under a session setting, which is turned on here.

    The exact-one-object rule is checked by parsing the text twice, wrapped as ``[text]`` and as
    ``{"k": text}``: Spark's parser ignores text after a complete value, but no trailing text can
    leave both wrappers valid with a single element.

    The work is laid out in stages, one projection each: parse the two wrappers, take all fields as
    variants in one pass over the object, name each field's JSON type once, then type the values
    and decide the reason. Each stage's outputs are used more than once by the next, so Catalyst
    keeps the stages apart and every parse and lookup runs once per message. Java compiles a
    generated method only up to 8,000 bytes, so repeated expressions are kept short.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(payload)
    text = raw.cast("string")
    fields = (*TEXT_FIELDS, "amount", "is_flagged", "timestamp")
    df = messages.withColumns({
        "_utf8": F.is_valid_utf8(raw),
        "_arr": F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))),
        "_obj": F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))),
    })
    single = (F.col("_utf8") & F.col("_arr").isNotNull()
              & F.try_variant_get(F.col("_arr"), "$[1]", "variant").isNull())
    # Null unless the text is a single object.
    as_struct = f"struct<{', '.join(f'`{k}`: variant' for k in fields)}>"
    df = df.withColumn("_fields", F.when(single, F.try_variant_get(F.col("_obj"), "$.k", as_struct)))
    df = df.withColumns({_t(k): F.schema_of_variant(F.col(_f(k))) for k in fields})

    # Null, not false, where a field is missing and no other has a wrong type.
    types_ok = F.col(_t("amount")).rlike(_NUMERIC_TYPES)
    for key in TEXT_FIELDS:
        types_ok = types_ok & F.col(_t(key)).isin("VOID", "STRING")
    df = df.withColumns({
        "_typed": F.col("_fields").isNotNull() & F.coalesce(types_ok, F.lit(True)),
        "_ts_text": F.when(
            F.col(_t("timestamp")) == "STRING",
            F.regexp_replace(F.try_variant_get(F.col(_f("timestamp")), "$", "string"), r" UTC$", "")),
    })
    df = df.withColumn("_ts", iso_utc_timestamp(F.col("_ts_text"), utc_suffix_removed=True))

    parsed = {key: F.try_variant_get(F.col(_f(key)), "$", "string") for key in TEXT_FIELDS}
    parsed["amount"] = F.try_variant_get(F.col(_f("amount")), "$", "decimal(18,2)")
    parsed["is_flagged"] = _truthy(F.col(_f("is_flagged")), F.col(_t("is_flagged")))
    parsed["timestamp"] = F.col("_ts")
    parsed["reject_reason"] = (
        F.when(~F.col("_utf8"), F.lit("bad_utf8"))
         .when(~F.col("_typed"), F.lit("bad_json"))
         .when(F.col("_ts").isNull(), F.lit("bad_timestamp")))
    staged = ["_utf8", "_arr", "_obj", "_fields", "_typed", "_ts_text", "_ts", *[_t(k) for k in fields]]
    return df.withColumns(parsed).drop(*staged)


def rows_where(decoded: DataFrame, condition: Column, *columns: str | Column) -> DataFrame:
    """The given columns of the decoded rows that meet ``condition``.

    The rows are emitted through ``inline`` rather than kept by a filter. A filter on a decoded
    column is pushed beneath the decode's projections, where Catalyst rewrites it in terms of the
    raw payload and so repeats every parse and field lookup inside the filter; a generator is not
    moved, so each message is still decoded once.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return decoded.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def accepted_rows(decoded: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns of the accepted messages."""
    return rows_where(decoded, F.col("reject_reason").isNull(), *columns)


def accepted_transactions(decoded: DataFrame) -> DataFrame:
    """The typed transaction rows of the accepted messages, in the table's column order."""
    return accepted_rows(decoded, *TRANSACTION_COLUMNS)


def dead_letters(decoded: DataFrame, payload: str = "data") -> DataFrame:
    """The rejected messages: ``message_id``, the unchanged bytes as ``raw``, and the reason."""
    return rows_where(decoded, F.col("reject_reason").isNotNull(),
                      "message_id", F.col(payload).alias("raw"), "reject_reason")


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Encode transaction rows as JSON message text in the producer's format.

    Keys appear in the table's column order; ``timestamp`` is written as
    ``YYYY-MM-DD HH:MM:SS UTC`` with any fraction dropped; null columns are left out.
    """
    ts = F.date_format(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss 'UTC'")
    fields = [F.col(c) for c in TRANSACTION_COLUMNS if c not in ("timestamp",)]
    payload = F.struct(*fields, ts.alias("timestamp"))
    return transactions.select("transaction_id", F.to_json(payload).alias("value"))

"""Validation of messages, packed frames, keyed archive rows and queued customer records.

Checks are column expressions evaluated in one pass; only the RFC 8259 JSON check runs in Python (an
Arrow-batched UDF), and only on bodies that already decoded to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import body_status, content_key, decode_body, frame_problem, hex_upper, inflate_text, is_json

MESSAGE_STATUSES = ("null_body", "empty_body", "not_base64", "not_utf8", "not_json", "ok")


def message_status(body: str | Column = "body") -> Column:
    """First failing check of a message: null_body, empty_body, not_base64, not_utf8, not_json, else ok."""
    text = decode_body(body, "null")
    return F.coalesce(body_status(body), F.when(~is_json(text), F.lit("not_json")), F.lit("ok"))


def message_error_summary(messages: DataFrame) -> DataFrame:
    """Deliveries and distinct positions per topic and validation outcome."""
    checked = messages.select("topic", "partition", "offset", message_status().alias("status"))
    return checked.groupBy("topic", "status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("partition", "offset").alias("positions"),
    )


def split_valid(messages: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(valid messages, rejected messages with a ``reason`` column), from one shared status column.

    Callers that use both sides should cache the input first (a stream's micro-batch handler does).
    """
    checked = messages.withColumn(reason, message_status())
    valid = checked.where(F.col(reason) == "ok").drop(reason)
    rejected = checked.where(F.col(reason) != "ok")
    return valid, rejected


def validate_packed_frames(packed: DataFrame, column: str = "decoded_body") -> DataFrame:
    """Packed values that are not well-formed frames, with the first problem and the value's hex."""
    checked = packed.select("batch_id", frame_problem(column).alias("problem"), hex_upper(column).alias("value_hex"))
    return checked.where(F.col("problem").isNotNull())


def verify_keyed_archive(keyed: DataFrame) -> DataFrame:
    """Keyed rows whose body does not restore ('unreadable') or whose key is not the text's MD5 ('key_mismatch').

    The stored key is compared without regard to case.
    """
    restored = inflate_text("compressed_decoded_body")
    problem = F.when(restored.isNull(), F.lit("unreadable")).when(
        F.lower("md5_hash_decoded_body") != content_key(restored), F.lit("key_mismatch")
    )
    return keyed.select("archive_file", "md5_hash_decoded_body", problem.alias("problem")).where(F.col("problem").isNotNull())


# Value rules of the customer event schema.
ORDER_STATUSES = ["shipped", "in transit", "delivered", "cancelled"]
ID_MIN, ID_MAX = 1, 1_000_000
PRICE_MIN, PRICE_MAX = 5.99, 100.99
QUANTITY_MIN, QUANTITY_MAX = 1, 5


def _alnum(n: int) -> str:
    return rf"\A[A-Za-z0-9]{{{n}}}\z"


def _outside(c: Column, lo, hi) -> Column:
    """True when a value is null or outside [lo, hi]."""
    return ~F.coalesce(c.between(lo, hi), F.lit(False))


def customer_record_rules() -> dict[str, Column]:
    """Rule name -> column that is true when a customer record breaks the rule."""
    prefs = F.col("preferences")
    return {
        "id_range": _outside(F.col("id"), ID_MIN, ID_MAX),
        "name": ~F.coalesce(F.col("name").rlike(_alnum(10)), F.lit(False)),
        "email": ~F.coalesce(F.col("email").rlike(r"\A[A-Za-z0-9]{5}@example\.com\z"), F.lit(False)),
        "phone": ~F.coalesce(F.col("phone").rlike(_alnum(10)), F.lit(False)),
        "preferences": prefs.isNull() | prefs.newsletter.isNull() | prefs.notifications.isNull() | prefs.dark_mode.isNull(),
        "address": F.col("address").isNull() | _outside(F.col("address.zipcode"), ID_MIN, ID_MAX),
        "purchases": F.coalesce(F.size("purchase_history") == 0, F.lit(False)),
        "price": F.coalesce(F.exists("purchase_history", lambda p: _outside(p.price, PRICE_MIN, PRICE_MAX)), F.lit(False)),
        "quantity": F.coalesce(F.exists("purchase_history", lambda p: _outside(p.quantity, QUANTITY_MIN, QUANTITY_MAX)), F.lit(False)),
        "tracking": F.coalesce(
            ~F.size("order_tracking").isin(2, 3)
            | F.exists("order_tracking", lambda t: ~F.coalesce(t.status.isin(*ORDER_STATUSES), F.lit(False))),
            F.lit(False),
        ),
        "nested": F.coalesce(
            F.exists(
                "nested_data",
                lambda n: ~F.coalesce(n.level_1.level_2.level_3.random_data.rlike(_alnum(50)), F.lit(False)),
            ),
            F.lit(False),
        ),
    }


def validate_customer_records(records: DataFrame) -> DataFrame:
    """One row per queued record and value rule it breaks."""
    rules = customer_record_rules()
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return records.select("round_no", "seq_in_round", F.explode(broken).alias("rule"))

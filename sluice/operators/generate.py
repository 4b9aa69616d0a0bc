"""Synthetic nested customer records, for load tests and publishing drills.

Rows come from ``spark.range`` and every value is a function of (seed, row id, field, position) through
``xxhash64``, so the output is the same for any partitioning and any number of executors. Purchase and
nested-entry counts are parameters, to control the payload size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters random strings draw from: lower-case letters, upper-case letters, then digits.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
# Values of an order-tracking status.
STATUSES = ["shipped", "in transit", "delivered", "cancelled"]
# Inclusive ranges of generated numbers.
ID_RANGE = (1, 1_000_000)
PRICE_RANGE = (5.99, 100.99)
QUANTITY_RANGE = (1, 5)
EMAIL_DOMAIN = "@example.com"

_UNIT = float(2**53)


class _Draw:
    """Deterministic draws for one row: every call hashes (seed, row id, field, *positions)."""

    def __init__(self, seed: int, row: Column):
        self.seed = seed
        self.row = row

    def _hash(self, name: str, *pos) -> Column:
        return F.xxhash64(F.lit(self.seed), self.row, F.lit(name), *pos)

    def integer(self, name: str, lo: int, hi: int, *pos) -> Column:
        return (F.pmod(self._hash(name, *pos), F.lit(hi - lo + 1)) + F.lit(lo)).cast("bigint")

    def uniform(self, name: str, *pos) -> Column:
        return F.pmod(self._hash(name, *pos), F.lit(2**53)).cast("double") / F.lit(_UNIT)

    def boolean(self, name: str, *pos) -> Column:
        return F.pmod(self._hash(name, *pos), F.lit(2)) == 1

    def text(self, name: str, length: int, *pos) -> Column:
        chars = F.transform(
            F.sequence(F.lit(1), F.lit(length)),
            lambda i: F.substring(F.lit(ALPHABET), (F.pmod(self._hash(name, *pos, i), F.lit(len(ALPHABET))) + 1).cast("int"), 1),
        )
        return F.array_join(chars, "")

    def choice(self, name: str, values: list[str], *pos) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(self._hash(name, *pos), F.lit(len(values))) + 1).cast("int"))


def _address(d: _Draw, prefix: str, *pos) -> Column:
    return F.struct(
        d.text(f"{prefix}street", 15, *pos).alias("street"),
        d.text(f"{prefix}city", 10, *pos).alias("city"),
        d.text(f"{prefix}state", 2, *pos).alias("state"),
        d.integer(f"{prefix}zipcode", *ID_RANGE, *pos).alias("zipcode"),
    )


def customer_records(
    spark: SparkSession,
    rows: int,
    items_per_record: int = 1,
    nested_per_record: int = 1,
    seed: int = 0,
    round_size: int = 100,
) -> DataFrame:
    """``rows`` nested customer records numbered into producer rounds of ``round_size``.

    Each record has ``items_per_record`` purchases, 2 or 3 order-tracking entries and ``nested_per_record``
    three-level nested entries of 50 random characters. Zero counts give empty arrays.
    """
    if rows < 0 or items_per_record < 0 or nested_per_record < 0 or round_size <= 0:
        raise ValueError("counts must be non-negative and round_size positive")
    ids = spark.range(rows)
    d = _Draw(seed, F.col("id"))
    lo, hi = PRICE_RANGE

    def purchase(i: Column) -> Column:
        return F.struct(
            d.integer("item_id", *ID_RANGE, i).alias("item_id"),
            d.text("item_name", 20, i).alias("item_name"),
            F.round(F.lit(lo) + d.uniform("price", i) * F.lit(hi - lo), 2).alias("price"),
            d.integer("quantity", *QUANTITY_RANGE, i).alias("quantity"),
            d.text("purchase_date", 10, i).alias("purchase_date"),
            _address(d, "ship_", i).alias("shipping_address"),
        )

    def tracking(i: Column) -> Column:
        return F.struct(
            d.integer("order_id", *ID_RANGE, i).alias("order_id"),
            d.choice("status", STATUSES, i).alias("status"),
            d.text("tracking_number", 12, i).alias("tracking_number"),
            d.text("delivery_estimate", 10, i).alias("delivery_estimate"),
        )

    def nested(i: Column) -> Column:
        return F.struct(
            F.struct(F.struct(F.struct(d.text("random_data", 50, i).alias("random_data")).alias("level_3")).alias("level_2")).alias("level_1")
        )

    def array_of(count: int | Column, build) -> Column:
        n = count if isinstance(count, Column) else F.lit(count)
        # sequence(0, -1) would count down, so an empty count is handled by slicing a one-element array.
        return F.slice(F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), build), 1, n)

    return ids.select(
        (F.col("id") / F.lit(round_size)).cast("bigint").alias("round_no"),
        (F.col("id") % F.lit(round_size)).cast("int").alias("seq_in_round"),
        d.integer("id", *ID_RANGE).alias("id"),
        d.text("name", 10).alias("name"),
        F.concat(d.text("email", 5), F.lit(EMAIL_DOMAIN)).alias("email"),
        _address(d, "").alias("address"),
        d.text("phone", 10).alias("phone"),
        F.struct(
            d.boolean("newsletter").alias("newsletter"),
            d.boolean("notifications").alias("notifications"),
            d.boolean("dark_mode").alias("dark_mode"),
        ).alias("preferences"),
        array_of(items_per_record, purchase).alias("purchase_history"),
        array_of(d.integer("tracking_count", 2, 3), tracking).alias("order_tracking"),
        array_of(nested_per_record, nested).alias("nested_data"),
    )

"""Allow and block rules for page addresses, as a sort-merge range join.

A host is turned round label by label (``www.example.org`` becomes ``org example www``), so a rule for a host and
all its subdomains covers one interval of the sorted hosts. Addresses and rules are dealt by such keys into
consecutive ranges; a rule goes to every range that its interval touches. Each range is swept once in order, with
a stack of the nested rules that cover the current host.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Between labels, below every character of a host that can tell two apart.
GAP = "\0"
SAMPLE_PER_RANGE = 100


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    return GAP.join(reversed(host.split("."))) + GAP


class Nested:
    """The rules of one host on the stack: by path, with the path lengths that occur, longest first."""

    def __init__(self, key: str):
        self.key, self.paths, self.lengths = key, {}, []

    def add(self, path: str, rule: str, verdict: str) -> None:
        if path not in self.paths:
            self.lengths = sorted({*self.lengths, len(path)}, reverse=True)
        # The same rule with both verdicts blocks.
        self.paths[path] = max(self.paths.get(path, (rule, verdict)), (rule, verdict), key=lambda x: x[1] == "block")

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.paths[path[:n]] for n in self.lengths if n <= len(path) and path[:n] in self.paths), None)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (url, ...) with host, path, rule and verdict added, or replaced.

    ``rules`` (host, path, verdict) fit their host and all its subdomains if the address's path starts with the
    rule's; the longest fitting rule, host and path together, decides, and among equals the one of the longer host.
    ``rule`` is that host and path; where no rule fits it is null and ``verdict`` is ``default``. A rule given with
    both verdicts blocks. Rules with a null are ignored. A null address, or one without ``://``, has an empty host
    and path. Every row comes back, also repeated ones; an empty table gives an empty one.
    """
    spark = pages.sparkSession
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # Equal addresses of a frequent host are spread by a hash of the address.
    spread = F.lpad(F.hex(F.xxhash64("url")), 16, "0")
    hosts = pages.select(host_of(F.col("url")).alias("host"), spread.alias("spread"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = ranges * SAMPLE_PER_RANGE
    share = min(1.0, 2 * wanted / max(1, pages.select("url").count()))
    sample = sorted(
        (host_key(row.host), row.spread)
        for row in hosts.where(F.pmod(F.xxhash64("host", "spread"), F.lit(1_000_003)) < share * 1_000_003).limit(4 * wanted).collect()
    )
    bounds = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    @F.pandas_udf("key string, range int")
    def place(host: pd.Series, at: pd.Series) -> pd.DataFrame:
        keys = [host_key(h) for h in host]
        return pd.DataFrame({"key": keys, "range": [bisect_right(bounds, pair) for pair in zip(keys, at)]})

    @F.pandas_udf("key string, first int, last int")
    def cover(host: pd.Series) -> pd.DataFrame:
        keys = [host_key(h) for h in host]
        ends = [key[:-1] + chr(ord(GAP) + 1) for key in keys]
        return pd.DataFrame({"key": keys, "first": [bisect_right(bounds, (k, "")) for k in keys], "last": [bisect_left(bounds, (e, "")) for e in ends]})

    addresses = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    original = F.struct(*[F.col(f"`{c}`") for c in names])
    placed = addresses.select(original.alias("page"), "host", "path", place("host", spread).alias("at")).select(
        "page", "host", "path", F.lit(None).cast("string").alias("verdict"), "at.key", "at.range"
    )
    covering = rules.dropna(subset=["host", "path", "verdict"]).select("host", "path", "verdict", cover("host").alias("at"))
    dealt_rules = covering.select(
        F.lit(None).cast(placed.schema["page"].dataType).alias("page"), "host", "path", "verdict", "at.key", F.explode(F.sequence("at.first", "at.last")).alias("range")
    )
    dealt = placed.union(dealt_rules).repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "key", F.col("verdict").isNull())
    schema = T.StructType([T.StructField("page", placed.schema["page"].dataType)])
    for name in ("host", "path", "rule", "verdict"):
        schema.add(name, "string")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[Nested] = []
        for batch in batches:
            hosts, paths, verdicts, keys = (batch.column(c).to_pylist() for c in ("host", "path", "verdict", "key"))
            rows, found = [], []
            for i, (host, path, verdict, key) in enumerate(zip(hosts, paths, verdicts, keys)):
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(Nested(key))
                    stack[-1].add(path, host + path, verdict)
                    continue
                fits = [fit for nested in reversed(stack) if (fit := nested.longest(path))]
                rows.append(i)
                found.append(max(fits, key=lambda fit: len(fit[0]), default=(None, default)))
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch(
                [kept.column("page"), kept.column("host"), kept.column("path"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                ["page", "host", "path", "rule", "verdict"],
            )

    judged = dealt.mapInArrow(sweep, schema)
    return judged.select("page.*", "host", "path", "rule", "verdict")

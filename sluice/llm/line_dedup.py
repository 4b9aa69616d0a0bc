"""Removal of lines that many documents share, such as menus, licences and footers.

A first pass over the texts fills two Bloom filters, of lines seen once and of lines seen twice. A second pass
shuffles only the lines that the second filter suspects, as 128-bit digests; exact counts then decide which lines
are common and which document keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.seen_filters import may_repeat, repeated_keys
from sluice.llm.worker import small_batches
from sluice.operators.broadcast import broadcast_if_small
from sluice.session import run_folder

BLANKS = b" \t\n\v\f\r"


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line: the digest of the line stripped of blanks and with A-Z lower-cased, None if too short."""
    keys = [line.strip(BLANKS) for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]
    return [
        xxhash.xxh3_128_digest(key)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars)
        else None
        for key in keys
    ]


def drop_common_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, keep: str = "first"
) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the lines that ``min_documents`` or more documents hold.

    Lines compare without outer blanks and without regard to the case of A-Z; those under ``min_chars`` code
    points always stay. The ``keep`` ("first" or "last") document by ``doc_id`` that holds a common line keeps all
    its copies of it. ``n_lines`` and ``n_dropped`` are added, or replaced.

    A null or empty text is one empty line and comes back empty. Rows with the same ``doc_id`` count as one
    document; rows without one keep their lines and count for none. An empty table gives an empty one.
    """
    spark = documents.sparkSession

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column(0).to_pylist():
            if digests := set(filter(None, line_digests(text, min_chars))):
                yield np.frombuffer(b"".join(digests), np.uint64)[::2]

    repeated = spark.sparkContext.broadcast(repeated_keys(documents.select("text"), keys_of))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            doc_ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                digests = list(set(filter(None, line_digests(text, min_chars))))
                if digests:
                    keys = np.frombuffer(b"".join(digests), np.uint64)[::2]
                    kept = [digests[i] for i in np.flatnonzero(may_repeat(repeated.value, keys))]
                    doc_ids += [doc_id] * len(kept)
                    found += kept
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "line"])

    path = run_folder(spark, "common-lines")
    known = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    known.mapInArrow(suspects, "doc_id bigint, line binary").write.parquet(path)
    held = spark.read.parquet(path)
    keeper = F.min("doc_id") if keep == "first" else F.max("doc_id")
    common = (
        held.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"), keeper.alias("keeper"))
        .where(F.col("documents") >= min_documents).select("line", "keeper")
    )
    dropped = (
        held.join(broadcast_if_small(common), "line").where("doc_id != keeper")
        .groupBy("doc_id").agg(F.collect_set("line").alias("__lines")).withColumnRenamed("doc_id", "__doc_id")
    )

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def kept(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, lines):
            split = (text or "").split("\n")
            if gone is None:
                rows.append((text or "", len(split), 0))
                continue
            gone = set(gone)
            stay = [line for line, digest in zip(split, line_digests(text, min_chars)) if digest not in gone]
            rows.append(("\n".join(stay), len(split), len(split) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = documents.join(dropped, documents["doc_id"] == dropped["__doc_id"], "left")
    result = joined.withColumn("__kept", kept("text", "__lines"))
    return result.withColumns({c: F.col(f"__kept.{c}") for c in ("text", "n_lines", "n_dropped")}).drop("__kept", "__lines", "__doc_id")

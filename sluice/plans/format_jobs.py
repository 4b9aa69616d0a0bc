"""Jobs that write archives and tables in each stored format and return what they read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import content_key, decode_body, frame_problem, hex_upper, inflate_text, pack_frame, unpack_frame, utf8_length
from sluice.operators import json_lines as jl
from sluice.operators import masking
from sluice.operators.counts import count_by_payload
from sluice.operators.payload_columns import columns_to_payloads, payloads_to_columns
from sluice.operators.payload_json import as_string, field
from sluice.operators.stored_files import read_stored_payloads
from sluice.operators.storage import list_files, percent_saved
from sluice.plans.sql_common import DECODED_BUS_DUCKDB
from sluice.session import run_folder
from sluice.sinks import archives as sk
from sluice.sinks import erasure as er
from sluice.sinks import maintenance as mt
from sluice.sources import archives as src
from sluice.sources.tables import read_result_table, read_table


def _t(spark: SparkSession, tables_dir: str, name: str, *columns: str, spread: bool = False) -> DataFrame:
    """An input table reduced to ``columns`` (all when none are named). Jobs with heavy per-row work (zlib,
    JSON checks, decoding) ask for ``spread`` so that a small input still uses every core."""
    return read_table(spark, tables_dir, name, spread=spread, columns=list(columns) or None)


def store_keyed_archive(keyed: DataFrame, root: str) -> None:
    """Store keyed-archive rows as gzip JSON lines, one file per source file name, in a directory of that name."""
    (
        keyed.select("compressed_decoded_body", "md5_hash_decoded_body", "archive_file")
        .repartition("archive_file")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .partitionBy("archive_file")
        .json(root)
    )


KEYED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("compressed_decoded_body", T.StringType()),
        T.StructField("md5_hash_decoded_body", T.StringType()),
        T.StructField("archive_file", T.StringType()),
    ]
)


def scan_keyed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stored keyed archive read back: only ``*.gz`` files, declared schema, file name from its directory."""
    return spark.read.schema(KEYED_FILE_SCHEMA).option("pathGlobFilter", "*.gz").json(root)


# --- Parquet archives ---------------------------------------------------------------------------------------------

PLAIN_ROWS_SQL = "SELECT batch_id, decoded_body FROM plain_archive"


def write_plain_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every plain archive row in batch directories (zstd Parquet, overwritten per batch); read back."""
    root = run_folder(spark, "plain") + "/plain"
    sk.write_plain_archive(_t(spark, tables_dir, "plain_archive"), root)
    return src.scan_parquet_archive(spark, root).select("batch_id", "decoded_body")


def scan_parquet_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all batch directories of a stored plain archive; batch_id comes from directory names."""
    return write_plain_archive(spark, tables_dir)


PACKED_FRAMES_SQL = f"""
SELECT CASE WHEN t IS NULL THEN NULL ELSE unhex(CASE WHEN n <= 255 THEN 'C4' || lpad(hex(n), 2, '0')
       WHEN n <= 65535 THEN 'C5' || lpad(hex(n), 4, '0') ELSE 'C6' || lpad(hex(n), 8, '0') END) || encode(t) END AS decoded_body
FROM (SELECT decoded_text AS t, octet_length(encode(decoded_text)) AS n FROM ({DECODED_BUS_DUCKDB}))
"""


def write_packed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode bus messages, pack every payload and store the frames as zstd Parquet; read back."""
    target = run_folder(spark, "packed") + "/packed"
    bus = _t(spark, tables_dir, "bus_messages", "body", spread=True)
    frames = bus.select(pack_frame(decode_body("body", "null")).alias("decoded_body"))
    frames.write.mode("overwrite").option("compression", "zstd").parquet(target)
    return spark.read.schema("decoded_body binary").parquet(target)



def write_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store plain archive rows as JSON lines with explicit nulls; read back with a declared schema."""
    target = run_folder(spark, "jsonl") + "/lines"
    sk.write_json_lines(_t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body"), target)
    return src.scan_json_lines(spark, target, "batch_id bigint, decoded_body string")


def write_keyed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store non-null plain payloads deflated beside their MD5 as gzip JSON lines; read back and inflate."""
    target = run_folder(spark, "keyed") + "/keyed"
    sk.write_keyed_archive(_t(spark, tables_dir, "plain_archive", "decoded_body", spread=True), target, level=9)
    back = src.scan_gzip_json(spark, target)
    return back.select("md5_hash_decoded_body", "compressed_decoded_body", inflate_text("compressed_decoded_body").alias("decompressed_decoded_body"))


KEYED_ROWS_SQL = "SELECT archive_file, compressed_decoded_body, md5_hash_decoded_body FROM keyed_archive"


def scan_gzip_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the keyed archive as gzip JSON-lines files and scan them all with a declared schema."""
    root = run_folder(spark, "keyedscan") + "/keyed"
    store_keyed_archive(_t(spark, tables_dir, "keyed_archive"), root)
    return scan_keyed_archive(spark, root).select("archive_file", "compressed_decoded_body", "md5_hash_decoded_body")


def scan_compressed_csv(spark: SparkSession, tables_dir: str, compression: str = "gzip") -> DataFrame:
    """Write the plain archive as compressed CSV with a header and read it back by header name."""
    target = run_folder(spark, "csv") + "/csv"
    sk.write_compressed_csv(_t(spark, tables_dir, "plain_archive", "decoded_body", "batch_id"), target, compression)
    return src.scan_compressed_csv(spark, target, {"batch_id": "bigint", "decoded_body": "string"})


def scan_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed as JSON objects; the payload field is kept and malformed lines set aside."""
    run = run_folder(spark, "scanjson")
    classified = jl.classify_lines(_t(spark, tables_dir, "landed_json_lines", spread=True))
    classified = classified.persist()
    jl.rejected_lines(classified).write.mode("overwrite").parquet(f"{run}/rejected")
    objects = jl.object_lines(classified)
    out = objects.select("file_path", "line_no", as_string(field(F.col("v"), "decoded_body")).alias("decoded_body"))
    out.write.mode("overwrite").parquet(f"{run}/objects")
    classified.unpersist()
    return spark.read.parquet(f"{run}/objects")


# Fields of landed objects, for a landing without any from which they could be inferred.
LANDED_FIELDS = {"decoded_body": "string", "humidity": "double", "sensor_id": "bigint", "temperature": "double", "timestamp": "double"}


def transcode_json_to_parquet(spark: SparkSession, tables_dir: str, codec: str = "zstd") -> DataFrame:
    """Landed JSON object lines to typed Parquet (columns inferred over all objects), target replaced."""
    sk._check_codec(codec)
    run = run_folder(spark, "transcode")
    classified = jl.classify_lines(_t(spark, tables_dir, "landed_json_lines", spread=True)).persist()
    jl.rejected_lines(classified).write.mode("overwrite").parquet(f"{run}/rejected")
    objects = jl.object_lines(classified)
    fields = jl.infer_fields(objects) or LANDED_FIELDS
    jl.typed_rows(objects, fields).write.mode("overwrite").option("compression", codec).parquet(f"{run}/typed")
    classified.unpersist()
    return spark.read.parquet(f"{run}/typed")


# --- typed payloads ----------------------------------------------------------------------------------------------

def store_payloads_as_columns(spark: SparkSession, tables_dir: str, codec: str = "zstd") -> DataFrame:
    """Archived payloads stored with their top-level fields as typed columns; the fields and the original text read back."""
    root = run_folder(spark, "typedpayloads")
    archive = _t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body", spread=True)
    payloads_to_columns(archive).write.option("compression", codec).parquet(root)
    restored = columns_to_payloads(spark.read.parquet(root))
    return restored.select("batch_id", "decoded_body", "id", "email", "sensor_id", "status", "temperature")


def mask_personal_data(spark: SparkSession, tables_dir: str, secret: str = "local-secret") -> DataFrame:
    """The plain archive written anew with pseudonyms for names, addresses and phone numbers; read back."""
    root = run_folder(spark, "masked")
    archive = _t(spark, tables_dir, "plain_archive", "batch_id", "captured_at", "decoded_body", spread=True)
    sk.write_batch_directories(archive.withColumn("decoded_body", masking.mask_personal_data("decoded_body", secret)), root)
    stored = spark.read.schema("captured_at timestamp, decoded_body string, batch_id bigint").parquet(root)
    return stored.select("batch_id", "captured_at", "decoded_body")


def repair_archive_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain and the packed archive after batches missing or damaged in one were rebuilt from the other."""
    run = run_folder(spark, "repair")
    for layout in ("plain", "packed"):
        archive = _t(spark, tables_dir, f"{layout}_archive", "batch_id", "captured_at", "decoded_body")
        sk.write_batch_directories(archive, f"{run}/{layout}")
    mt.repair_layouts(spark, f"{run}/plain", f"{run}/packed")
    layouts = [src.restore_archive(spark, f"{run}/{x}", x).select(F.lit(x).alias("layout"), "batch_id", "decoded_body") for x in ("plain", "packed")]
    return layouts[0].union(layouts[1])


# --- archives from their files -----------------------------------------------------------------------------------

def restore_archive_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = "*/batch_id=1*") -> DataFrame:
    """Payloads of the archive directories that match ``pattern``, from the stored files' bytes.

    Damaged files are listed with the reason in ``damaged``, a table beside the restored rows.
    """
    run = run_folder(spark, "restorepattern")
    read_stored_payloads(_t(spark, tables_dir, "archive_files", spread=True), pattern).write.parquet(f"{run}/restored")
    restored = spark.read.parquet(f"{run}/restored")
    restored.where("problem IS NOT NULL").select("path", "problem").write.parquet(f"{run}/damaged")
    return restored.where("problem IS NULL").select("layout", "batch_id", "decoded_body")


# --- gzip text ---------------------------------------------------------------------------------------------------

def _write_landed_as_gzip(spark: SparkSession, tables_dir: str, root: str, level: int, per_file: bool) -> None:
    lines = _t(spark, tables_dir, "landed_json_lines")
    # Range-partition on (file, line) so that each task writes a run of consecutive lines in order; a large
    # file is spread over several tasks and becomes several gzip members in line order.
    # The file's key comes first in that order, as the write below would otherwise sort by it and lose the lines'.
    lines = lines.withColumn("file_key", F.md5("file_path"))
    ordered = lines.repartitionByRange("file_key", "line_no").sortWithinPartitions("file_key", "line_no")
    if per_file:
        # One directory per landed file, named by the MD5 of its path (safe in any file system).
        writer = ordered.select("file_key", "line").write.mode("overwrite").partitionBy("file_key")
    else:
        writer = ordered.select("line").write.mode("overwrite")
    (
        writer.option("compression", "gzip")
        .option("zlib.compress.level", sk.ZLIB_LEVEL_NAMES[level])
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", "100000")
        .text(root)
    )


LANDED_LINES_SQL = "SELECT line FROM landed_json_lines"


def gzip_text_dataset(spark: SparkSession, tables_dir: str, level: int = 9) -> DataFrame:
    """Every landed line recompressed as gzip text without parsing, read back line by line."""
    root = run_folder(spark, "gztext") + "/gz"
    _write_landed_as_gzip(spark, tables_dir, root, level, per_file=False)
    return src.read_gzip_lines(spark, root).select("line")


def gzip_json_savings(spark: SparkSession, tables_dir: str, level: int = 9) -> DataFrame:
    """A gzip copy of every landed file (its ordered gzip members), with original and gzip bytes and savings."""
    root = run_folder(spark, "gzcopy") + "/gz"
    _write_landed_as_gzip(spark, tables_dir, root, level, per_file=True)
    lines = _t(spark, tables_dir, "landed_json_lines")
    original = lines.groupBy("file_path").agg(F.sum(utf8_length("line") + 1).cast("bigint").alias("original_bytes"))
    stored = list_files(spark, root).where(F.col("path").endswith(".gz"))
    sized = stored.select(F.regexp_extract("path", r"/file_key=([0-9a-f]{32})/", 1).alias("file_key"), "length").groupBy(
        "file_key"
    ).agg(F.sum("length").cast("bigint").alias("gzip_bytes"))
    original = original.withColumn("file_key", F.md5("file_path"))
    out = original.join(sized, "file_key", "left")
    return out.select("file_path", "original_bytes", "gzip_bytes", percent_saved("original_bytes", "gzip_bytes").alias("percent_saved"))


# --- restore ------------------------------------------------------------------------------------------------------

def store_archives(spark: SparkSession, tables_dir: str, run: str) -> dict[str, str]:
    """Store the plain, packed and keyed archive tables in their layouts under ``run``; returns the roots."""
    roots = {"plain": f"{run}/plain", "packed": f"{run}/packed", "keyed": f"{run}/keyed"}
    sk.write_batch_directories(_t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body"), roots["plain"])
    sk.write_batch_directories(_t(spark, tables_dir, "packed_archive", "batch_id", "decoded_body"), roots["packed"])
    store_keyed_archive(_t(spark, tables_dir, "keyed_archive"), roots["keyed"])
    return roots


def restore_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore each stored archive by root and format and return all payload texts tagged by layout."""
    roots = store_archives(spark, tables_dir, run_folder(spark, "restore"))
    plain = src.restore_archive(spark, roots["plain"], "plain")
    packed = src.restore_archive(spark, roots["packed"], "packed")
    keyed = scan_keyed_archive(spark, roots["keyed"]).select(inflate_text("compressed_decoded_body").alias("decoded_body"))
    parts = [plain.select(F.lit("plain").alias("layout"), "decoded_body"), packed.select(F.lit("packed").alias("layout"), "decoded_body"), keyed.select(F.lit("keyed").alias("layout"), "decoded_body")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def restore_and_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the stored packed archive, set malformed frames aside, count rows per payload text and replace
    a Parquet result table with the counts (returned as read back)."""
    run = run_folder(spark, "groupcount")
    root = f"{run}/packed"
    sk.write_batch_directories(_t(spark, tables_dir, "packed_archive", "batch_id", "decoded_body"), root)
    frames = src.scan_parquet_archive(spark, root, src.PACKED_SCHEMA)
    checked = frames.select("batch_id", "decoded_body", frame_problem("decoded_body").alias("problem"))
    checked.where(F.col("problem").isNotNull()).select("batch_id", "problem", hex_upper("decoded_body").alias("value_hex")).write.mode(
        "overwrite"
    ).parquet(f"{run}/rejected")
    texts = checked.where(F.col("problem").isNull()).select(unpack_frame("decoded_body").alias("decoded_body"))
    sk.replace_table(count_by_payload(texts), f"{run}/result")
    return read_result_table(spark, f"{run}/result")


# --- maintenance --------------------------------------------------------------------------------------------------

ARCHIVE_VALUES_HEX_SQL = """
SELECT 'plain' AS layout, batch_id, hex(encode(decoded_body)) AS value_hex FROM plain_archive
UNION ALL SELECT 'packed', batch_id, hex(decoded_body) FROM packed_archive
"""


def compact_archive(spark: SparkSession, tables_dir: str, target_file_bytes: int = 134_217_728) -> DataFrame:
    """Store both archives in batch directories, compact every directory and read the values back as hex."""
    run = run_folder(spark, "compact")
    out = []
    for layout, schema in (("plain", src.PLAIN_SCHEMA), ("packed", src.PACKED_SCHEMA)):
        root = f"{run}/{layout}"
        sk.write_batch_directories(_t(spark, tables_dir, f"{layout}_archive").select("batch_id", "decoded_body"), root)
        mt.compact_batch_directories(spark, root, schema, target_file_bytes)
        back = src.scan_parquet_archive(spark, root, schema)
        out.append(back.select(F.lit(layout).alias("layout"), "batch_id", hex_upper("decoded_body").alias("value_hex")))
    return out[0].unionByName(out[1])


def erase_subject_from_archives(spark: SparkSession, tables_dir: str, key: str = "sensor_id", value: int = 4207) -> DataFrame:
    """Store all three archives, erase the payloads about one customer or device and return what stays, as stored.

    Values that cannot be read are listed in ``unreadable`` beside the archives, for review.
    """
    run = run_folder(spark, "erase")
    for layout in ("plain", "packed"):
        sk.write_batch_directories(_t(spark, tables_dir, f"{layout}_archive", "batch_id", "decoded_body"), f"{run}/{layout}")
    store_keyed_archive(_t(spark, tables_dir, "keyed_archive"), f"{run}/keyed")
    out = []
    for layout, (place, column, _) in er.LAYOUTS.items():
        er.erase_subject(spark, f"{run}/{layout}", layout, key, value)
        rows = scan_keyed_archive(spark, f"{run}/keyed") if layout == "keyed" else src.scan_parquet_archive(
            spark, f"{run}/{layout}", src.PACKED_SCHEMA if layout == "packed" else src.PLAIN_SCHEMA
        )
        er.unreadable_values(rows, layout).write.parquet(f"{run}/unreadable/{layout}")
        out.append(rows.select(
            F.lit(layout).alias("archive"), F.col(place).cast("string").alias("place"),
            (F.hex(column) if layout == "packed" else F.col(column)).alias("stored_value"),
            (F.col("md5_hash_decoded_body") if layout == "keyed" else F.lit(None).cast("string")).alias("stored_key"),
        ))
    return out[0].unionByName(out[1]).unionByName(out[2])


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append even batches, then odd batches, to a table path that does not exist yet; read back."""
    target = run_folder(spark, "append") + "/table"
    plain = _t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body")
    sk.append_table(plain.where(F.col("batch_id") % 2 == 0), target)
    sk.append_table(plain.where(F.col("batch_id") % 2 != 0), target)
    return spark.read.parquet(target)


def merge_new_payloads_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert plain payloads whose MD5 key is not yet in the keyed archive; existing rows stay as they are."""
    root = run_folder(spark, "keyedmerge") + "/keyed"
    existing = _t(spark, tables_dir, "keyed_archive").select("compressed_decoded_body", "md5_hash_decoded_body")
    sk.write_json_lines(existing, f"{root}/batch_id=0", compression="gzip")
    table = spark.read.schema("compressed_decoded_body string, md5_hash_decoded_body string, batch_id bigint").json(root)
    texts = _t(spark, tables_dir, "plain_archive", "decoded_body", spread=True).where(F.col("decoded_body").isNotNull()).select("decoded_body").distinct()
    candidates = texts.withColumn("md5_hash_decoded_body", content_key("decoded_body"))
    mt.insert_new_by_key(
        table, candidates, "md5_hash_decoded_body", "md5_hash_decoded_body", f"{root}/batch_id=1",
        options={"compression": "gzip", "ignoreNullFields": "false"},
        build=lambda new: sk.keyed_rows(new),
    )
    back = spark.read.schema("compressed_decoded_body string, md5_hash_decoded_body string, batch_id bigint").json(root)
    return back.select(
        "md5_hash_decoded_body",
        inflate_text("compressed_decoded_body").alias("decompressed_decoded_body"),
        (F.col("batch_id") == 1).alias("is_new"),
    )


def codec_comparison(spark: SparkSession, tables_dir: str, codecs: tuple[str, ...] = ("none", "snappy", "lz4", "gzip", "zstd")) -> DataFrame:
    """Store the plain archive once per Parquet codec and report data files, stored bytes and the saving
    against the uncompressed copy, from a metadata-only listing of what was written."""
    run = run_folder(spark, "codecs")
    plain = _t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body")
    for codec in codecs:
        sk.write_batch_directories(plain, f"{run}/codec={codec}", codec)
    files = list_files(spark, run).where(F.col("path").endswith(".parquet"))
    per_codec = files.select(F.regexp_extract("path", r"/codec=([a-z0-9]+)/", 1).alias("codec"), "length").groupBy("codec").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )
    uncompressed = per_codec.where(F.col("codec") == "none").agg(F.max("bytes")).scalar()
    return per_codec.withColumn("uncompressed_bytes", uncompressed).select(
        "codec", "files", "bytes", percent_saved("uncompressed_bytes", "bytes").alias("percent_saved")
    )

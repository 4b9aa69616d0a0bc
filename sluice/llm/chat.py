"""Training examples from conversations, with only the assistant's replies to learn.

Every assistant turn becomes an example of its own: all turns before it are context, and the reply alone is
trainable. Turns are marked by control strings; where a text itself contains one, a backslash breaks it up, and
``unescape`` restores the text exactly.

To keep long conversations from growing with the square of their length, a conversation is cut into pages of
``PAGE_TURNS`` turn numbers. An example is stored with the text of its own page up to the reply; ``read_examples``
puts the pages before it in front, so that each example is read with its whole context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE_TURNS = 64
# Around each turn that is context: role, line feed, text. After each reply.
OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
# Strings that must not appear inside a text, as a tokeniser or a reader would take them for marks.
CONTROL = r"(\[|<)(/?INST\]|/?s>|/?SYS>>|\|)"


def escape(text: Column) -> Column:
    """``text`` with each backslash doubled and one put into each control string, after its first character."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(conversations: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Training examples of ``conversations`` (conv_id, turn, role, text), one row per assistant turn.

    ``formatted`` is the marked text, ``loss_start`` and ``loss_length`` the code points of it to learn from: the
    reply, still escaped. Turns after the last reply of a page form a row with nothing to learn, so no turn is
    lost. Turns go by number, those without one first; equal numbers go by role and text. A null role or text
    counts as empty, a null ``conv_id`` is a conversation of its own, repeated rows are repeated turns, other
    columns are ignored, and an empty table gives no rows.
    """
    turn = F.col("turn").cast("bigint")
    turns = conversations.select(
        "conv_id", F.floor(turn / page_turns).alias("page"),
        F.struct(turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    pages = turns.groupBy("conv_id", "page").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def marked(said: Column) -> Column:
        # A line feed in a role is escaped too, as the first plain one ends the role.
        role = F.regexp_replace(escape(said["role"]), "\n", "\\\\\n")
        context = F.concat(F.lit(OPEN), role, F.lit("\n"), escape(said["text"]), F.lit(CLOSE))
        return F.when(said["role"] == "assistant", F.concat(escape(said["text"]), F.lit(END))).otherwise(context)

    marked_pages = pages.select(
        "conv_id", "page", F.transform("turns", marked).alias("marked"), F.col("turns.role").alias("roles")
    )
    n = F.size("roles")
    examples = marked_pages.select(
        "conv_id", "page", "marked",
        F.explode(
            F.filter(
                F.transform("roles", lambda role, i: F.struct((i + 1).alias("n_turns"), (role == "assistant").alias("reply"))),
                lambda x: x["reply"] | (x["n_turns"] == n),
            )
        ).alias("example"),
    )
    formatted = F.array_join(F.slice("marked", F.lit(1), F.col("example.n_turns")), "")
    reply = F.when(F.col("example.reply"), F.char_length(F.element_at("marked", F.col("example.n_turns"))) - len(END)).otherwise(0)
    return examples.select(
        "conv_id", "page", F.col("example.n_turns").alias("n_turns"), formatted.alias("formatted"), reply.alias("loss_length")
    ).select(
        "conv_id", "page", "n_turns", "formatted",
        F.when(F.col("loss_length") > 0, F.char_length("formatted") - F.col("loss_length") - len(END)).otherwise(0).alias("loss_start"),
        "loss_length",
    )


def write_examples(conversations: DataFrame, path: str, page_turns: int = PAGE_TURNS) -> None:
    format_examples(conversations, page_turns).write.parquet(path)


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Stored examples, each with all turns of its conversation up to the reply, as if there were no pages.

    Turns after the last reply of a conversation form a row with nothing to learn.
    """
    examples = spark.read.parquet(path)
    pages = examples.groupBy("conv_id", "page").agg(F.max_by("formatted", "n_turns").alias("text"), F.max("n_turns").alias("turns"))
    in_order = Window.partitionBy("conv_id").orderBy("page")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    before = pages.select(
        F.col("conv_id").alias("of"), F.col("page").alias("after"),
        F.array_join(F.collect_list("text").over(earlier), "").alias("context"),
        F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("turns"),
        F.lead(F.lit(True), 1, False).over(in_order).alias("continued"),
    ).where("turns > 0 OR continued")
    joined = examples.join(before, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("page").eqNullSafe(F.col("after")), "left")
    # A page that goes on after its last reply ends with a row that only keeps its turns.
    whole = joined.where(~F.coalesce("continued", F.lit(False)) | F.col("formatted").endswith(END))
    context = F.coalesce("context", F.lit(""))
    return whole.select(
        "conv_id", (F.col("n_turns") + F.coalesce("turns", F.lit(0))).alias("n_turns"), F.concat(context, "formatted").alias("formatted"),
        F.when(F.col("loss_length") > 0, F.col("loss_start") + F.char_length(context)).otherwise(0).alias("loss_start"), "loss_length",
    )


def read_conversations(spark: SparkSession, path: str) -> DataFrame:
    """Conversations restored from stored examples: ``turns`` (role, text) in order, the ``replies`` to learn as
    they stand under the loss mask, and ``formatted_chars``, the code points stored for them."""
    examples = spark.read.parquet(path)
    pages = examples.groupBy("conv_id", "page").agg(
        F.max_by("formatted", "n_turns").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length") > 0, F.struct("n_turns", F.expr("substring(formatted, loss_start + 1, loss_length)").alias("text"))))).alias("replies"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"),
    )
    # A turn of context, with a role that ends at the first plain line feed, or else a reply.
    turn = r"(?s)\[INST\] ([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n(.*?) \[/INST\]|(.*?)</s>"
    parts = [F.regexp_extract_all("formatted", F.lit(turn), F.lit(i)) for i in (1, 2, 3)]
    whole = F.regexp_extract_all("formatted", F.lit(turn), F.lit(0))
    said = F.transform(
        F.arrays_zip(whole.alias("whole"), parts[0].alias("role"), parts[1].alias("text"), parts[2].alias("reply")),
        lambda x: F.when(
            x["whole"].startswith(OPEN), F.struct(unescape(x["role"]).alias("role"), unescape(x["text"]).alias("text"))
        ).otherwise(F.struct(F.lit("assistant").alias("role"), unescape(x["reply"]).alias("text"))),
    )
    restored = pages.select(
        "conv_id", "page", said.alias("turns"), F.transform("replies.text", unescape).alias("replies"), "formatted_chars"
    )
    joined = restored.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("page", "turns", "replies"))).alias("pages"), F.sum("formatted_chars").alias("formatted_chars")
    )
    return joined.select(
        "conv_id", F.flatten("pages.turns").alias("turns"), F.flatten("pages.replies").alias("replies"), "formatted_chars"
    )

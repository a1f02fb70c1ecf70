"""Format conversations for fine-tuning on single replies.

Each assistant turn becomes an example of its own: all turns before it are context, and the
reply alone is trainable. Turns that follow the last reply would appear in no example, so they
get one more example in which nothing is trainable.

The template frames a turn as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Inside texts and roles ``<|`` gains a backslash, and one more if some stand there already, so no
text can open or close a turn and unescaping restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role as one line: line breaks are percent-encoded."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_back(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Examples of every conversation: ``conv_id``, ``example``, ``formatted``, ``loss_start``
    and ``loss_chars``.

    ``formatted`` ends with the example's own turn; the code points from ``loss_start`` (from 0)
    on, ``loss_chars`` many, are trainable. Turns are ordered by ``turn``, equal ones by role and
    text, and repeated rows are repeated turns. Null roles and texts are empty, and an empty
    reply is an example without trainable text. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    empty = F.lit("")
    turns = (conversations
             .select("conv_id", F.struct("turn", F.coalesce("role", empty).alias("role"),
                                         F.coalesce("text", empty).alias("text")).alias("t"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    framed = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"))).alias("framed"))
    rows = framed.select("conv_id", "framed", F.posexplode("framed").alias("example", "own"))
    rows = rows.where(F.col("own.reply") | (F.col("example") == F.size("framed") - 1))
    before = F.array_join(F.transform(F.slice("framed", 1, F.col("example")), lambda t: F.concat(
        t["head"], t["body"], F.lit(END + "\n"))), "")
    return (rows.withColumn("context", F.concat(before, "own.head"))
            .select("conv_id", "example",
                    F.concat("context", "own.body", F.lit(END + "\n")).alias("formatted"),
                    F.length("context").alias("loss_start"),
                    F.when(F.col("own.reply"), F.length("own.body")).otherwise(0)
                    .alias("loss_chars")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    frames = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda f: f != "")
    return F.transform(frames, lambda f: F.struct(
        _role_back(F.substr(F.substring_index(f, "\n", 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(f, F.instr(f, "\n") + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold: number and digest of the turns, size
    and digest of the trainable text, and the size of all examples."""
    loss = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    per = (examples.withColumn("loss", F.struct("example", loss.alias("text")))
           .groupBy("conv_id").agg(
               F.max_by("formatted", "example").alias("last"),
               F.array_join(F.transform(F.sort_array(F.collect_list("loss")),
                                        lambda x: x["text"]), "").alias("loss"),
               F.sum(F.length("formatted")).alias("formatted_chars"))
           .withColumn("turns", read_turns(F.col("last"))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))

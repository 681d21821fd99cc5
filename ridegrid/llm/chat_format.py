"""Formats conversations for training: one example for each assistant turn.

An example holds all turns up to its target, and only the target's text is trainable.
Turns after the last assistant turn come as an example without a target, so that no
turn is lost.  Each turn reads `<s>role`, a line end, its text and `</s>`.  Control
strings inside texts get a backslash after their first character, and backslashes are doubled,
so that texts can't open or close a turn and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
CONTROL = r"(<)(/?s>)|(\[)(/?INST\])"
#: Characters that a role can't hold as they are, and what stands for them.
ROLE = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1$3\\$2$4")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _role(role: Column, back: bool = False) -> Column:
    for plain, coded in reversed(ROLE) if back else ROLE:
        role = F.replace(role, F.lit(coded if back else plain), F.lit(plain if back else coded))
    return role


def training_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length) from conversations(conv_id, turn, role, text).

    example counts from 0 within a conversation.  loss_start is the code point, from 0, at which
    the trainable text begins; without a target it is null and loss_length 0.  Null
    texts and roles are empty.  Turns go by turn, null first, then by role and text where it repeats;
    rows without a conv_id are one conversation.  A conversation is one value, of at most 2 GB.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(OPEN), _role(F.col("role")), F.lit("\n"))
    turns = (conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                  F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .withColumn("place", F.row_number().over(order)).withColumn("body", escaped(F.col("text")))
             .withColumn("part", F.concat(head, "body", F.lit(CLOSE)))
             .withColumn("end", F.sum(F.length("part")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    whole = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "part"))).alias("parts"), F.count("*").alias("n"),
                                          F.sort_array(F.collect_list(F.struct("place", "role", "end", F.length("body").alias("size")))).alias("marks"))
             .select("conv_id", F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("whole"),
                     F.filter("marks", lambda m: (m["role"] == "assistant") | (m["place"] == F.col("n"))).alias("marks")))
    target = F.col("mark.role") == "assistant"
    return (whole.select("conv_id", "whole", F.posexplode("marks").alias("example", "mark"))
            .select("conv_id", "example", F.substring("whole", F.lit(1), F.col("mark.end").cast("int")).alias("text"),
                    F.when(target, F.col("mark.end") - len(CLOSE) - F.col("mark.size")).alias("loss_start"),
                    F.when(target, F.col("mark.size")).otherwise(0).alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The turns, as an array of (role, text), of a formatted example."""
    inner = F.substring(text, F.lit(len(OPEN) + 1), F.length(text) - len(OPEN) - len(CLOSE))
    return F.transform(F.split(inner, CLOSE + OPEN, -1), lambda turn: F.struct(
        _role(F.substring_index(turn, "\n", 1), back=True).alias("role"),
        unescaped(F.substr(turn, F.instr(turn, F.lit("\n")) + 1)).alias("text")))

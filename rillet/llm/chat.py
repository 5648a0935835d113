"""Chat turns as training examples: one example per assistant reply.

Each example holds all turns before the reply as context and the reply as the
only text with a loss. A conversation that does not end with a reply gets a
last example without any loss, so that no turn is lost. A turn is written

    <|im_start|>role<|im_sep|>text<|im_end|>

Strings that mark turns, here or in other common templates (`<|...`, `<s>`,
`</s>`, `[INST]`, `[/INST]`), cannot come from a role or a text: a backslash is
put after their first character, and one more where some stand there already.
`unescape` takes exactly that one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
MARK = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARK, "$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples of `turns` (conv_id, turn, role, text; other columns are left
    out): `conv_id, example, formatted, loss_start, loss_end`.

    Turns are ordered by `turn` (null first), then role and text; rows that
    repeat are turns of their own, and null roles or texts are empty. The loss
    covers the characters from `loss_start` up to `loss_end` (from 0) of
    `formatted`. A conversation is one row here, so it must fit into memory.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct("turn", text("role").alias("role"), text("text").alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(F.lit(START), escape(t["role"]), F.lit(SEP)).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | (F.get("turns", i)["role"] == "assistant"))
    talks = talks.select("conv_id", marked.alias("marked"), targets.alias("targets"))
    talks = talks.select("conv_id", "marked", F.posexplode("targets").alias("example", "at"))
    whole = lambda t: F.concat(t["head"], t["body"], F.lit(END))
    target = F.get("marked", F.col("at"))
    talks = talks.select(
        "conv_id",
        "example",
        F.array_join(F.transform(F.slice("marked", F.lit(1), F.col("at")), whole), "").alias("context"),
        target.alias("target"),
    )
    body = F.length("context") + F.length("target.head")
    return talks.select(
        "conv_id",
        "example",
        F.concat("context", "target.head", "target.body", F.lit(END)).alias("formatted"),
        (body + F.when(F.col("target.reply"), 0).otherwise(F.length("target.body"))).alias("loss_start"),
        (body + F.length("target.body")).alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1_000_000_000)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, SEP, 1)
        text = F.substr(part, F.length(role) + len(SEP) + 1, F.length(part) - F.length(role) - len(SEP) - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them.

    `turns_sha256` covers role, line feed, text, line feed of each turn;
    `loss_sha256` and `loss_chars` all text under the loss, unescaped and in
    order; `formatted_chars` is the length of all examples together.
    """
    examples = reply_examples(turns).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select(
        "conv_id",
        "example",
        F.struct("example", F.size("turns").cast("long").alias("n"), F.sha2(lines, 256).alias("sha")).alias("whole"),
        loss.alias("loss"),
        F.length("formatted").cast("long").alias("chars"),
    )
    found = read.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return found.select(
        "conv_id",
        F.col("whole.n").alias("n_turns"),
        F.col("whole.sha").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Chat training texts from reply trees.

A message may have several replies, so a discussion is a tree, and each way from its root to a leaf is
a possible conversation. The best ways are found and written out as one text each, with marks around
the turns and a loss mask over what the assistant said.

The tree is climbed by doubling: every message knows its parent, then its grandparent, then the
ancestor four up, and so on, one self-join per step. A thousand turns take ten joins, and a
large tree is spread over all tasks.

Null texts and roles count as empty. A reply to a message that is not there starts a tree of its own
branch. Messages that answer each other in a circle have no root and are left out. Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from donorscore.sources.scratch import written

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# The rest, behind the first character, of strings that this or another common template reads as control tokens.
_REST = r"(\|(?:im_start|im_sep|im_end|endoftext)\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPABLE = r"([<\[])(\\*)" + _REST
_ESCAPED = r"([<\[])(\\*)\\" + _REST


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, so that it is none."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1$2\\$3")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(_ESCAPED, r"\1\2\3", text)


def link_turns(conversations: DataFrame) -> DataFrame:
    """Reply trees of conversations given as numbered turns: each turn answers the one before.

    Turns with the same number follow each other by role, then text.
    """
    in_order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(in_order).cast("long")
    return conversations.select("conv_id", number.alias("message_id"), "role", "text").withColumn("parent_id", F.col("message_id") - 1)


def best_branches(messages: DataFrame, branches: int = 1, score: Column | None = None) -> DataFrame:
    """The messages on the best root-to-leaf paths of each tree.

    ``messages`` has ``conv_id, message_id, parent_id, role, text``. A path's score is the sum over its
    messages, by default the number of characters; of equal ones the leaf with the smallest id wins.
    Columns: ``conv_id, branch`` (1 is the best)``, depth, role, text``.
    """
    score = F.length(F.coalesce("text", F.lit(""))).cast("double") if score is None else score
    tree = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    messages = written(messages.withColumns({"tree": tree, "score": score}), "messages")
    step = messages.select("tree", "message_id", F.col("parent_id").alias("above"), F.col("score").alias("total"), F.lit(1).alias("depth"))
    steps, most = [], max(1, messages.count()).bit_length() + 1
    while True:
        higher = step.select("tree", F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("total").alias("more"), F.col("depth").alias("higher"))
        steps.append(step)
        step = written(
            step.join(higher, ["tree", "above"], "left").select(
                "tree",
                "message_id",
                F.col("next").alias("above"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("depth") + F.coalesce("higher", F.lit(0))).alias("depth"),
            ),
            "ancestors",
        )
        if len(steps) > most or step.where("above IS NOT NULL").isEmpty():
            break
    answered = messages.select("tree", F.col("parent_id").alias("message_id")).distinct()
    leaves = step.where("above IS NULL").join(answered, ["tree", "message_id"], "left_anti")
    rank = F.row_number().over(W.partitionBy("tree").orderBy(F.desc("total"), "message_id"))
    path = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree", "branch", "message_id")
    # Every message found so far brings in its ancestor. The longest steps come first, while only the
    # leaves are there to take them, and any distance is one sum of steps, so no message is found twice.
    for step_up in reversed(steps):
        higher = step_up.where("above IS NOT NULL").select("tree", "message_id", "above")
        both = F.array_compact(F.array("message_id", "above"))
        path = path.join(higher, ["tree", "message_id"], "left").select("tree", "branch", F.explode(both).alias("message_id"))
    return (
        path.join(messages, ["tree", "message_id"])
        .join(step.select("tree", "message_id", "depth"), ["tree", "message_id"])
        .select("tree", "conv_id", "branch", "depth", "role", "text")
    )


def format_branches(turns: DataFrame) -> DataFrame:
    """One row per branch: ``conv_id, branch, text`` and the loss mask.

    ``loss_spans`` holds the first character and the length of each part of ``text`` to learn from.
    """
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(BODY))
    parts = turns.withColumns({"head": head, "body": escape(F.coalesce("text", F.lit("")))}).withColumn(
        "part", F.concat("head", "body", F.lit(END))
    )
    before = W.partitionBy("tree", "branch").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("part")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    return (
        parts.withColumn("span", span)
        .groupBy("tree", "branch")
        .agg(F.first("conv_id").alias("conv_id"), F.array_sort(F.collect_list(F.struct("depth", "part", "span"))).alias("turns"))
        .select(
            "conv_id",
            "branch",
            F.array_join("turns.part", "").alias("text"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = [turn.removesuffix(END).split(BODY, 1) for turn in text.split(TURN)[1:]]
    return [(unescape(role), unescape(body)) for role, body in turns]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and sums up what can be read back from the result."""
    formatted = format_branches(best_branches(link_turns(conversations)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["text"], batch["loss_spans"], strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((conv_id, len(turns), digest(said), len(learned), digest(learned), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return (
        formatted.withColumn("conv_id", F.col("conv_id").cast("string"))
        .mapInPandas(read, "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
        .withColumn("conv_id", F.col("conv_id").cast(id_type))
    )

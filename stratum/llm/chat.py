"""Conversations as training text: reply trees to branches, branches to one escaped, masked string each."""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from stratum.llm.tables import stored

START, END = "###", "</turn>"
TRAINED_ROLE = "assistant"
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = {"\\": r"\\", START: r"\#\#\#", END: r"<\/turn>"}
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.S)


def escape(text: str) -> str:
    """The text with its backslashes and control strings broken up, so none of the latter is left in it."""
    return _CONTROL.sub(lambda m: _ESCAPED[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(roles: list[str], texts: list[str]) -> tuple[str, list[list[int]]]:
    """One conversation as a string, and the spans (code points, end exclusive) that count for the loss."""
    out, at, spans = [], 0, []
    for role, text in zip(roles, texts):
        head, body = f"{START} {escape(role).replace(':', r'\:')}: ", escape(text)
        if role == TRAINED_ROLE:
            spans.append([at + len(head), at + len(head) + len(body)])
        out.append(f"{head}{body}{END}\n")
        at += len(out[-1])
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def threads(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as reply trees with one branch each.

    Every row answers the one before it in the order of turn, role and text; rows may share a turn.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id")).select(
        "conv_id", "message_id", F.expr("nullif(message_id - 1, 0)").alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths as training text: ``conv_id, leaf_id, branch, n_turns, formatted, loss_spans``.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``. Self-joins double the reach of
    every message's pointer to an ancestor and add up scores on the way, so a path of n messages takes
    log2(n) joins. Branches rank by mean score, then length, then the smaller leaf id; ``branches`` of each
    conversation are formatted.

    Null roles and texts count as empty and null scores as zero. A parent that is not there makes a root.
    Rows that repeat a message id count once, the smallest one. Messages on a circle of replies have no root
    and are left out, as are null conversation and message ids. Other columns are ignored.
    """
    key = ["conv_id", "message_id"]
    nodes = stored(
        messages.where("conv_id is not null and message_id is not null")
        .groupBy(key)
        .agg(F.min(F.struct(
            "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )).alias("m"))
        .select(*key, "m.*"),
        "messages",
    )
    parents = nodes.select("conv_id", F.col("message_id").alias("up")).distinct()
    jump = stored(
        nodes.select(*key, F.col("parent_id").alias("up"), "score", F.lit(1).alias("depth"))
        .join(parents.withColumn("there", F.lit(True)), ["conv_id", "up"], "left")
        .select(*key, F.expr("if(there, up, null)").alias("up"), "score", "depth"),
        "replies",
    )
    leaves = jump.select(*key).join(jump.select("conv_id", F.col("up").alias("message_id")), key, "left_anti")
    done, jumps, open_before = [], [], None
    while True:
        done.append(jump.where("up is null"))
        jump = jump.where("up is not null")
        still_open = jump.count()
        if still_open in (0, open_before):
            break
        jumps.append(jump)
        open_before = still_open
        above = reduce(DataFrame.union, [*done, jump]).select(
            "conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further")
        )
        jump = stored(
            jump.join(above, ["conv_id", "up"]).select(
                *key, F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("further")).alias("depth")
            ),
            "replies",
        )
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "message_id"))
    path = (
        reduce(DataFrame.union, done).join(leaves, key).withColumn("branch", rank).where(F.col("branch") <= branches)
        .select("conv_id", F.col("message_id").alias("leaf_id"), "branch", "message_id", F.lit(0).alias("hop"))
    )
    for k, hop in enumerate(jumps):
        further = path.join(hop.select(*key, "up"), key).select(
            "conv_id", "leaf_id", "branch", F.col("up").alias("message_id"), (F.col("hop") + 2**k).alias("hop")
        )
        path = stored(path.union(further), "paths")

    @F.pandas_udf("formatted string, loss_spans array<array<int>>")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(r, t) for r, t in zip(roles, texts)], columns=["formatted", "loss_spans"])

    return (
        path.join(nodes.select(*key, "role", "text"), key)
        .groupBy("conv_id", "leaf_id", "branch")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("hop")).alias("place"), "role", "text"))).alias("turns"))
        .select("conv_id", "leaf_id", "branch", F.size("turns").alias("n_turns"), rendered("turns.role", "turns.text").alias("r"))
        .select("conv_id", "leaf_id", "branch", "n_turns", "r.*")
    )

"""Formatting conversations as training windows with turns kept whole.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. A backslash
breaks up control strings that a text contains, so they cannot act as marks and
come back unchanged when the turn is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopstar.llm.common import WORD

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# The first character of <|...|>, <s>, </s>, <<SYS>>, [INST] and [/INST].
CONTROL_HEAD = r"([<\[])(?=[|/<]|s>|INST\])"
TURN_COST = 4  # tokens that the marks and the role take


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL_HEAD, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def training_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """Cut conversations into windows of whole turns within a token budget.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A
    turn costs ``TURN_COST`` and its ``tokens``, by default its words. A
    window opens with the conversation's system turn, then repeats up to
    ``history`` tokens of whole turns before it, then shows its own turns.

    Running totals lay a grid over each conversation and a window owns the turns
    that begin in one cell. The last of them may run over the cell's edge into
    the room kept for history, which then repeats less; one that is too long
    for that gets a window to itself. So a window exceeds the budget only where
    one turn and the system turn together do. Turns with equal numbers are
    ordered by role and text, repeated rows are turns of their own, null roles
    and texts are empty, and an empty table gives no windows.

    Returns ``conv_id, window, formatted, repeated, loss``: ``repeated`` counts
    the characters that earlier windows have already shown, ``loss`` lists start
    and length of the assistant texts to learn.
    """
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cost = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)) if tokens is None else tokens
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        (cost + F.lit(TURN_COST)).alias("cost")) \
        .withColumn("body", escape(F.col("text"))) \
        .withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))) \
        .withColumn("shown", F.concat("head", "body", F.lit(END))) \
        .withColumn("end", F.sum("cost").over(so_far)).withColumn("begin", F.col("end") - F.col("cost")) \
        .withColumn("chars", F.sum(F.length("shown")).over(so_far) - F.length("shown"))
    system = F.min(F.when(F.col("role") == "system", F.struct("begin", "cost", "shown"))).over(whole)
    rows = rows.withColumn("system", system) \
        .withColumn("room", F.greatest(F.lit(2), F.lit(budget) - F.coalesce("system.cost", F.lit(0)))) \
        .withColumn("spare", F.least(F.lit(history), F.floor(F.col("room") / 2))) \
        .withColumn("cell", F.floor(F.col("begin") / (F.col("room") - F.col("spare"))))
    too_long = F.col("end") > (F.col("cell") + 1) * (F.col("room") - F.col("spare")) + F.col("spare")
    rows = rows.withColumn("window", 2 * F.col("cell") + too_long.cast("int"))
    # Begin numbers differ by row, so the frame holds whole turns of at most ``history`` tokens.
    recent = whole.orderBy("begin").rangeBetween(-history, -1)
    is_system = F.coalesce(F.col("begin") == F.col("system.begin"), F.lit(False))
    rows = rows.withColumn("recent", F.collect_list(F.when(~is_system, F.struct("begin", "shown"))).over(recent))
    opens = F.coalesce(F.lag("window").over(whole.orderBy("begin")) != F.col("window"), F.lit(True))
    before = F.coalesce(F.when(F.col("system.begin") < F.col("begin"), F.col("system.shown")), F.lit(""))
    rows = rows.withColumn("opening", F.when(opens, F.struct("begin", before.alias("system"), "recent", "room")))
    turn = F.struct("begin", "chars", "shown", F.length("head").alias("head"), F.length("body").alias("body"),
                    (F.col("role") == "assistant").alias("learn"))
    windows = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.max("opening").alias("opening"), F.max("end").alias("end"))
    # History reaches back as far as the window's own turns leave room.
    oldest = F.col("end") - F.col("opening.room")
    repeated = F.filter("opening.recent", lambda t: t["begin"] >= oldest)
    windows = windows.withColumn("prefix", F.concat("opening.system", F.array_join(F.transform(repeated, lambda t: t["shown"]), "")))
    shift = F.length("prefix") - F.col("turns")[0]["chars"]
    return windows.select(
        "conv_id", "window", F.concat("prefix", F.array_join("turns.shown", "")).alias("formatted"),
        F.length("prefix").alias("repeated"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
            (shift + t["chars"] + t["head"]).alias("start"), t["body"].alias("length"))).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read the windows' new turns back: ``conv_id, window, turns, learned, chars``.

    ``turns`` holds role and text of each turn, ``learned`` the text under the loss.
    """
    fresh = F.expr("substring(formatted, repeated + 1)")
    parts = F.slice(F.split(fresh, r"<\|im_start\|>"), 2, 1 << 30)
    turns = F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SEPARATOR, -1), END, 1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), F.array_join(learned, "").alias("learned"),
                          F.length("formatted").alias("chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the windows give back, one row each.

    A digest covers a whole conversation, so this report gathers a conversation
    in one row; the windows themselves never do.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_windows(training_windows(turns)).select(
        "conv_id", F.struct("window", said.alias("said"), "learned").alias("part"), F.size("turns").alias("n"), "chars")
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"),
                                         F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")

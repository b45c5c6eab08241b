"""Conversations as training windows: turn-aligned, within a token budget, with a loss mask.

Prefix sums of the turns' tokens decide where a conversation is cut, always
between turns. Each further window repeats the system turn and as much of the
turns before as the history budget allows. The loss mask covers the assistant
texts of a window's new turns only, so every target is learned once.

Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Control strings inside roles and texts get a backslash after
their first character, which the reader takes out again; one that has
backslashes there already gets one more, so nothing is lost. A line break inside
a role becomes a control string of its own.

All of it is DataFrame expressions. Turns are shuffled once, by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|line_break|>"
#: What follows the first character of a control string, of this template and of others in use.
_CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|line_break\|>|\|endoftext\|>|/?s>|/?INST\])"
BUDGET, HISTORY = 2048, 512


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         tokens: Column | None = None) -> DataFrame:
    """``conv_id``, ``window`` (from 0), ``text``, ``repeated`` and ``loss`` for every training window.

    ``text`` starts with ``repeated`` characters of context from earlier
    windows. ``loss`` lists start and end (exclusive) of every assistant text to
    learn. Rows have ``conv_id``, ``turn``, ``role``, ``text`` and are taken by
    turn (null first; equal turns by role and text). Null roles and texts count
    as empty. ``tokens`` counts the tokens of a turn as written, marks included;
    where it is missing or null, the turn's UTF-8 bytes count, since a tokenizer
    that works on bytes never gives more tokens. A window holds at most
    ``budget`` tokens, unless a single turn or the system turn is larger. The
    system turn is a first turn with that role.
    """
    counted = (F.lit(None) if tokens is None else tokens).cast("long").alias("counted")
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], counted)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    turns = (turns.withColumn("at", F.row_number().over(order))
             .select("conv_id", "at", "role", "counted", head.alias("head"), escape(F.col("text")).alias("body"))
             .withColumn("piece", F.concat("head", "body", F.lit(END)))
             .withColumn("chars", F.length("piece").cast("long"))
             .withColumn("tokens", F.coalesce("counted", F.octet_length("piece").cast("long"))))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.select(
        "conv_id", "at", "piece", (F.sum("tokens").over(so_far)).alias("tokens"), F.sum("chars").over(so_far).alias("chars"),
        (F.col("role") == "assistant").alias("target"), (F.col("role") == "system").alias("system"),
        F.length("head").alias("skip"), F.length("body").alias("size"))
    whole = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", "piece", "tokens", "chars", "target", "system", "skip", "size"))).alias("t"))
        .withColumn("n", F.size("t"))
        .withColumn("sys", F.when(F.col("t")[0]["system"], 1).otherwise(0))
        # tokens and characters before each turn, and after the last
        .withColumn("tokens", F.expr("concat(array(0L), t.tokens)"))
        .withColumn("chars", F.expr("concat(array(0L), t.chars)"))
        .withColumn("room", F.greatest(F.lit(budget - history) - F.expr("if(sys = 1, tokens[1], 0L)"), F.lit(1))))
    cuts = F.expr("""aggregate(sequence(1, n), array(0), (cuts, k) ->
        if(k - 1 > element_at(cuts, -1) and tokens[k] - tokens[element_at(cuts, -1)] > room
             + if(element_at(cuts, -1) = 0 and sys = 1, tokens[1], 0L), array_append(cuts, k - 1), cuts))""")
    windows = (whole.withColumn("cuts", cuts).select("*", F.posexplode("cuts").alias("window", "first"))
               .withColumn("last", F.expr("coalesce(try_element_at(cuts, window + 2), n)"))
               .withColumn("back", F.expr(f"""if(window = 0, 0, size(filter(sequence(sys, first),
                   j -> j < first and tokens[first] - tokens[j] <= {history})))"""))
               .withColumn("context", F.expr("""concat(if(window > 0 and sys = 1, t[0].piece, ''),
                   array_join(transform(slice(t, first - back + 1, back), x -> x.piece), ''))""")))
    return (windows.withColumn("repeated", F.length("context").cast("long"))
            .withColumn("new", F.expr("slice(t, first + 1, last - first)"))
            .select("conv_id", "window", F.expr("concat(context, array_join(transform(new, x -> x.piece), ''))").alias("text"),
                    "repeated", F.expr("""transform(filter(new, x -> x.target), x -> named_struct(
                        'start', repeated + chars[x.at - 1] - chars[first] + x.skip,
                        'end', repeated + chars[x.at - 1] - chars[first] + x.skip + x.size))""").alias("loss")))


def read_conversations(windows: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (role and text of every turn, in order), ``learned`` and ``formatted_chars``.

    Reads back what ``format_conversations`` wrote: repeated context is left out,
    control strings are restored, and ``learned`` is all text under the loss mask.
    """
    fresh = F.expr("substring(text, cast(repeated as int) + 1)")
    masked = F.expr("""transform(loss, s -> substring(text, cast(s.start as int) + 1, cast(s.end - s.start as int)))""")
    whole = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", fresh.alias("text"), masked.alias("loss")))).alias("w"),
        F.sum(F.length("text")).alias("formatted_chars"))
    pieces = F.split(F.expr("array_join(w.text, '')"), r"<\|im_end\|>\n")
    turns = F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.struct(
        unescape(F.replace(F.regexp_extract(p, r"(?s)^<\|im_start\|>([^\n]*)\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))
    learned = F.array_join(F.transform(F.flatten(F.col("w.loss")), unescape), "")
    return whole.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted_chars")

"""Format conversations as training texts that fit a model's window.

Turns are never cut. The running sum of their tokens deals them to windows; each window after a
conversation's first starts with its system turn and the last turns before it, as far as they fit
``history`` tokens. Only the answers that stand in a window for the first time count for the loss,
so every answer is learnt once. A window is longer than the budget only where a single turn, or
the system turn, leaves no other way.

A turn reads ``<turn ROLE>``, its text and ``</turn>``, each on lines of its own. A text that holds
such a mark gets a backslash in front of it, which ``read_back`` removes; roles are url-encoded.

Everything is a DataFrame operation. Long conversations are dealt to tasks in parts of a thousand
turns. Turns are ordered by number, then role and text; null numbers come first, null texts and
roles are empty, repeated rows all stay, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK_TOKENS = 8      # tokens that the two marks of a turn add to its text
PART_TURNS = 1024    # turns of one conversation that a task holds at once
END = "\n</turn>\n"
# Backslashes and a mark behind them; the first sign keeps long runs of backslashes cheap.
MARK = r"(?<!\\)(\\*+</?turn)"
TURN = r"(?s)<turn ([^>\n]*)>\n(.*?)\n</turn>\n"


def count_pieces(text: Column) -> Column:
    """Words and single marks, as a measure of length that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]")).cast("long")


def _start(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn)", "$1")


def _turns(conversations: DataFrame, part_turns: int,
           tokens: Callable[[Column], Column]) -> DataFrame:
    """All turns with their length; ``key`` names the conversation also if it has no id."""
    text = F.coalesce("text", F.lit(""))
    return (conversations.select(
        "conv_id", F.concat_ws(":", F.lit("id"), F.col("conv_id").cast("string")).alias("key"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1 << 60)).alias("part"),
        "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
        .withColumn("tokens", tokens(F.col("text")) + MARK_TOKENS))


def _plans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """For each part of a conversation: its system turn, and how its windows are laid out.

    ``room`` is what a window has for new turns. One starts every ``stride`` tokens, which leaves
    space for the turn that crosses its end.
    """
    whole = Window.partitionBy("key")
    system = F.min(F.when(F.col("role") == "system", F.struct("turn", "text", "tokens")))
    parts = turns.groupBy("key", "part").agg(
        F.min(F.struct("turn", F.col("role") != "system")).alias("head"), system.alias("system"),
        F.max(F.when(F.col("tokens") <= budget // 4, F.col("tokens"))).alias("longest"))
    first = F.min(F.struct("part", "head", "system")).over(whole)
    led = (parts.select("key", "part", first.alias("first"),
                        F.coalesce(F.max("longest").over(whole), F.lit(0)).alias("longest"))
           .withColumn("system", F.when(~F.col("first.head.col2"), F.col("first.system"))))
    room = F.greatest(budget - history - F.coalesce("system.tokens", F.lit(0)),
                      F.lit(budget // 4))
    return (led.withColumn("room", room)
            .withColumn("stride", F.col("room") - F.least("longest", F.floor(F.col("room") / 2)))
            .select("key", "part", "system", "room", "stride"))


def chat_windows(conversations: DataFrame, budget: int = 4096, history: int = 512,
                 tokens: Callable[[Column], Column] = count_pieces) -> DataFrame:
    """Windows of all conversations (``conv_id, turn, role, text``).

    Returns ``conv_id, part, window`` (in this order they follow each other), ``text``,
    ``n_tokens``, ``n_repeated`` (turns at the start that stood in an earlier window) and ``loss``,
    the spans (``start`` from 0, ``length``, in characters) to learn from. ``tokens`` measures a text.
    """
    part_turns = max(PART_TURNS, history // MARK_TOKENS)
    turns = _turns(conversations, part_turns, tokens)
    # The last turns of a part are also sent to the next one, as history for its first window.
    reach = F.pmod("turn", F.lit(part_turns)) >= part_turns - history // MARK_TOKENS
    sent = F.when(reach, F.array("part", F.col("part") + 1)).otherwise(F.array("part"))
    spread = (turns.withColumn("own", F.col("part")).withColumn("part", F.explode(sent))
              .join(_plans(turns, budget, history), ["key", "part"]))
    own = F.col("own") == F.col("part")
    is_system = ((F.col("role") == "system") & F.col("turn").eqNullSafe(F.col("system.turn"))
                 & (F.col("text") == F.col("system.text")))

    part = Window.partitionBy("key", "part")
    order = part.orderBy("turn", "role", "text")
    span = F.when(F.coalesce(is_system, F.lit(False)), 0).otherwise(F.col("tokens"))
    before = F.coalesce(F.sum(F.when(~own, F.col("span"))).over(part), F.lit(0))
    placed = (spread.withColumn("span", span).withColumn("number", F.row_number().over(order))
              .withColumn("end", F.sum("span").over(order.rowsBetween(
                  Window.unboundedPreceding, 0)) - before)
              .withColumn("start", F.col("end") - F.col("span")))
    # History from the part before has window -1. A turn that would overfill its window stands in
    # one of its own, between that window and the next.
    nth = F.floor(F.col("start") / F.col("stride"))
    alone = F.col("end") - nth * F.col("stride") > F.col("room")
    window = F.when(own, 2 * nth + F.when(alone, 1).otherwise(0)).otherwise(-1)
    placed = (placed.withColumn("slot", window)
              .withColumn("window", F.dense_rank().over(part.orderBy("slot")))
              .withColumn("to_end", F.max("end").over(Window.partitionBy("key", "part", "slot"))
                          - F.col("start"))
              .withColumn("opens", own & (F.col("number") == F.min("number").over(
                  Window.partitionBy("key", "part", "slot"))))
              .withColumn("last", F.max("window").over(part))
              .withColumn("starts_all", F.coalesce(F.max(is_system).over(
                  Window.partitionBy("key", "part", "slot")), F.lit(False))))

    def entry(where: Column, repeated: bool, number: Column, role: Column, text: Column,
              length: Column, window: Column) -> Column:
        return F.when(where, F.struct(window.alias("window"), number.alias("number"),
                                      F.lit(repeated).alias("repeated"), role.alias("role"),
                                      text.alias("text"), length.alias("tokens")))

    as_is = [F.col("number"), F.col("role"), F.col("text"), F.col("tokens")]
    again = (~is_system | is_system.isNull()) & (F.col("to_end") <= history) & (
        F.col("window") < F.col("last"))
    led = F.col("opens") & F.col("system").isNotNull() & ~F.col("starts_all")
    copies = F.array(entry(own, False, *as_is, F.col("window")),
                     entry(again, True, *as_is, F.col("window") + 1),
                     entry(led, True, F.lit(0), F.lit("system"), F.col("system.text"),
                           F.col("system.tokens"), F.col("window")))
    entries = (placed.select("key", "conv_id", "part", F.explode(F.array_compact(copies)).alias("e"))
               .select("key", "conv_id", "part", "e.*")
               .withColumn("lead", _start(F.col("role")))
               .withColumn("text", F.concat("lead", _escaped(F.col("text")), F.lit(END))))
    so_far = Window.partitionBy("key", "part", "window").orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("text")).over(so_far), F.lit(0)) + F.length("lead")
    learnt = F.when((F.col("role") == "assistant") & ~F.col("repeated"), F.struct(
        begin.alias("start"),
        (F.length("text") - F.length("lead") - len(END)).cast("long").alias("length")))
    in_order = F.array_sort(F.collect_list(F.struct("number", "text", "learnt")))
    return (entries.withColumn("learnt", learnt).groupBy("key", "part", "window")
            .agg(F.first("conv_id").alias("conv_id"), in_order.alias("turns"),
                 F.sum("tokens").alias("n_tokens"),
                 F.count_if("repeated").alias("n_repeated"))
            .select("conv_id", "part", "window", F.array_join("turns.text", "").alias("text"),
                    "n_tokens", "n_repeated", F.array_compact("turns.learnt").alias("loss")))


def read_back(windows: DataFrame) -> DataFrame:
    """Add ``turns`` (``role, text`` of those that are new in a window) and ``learnt``, the text
    under the loss mask, both as they were before formatting."""
    found = F.arrays_zip(F.regexp_extract_all("text", F.lit(TURN), 1).alias("role"),
                         F.regexp_extract_all("text", F.lit(TURN), 2).alias("text"))
    new = F.slice(found, F.col("n_repeated").cast("int") + 1, F.greatest(F.size(found), F.lit(1)))
    spans = F.transform("loss", lambda s: _unescaped(F.substring(
        F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.withColumn("turns", F.transform(new, lambda t: F.struct(
        F.url_decode(t["role"]).alias("role"), _unescaped(t["text"]).alias("text")))).withColumn(
        "learnt", F.array_join(spans, ""))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from them: turns, learnt text, size.

    A digest covers a whole conversation, whose text therefore has to fit in a row.
    """
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                      F.lit("\n")))
    parts = F.array_sort(F.collect_list(F.struct(
        "part", "window", F.array_join(written, "").alias("turns"), "learnt")))
    learnt = F.array_join("parts.learnt", "")
    return (read_back(windows).groupBy("conv_id")
            .agg(parts.alias("parts"), F.sum(F.size("turns")).alias("n_turns"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", "n_turns",
                    F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                    F.length(learnt).cast("long").alias("loss_chars"),
                    F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars"))

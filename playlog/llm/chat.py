"""Chat logs replayed into final messages and formatted for training.

A log holds one row per event of a conversation. ``message`` opens a message,
``delta`` streams more text to it, ``edit`` replaces its text and ``regenerate``
discards the text so far; both may carry the new text or its beginning. Everything
runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The marks around a turn. Text can't hold ``<|``: see ``escape``.
START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|newline|>"


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|``, and one more where there already are some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def replay(events: DataFrame) -> DataFrame:
    """Fold the events of each turn, by ``seq``, into its final messages.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``.
    Returns one row per conversation: its ``messages`` (role, text) by turn. A turn has a
    message for each event of kind ``message``, so repeated rows stay apart; events before
    the first one open a message too. A null text is empty. Events with equal ``seq`` are
    taken by kind, role and text.
    """
    event = F.struct("seq", F.when(F.col("kind") == "message", 0).otherwise(1).alias("later"), "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(event)).alias("log"))
    at = F.sequence(F.lit(1), F.size("log"))
    opens = F.filter(at, lambda i: (i == 1) | (F.element_at("log", i)["kind"] == "message"))
    turns = turns.withColumn("opens", opens)

    def final(i: Column) -> Column:
        first = F.element_at("opens", i)
        after = F.when(i < F.size("opens"), F.element_at("opens", F.least(i + 1, F.size("opens")))).otherwise(F.size("log") + 1)
        resets = F.filter(F.sequence(first, after - 1), lambda k: (k == first) | F.element_at("log", k)["kind"].isin("edit", "regenerate"))
        begin = F.array_max(resets)
        return F.struct(
            F.element_at("log", first)["role"].alias("role"),
            F.array_join(F.transform(F.slice("log", begin, after - begin), lambda e: e["text"]), "").alias("text"),
        )

    messages = F.transform(F.sequence(F.lit(1), F.size("opens")), final)
    by_turn = F.sort_array(F.collect_list(F.struct("turn", F.col("messages").alias("messages"))))
    return (
        turns.select("conv_id", "turn", messages.alias("messages"))
        .groupBy("conv_id")
        .agg(F.flatten(F.transform(by_turn, lambda t: t["messages"])).alias("messages"))
    )


def render(conversations: DataFrame) -> DataFrame:
    """Add ``parts``: the formatted text in pieces (``text``, ``loss``).

    The pieces joined are the formatted conversation; a model learns from those whose
    ``loss`` is true, the texts of the assistant.
    """
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    parts = F.transform(
        "messages",
        lambda m: F.array(
            part(F.concat(F.lit(START), F.regexp_replace(escape(m["role"]), "\n", BREAK), F.lit("\n")), no),
            part(escape(m["text"]), m["role"] == "assistant"),
            part(F.lit(END), no),
        ),
    )
    return conversations.withColumn("parts", F.flatten(parts))


def parse(formatted: str) -> Column:
    """The messages (role, text) in a formatted conversation."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)

    def message(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.regexp_replace(F.substr(head, F.lit(len(START) + 1)), r"<\|newline\|>", "\n")
        return F.struct(unescape(role).alias("role"), unescape(F.substr(turn, F.length(head) + 2)).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), message)


def chat_digests(events: DataFrame) -> DataFrame:
    """Format each conversation, read it back, and return its sizes and digests."""
    rendered = render(replay(events)).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("learned"),
    )
    turns = rendered.withColumn("turns", parse("formatted"))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

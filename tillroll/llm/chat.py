"""Rebuilds conversations from their event logs and formats them for training.

A chat service logs what happened: a message begins, text streams in, a user edits, an answer is
generated again. The log is folded into final messages, and these are rendered with a template
that marks turns. Control strings that occur inside a text are escaped, so a text can never open
or close a turn, and ``parse_turns`` gives back exactly what went in.

| role | rendered as |
|---|---|
| system | ``<<SYS>>text<</SYS>>`` |
| user | ``[INST]text[/INST]`` |
| assistant | ``<s>text</s>``, the text alone under the loss mask |
| any other | ``<<ROLE>>role``, line break, ``text<</ROLE>>`` |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An opening bracket, then what makes it a control string. Escaping adds a backslash between both.
_OPENING = r"([\[<])"
_REST = r"(/?INST\]|/?s>|</?(?:SYS|ROLE)>>)"
_TURN = (r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|<<ROLE>>.*?<</ROLE>>")
_MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Takes the force out of control strings; ``unescape`` restores them."""
    return F.regexp_replace(text, _OPENING + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, _OPENING + r"\\(\\*)" + _REST, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` from rows of ``conv_id, seq, kind, message, role, text``.

    In order of ``seq``, a ``message`` event begins a message, a ``delta`` adds to its text, an
    ``edit`` replaces it, and ``regenerate`` starts it anew with its own text, if any. So the
    text is that of the last event that isn't a delta, and of the deltas after it. The role is the first
    one given. An event delivered twice counts once; events with equal ``seq`` follow by kind and
    text. Events of unknown kind are left out, and null texts are empty.
    """
    known = events.where(F.col("kind").isin("delta", *RESETS))
    event = F.struct("seq", (F.col("kind") == "delta").alias("adds"), F.coalesce("text", F.lit("")).alias("text"), "role").alias("event")
    log = known.select("conv_id", "message", event).groupBy("conv_id", "message").agg(F.array_sort(F.collect_set("event")).alias("log"))
    last = F.greatest(F.array_position(F.reverse(F.transform("log", lambda e: e["adds"])), F.lit(False)), F.lit(0))
    final = F.when(last == 0, F.col("log")).otherwise(F.expr("slice(log, -last, last)"))
    return log.withColumn("last", last.cast("int")).select(
        "conv_id", "message", F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0)).alias("role"),
        F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"))


def render_messages(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    The texts of ``segments`` (``text``, ``loss``) make up ``formatted``; ``loss`` marks what a
    model is trained to write. Messages follow by number, nulls first.
    """
    role = F.coalesce("role", F.lit(""))
    name = F.regexp_replace(F.regexp_replace(escape(role), r"\\", r"\\\\"), "\n", r"\\n")
    opening, closing = F.concat(F.lit("<<ROLE>>"), name, F.lit("\n")), F.lit("<</ROLE>>")
    for known, (left, right) in _MARKS.items():
        opening, closing = F.when(role == known, left).otherwise(opening), F.when(role == known, right).otherwise(closing)
    turn = messages.select("conv_id", F.struct(
        "message", role.alias("role"), opening.alias("opening"), escape(F.coalesce("text", F.lit(""))).alias("text"),
        closing.alias("closing")).alias("turn"))
    ordered = turn.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["opening"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(t["closing"].alias("text"), F.lit(False).alias("loss")))))
    return ordered.select("conv_id", segments.alias("segments")) \
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse_turns(formatted: Column) -> Column:
    """Array of ``role, text`` read back from a formatted conversation."""
    def read(turn: Column) -> Column:
        body = F.regexp_extract(turn, r"(?s)^<<ROLE>>[^\n]*\n(.*)<</ROLE>>$", 1)
        name = F.regexp_extract(turn, r"^<<ROLE>>([^\n]*)\n", 1)
        plain = F.regexp_replace(F.regexp_replace(name, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        role = unescape(plain)
        for known, (left, right) in _MARKS.items():
            own = turn.startswith(left)
            body = F.when(own, F.substring(turn, F.lit(len(left) + 1), F.length(turn) - len(left) - len(right))).otherwise(body)
            role = F.when(own, known).otherwise(role)
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), read)


def format_conversations(events: DataFrame) -> DataFrame:
    """Folds and renders all conversations: ``conv_id, formatted, segments``.

    See ``fold_events`` for the columns of ``events`` and how ties, repeats and nulls count;
    other columns are ignored. An empty log gives no conversations.
    """
    return render_messages(fold_events(events))


def conversation_events(turns: DataFrame) -> DataFrame:
    """The log of conversations whose turns are already whole: rows of ``conv_id, turn, role, text``.

    Every row begins a message of its own, also where a turn number repeats or is missing; such
    rows follow by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select("conv_id", place.alias("seq"), F.lit("message").alias("kind"), place.alias("message"), "role", "text")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what can be read back from formatted conversations.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256``
    and ``loss_chars`` cover the unescaped text under the loss mask, with nothing between texts.
    """
    turns = parse_turns(F.col("formatted"))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return formatted.select("conv_id", turns.alias("turns"), learnt.alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars")) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(F.transform(
            "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
            "formatted_chars")

"""Formatting conversations for training, and reading them back, in built-in expressions only.

A message is ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed. Adjacent turns of one role
are merged into one message, with ``<|im_sep|>`` between them. Inside roles and texts every ``<|`` gains a backslash
(``<\\|``), as do those that have some already. So no content can pose as a marker, and all of it can be restored.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm.frames import null_safe_key, with_row_index
from forecourt.operators.columns import with_computed_column
from forecourt.operators.joins import lookup
from forecourt.sources.folders import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Stands for a line feed inside a role, which would otherwise end the header.
ROLE_BREAK = "<|im_break|>"

_SPANS_TYPE = "array<struct<start: int, length: int>>"
_BOUNDARY_ROLE_COLUMNS = ("role_before", "role_after")


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """From rows of ``conv_id``, ``turn``, ``role`` and ``text``: ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    ``loss_spans`` gives the start, from 0, and the length, in code points, of each text of a trained role.
    A conversation takes one row per ``turns_per_part`` turns, however they are numbered, so that a huge one is spread
    over many tasks. Its parts, from 0, join to exactly the uncut text: a message stays open across a cut, and the next
    part then starts with the separator. Spans count from the start of their part.

    A null role or text is empty. Turns with the same number sort by role and text, and repeated rows all stay.
    Turns without a number come last. Rows without a ``conv_id`` are one conversation. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1.")
    filled = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    turn = F.struct(F.isnull("turn").alias("no_number"), "turn", *filled)
    parts = (
        _assign_parts(
            turns.select(
                null_safe_key(F.col("conv_id")).alias("chat"), turn.alias("turn")
            ),
            turns_per_part,
        )
        .groupBy(F.col("chat.value").alias("conv_id"), "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            *(F.max(name).alias(name) for name in _BOUNDARY_ROLE_COLUMNS),
        )
        .filter(F.size("turns") > 0)
    )
    messages = bind(
        F.col("turns"),
        lambda turns: _merge_turns(turns, *map(F.col, _BOUNDARY_ROLE_COLUMNS)),
    )
    pieces = F.flatten(
        F.transform(messages, lambda message: _render_segments(message, trained_roles))
    )
    text = F.array_join(
        F.transform(
            "pieces", lambda piece: F.concat(piece.opening, piece.body, piece.closing)
        ),
        "",
    )
    return with_computed_column(parts, "pieces", pieces).select(
        "conv_id",
        "part",
        text.alias("text"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted text as they were before merging and escaping: an array of ``role`` and ``text``.

    If a part is read alone, the turns that continue a message of the part before it have a null role.
    """

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def turns_of(message: Column) -> Column:
        has_header = ~message.startswith(SEPARATOR)
        header_end = F.when(has_header, F.instr(message, "\n")).otherwise(
            len(SEPARATOR)
        )
        role = F.substring(message, len(START) + 1, header_end - (len(START) + 1))
        role = F.when(
            has_header, unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n")))
        )
        texts = F.split(F.substr(message, header_end + 1), re.escape(SEPARATOR))
        return bind(
            role, lambda role: F.transform(texts, lambda text: turn(role, text))
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(formatted, re.escape(END)), ""), turns_of)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substring(formatted, span.start + 1, span.length)),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Give each ``turn`` of a ``chat`` its ``part``. Only the turns of overlong chats need a distributed sort.

    Further rows, without a turn, tell a part the ``role_before`` its first turn and the ``role_after`` its last.
    """
    overlong = materialize(
        turns.groupBy("chat")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("chat")
    )
    only_part = {
        "part": F.lit(0).cast("long"),
        **dict.fromkeys(_BOUNDARY_ROLE_COLUMNS, F.lit(None).cast("string")),
    }
    if overlong.isEmpty():
        return turns.withColumns(only_part)
    ordered = with_row_index(
        lookup(turns, overlong, ["chat"], "left_semi"), ["chat", "turn"], "place"
    )
    starts = materialize(ordered.groupBy("chat").agg(F.min("place").alias("start")))
    cut = lookup(ordered, starts, ["chat"]).selectExpr(
        "chat",
        "turn",
        f"(place - start) div {turns_per_part:d} AS part",
        f"(place - start) % {turns_per_part:d} AS at",
    )
    lasts = cut.filter(F.col("at") == turns_per_part - 1).selectExpr(
        "chat", "part + 1 part", "turn.role role_before"
    )
    firsts = cut.filter(F.col("at") == 0).selectExpr(
        "chat", "part - 1 part", "turn.role role_after"
    )
    rows = lookup(turns, overlong, ["chat"], "left_anti").withColumns(only_part)
    for more in (cut.drop("at"), lasts, firsts):
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows


def _merge_turns(turns: Column, role_before: Column, role_after: Column) -> Column:
    """Each message's ``role`` and ``texts``, and whether it ``opens`` and ``closes`` within these turns.

    The aggregate's state is copied at every step, so it holds no text.
    """

    def note_opening(firsts: Column, index: Column) -> Column:
        goes_on = F.get(turns, index - 1).role == F.get(turns, index).role
        return F.when(goes_on, firsts).otherwise(F.array_append(firsts, index))

    def messages(firsts: Column) -> Column:
        def message(first: Column, number: Column) -> Column:
            role = F.get(turns, first).role
            stop = F.coalesce(F.get(firsts, number + 1), F.size(turns))
            return F.struct(
                role.alias("role"),
                F.slice(turns, first + 1, stop - first).text.alias("texts"),
                ((first > 0) | ~role.eqNullSafe(role_before)).alias("opens"),
                ((stop < F.size(turns)) | ~role.eqNullSafe(role_after)).alias("closes"),
            )

        return F.transform(firsts, message)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array().cast("array<int>"),
        note_opening,
        messages,
    )


def _render_segments(message: Column, trained_roles: Sequence[str]) -> Column:
    """Each escaped text of a message, with the markers before and after it."""
    header = F.concat(
        F.lit(START),
        F.replace(escape(message.role), F.lit("\n"), F.lit(ROLE_BREAK)),
        F.lit("\n"),
    )
    return F.transform(
        message.texts,
        lambda text, index: F.struct(
            F.when(message.opens & (index == 0), header)
            .otherwise(SEPARATOR)
            .alias("opening"),
            escape(text).alias("body"),
            F.when(message.closes & (index == F.size(message.texts) - 1), END)
            .otherwise("")
            .alias("closing"),
            message.role.isin(list(trained_roles)).alias("trained"),
        ),
    )


def _compute_loss_spans(pieces: Column) -> Column:
    def advance(seen: Column, piece: Column) -> Column:
        start = seen.chars + F.length(piece.opening)
        length = F.length(piece.body)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(piece.trained, F.array_append(seen.spans, span)).otherwise(
            seen.spans
        )
        return F.struct(
            (start + length + F.length(piece.closing)).alias("chars"),
            spans.alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).alias("chars"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(pieces, nothing, advance, lambda seen: seen.spans)

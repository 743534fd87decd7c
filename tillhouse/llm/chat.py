"""From the event log of a chat product to training text with a loss mask.

``fold_events`` replays the log into final messages, ``render`` puts them into the ChatML template,
and ``parse_turns`` and ``masked_text`` read the rendered text back. Only built-in functions are
used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.binding import let

# The control strings of the template. A turn is: start, role, line feed, text, end, line feed.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Every control string opens this way. Inside a text, the opening is followed by a backslash.
_CONTROL_PREFIX = "<|"
_ESCAPED_CONTROL_PREFIX = "<|\\"

# The kinds of event. All but a delta discard what the message held before.
CREATE = "create"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log of ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``.

    In the order of ``seq``, a ``create``, ``edit`` or ``regenerate`` sets a message's text, a
    ``delta`` appends to it, and a ``delete`` removes the message until it is set again. The result
    has ``conv_id``, ``message_id``, the ``seq`` of the first event, the last ``role`` that was
    given, and the final ``text``. A conversation's log is partitioned further by message, so a
    very long one is folded by many tasks.

    An event that was delivered twice counts once. Events with equal ``seq`` apply deltas last, and
    otherwise in the order of kind and text; a null ``seq`` is first. Null ids are ids like others,
    and a null text or role is empty. Events of other kinds, and other columns, are ignored.
    """
    message = ["conv_id", "message_id"]
    log = (
        events.select(
            *message, "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")
        )
        .filter(F.col("kind").isin(CREATE, DELTA, EDIT, REGENERATE, DELETE))
        .repartition(*message)
    )
    is_delta = F.col("kind") == DELTA
    in_order = Window.partitionBy(*message).orderBy(
        "seq", "is_delta", "kind", "text", "role"
    )
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    event = F.struct("seq", "kind", "role", "text")
    reset_step = F.when(~is_delta & ~F.col("is_repeat"), F.col("step")).otherwise(0)
    steps = (
        log.withColumn("is_delta", is_delta)
        .withColumns(
            {
                "step": F.row_number().over(in_order),
                "is_repeat": F.lag(event).over(in_order).eqNullSafe(event),
            }
        )
        .withColumn("last_reset", F.max(reset_step).over(whole))
    )
    counts = (F.col("step") >= F.col("last_reset")) & ~F.col("is_repeat")
    parts = F.sort_array(F.collect_list(F.when(counts, F.struct("step", "text"))))
    role = F.max_by("role", F.when(F.isnotnull("role"), F.col("step")))
    folded = steps.groupBy(*message).agg(
        F.min_by("seq", "step").alias("seq"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.concat_ws("", parts["text"]).alias("text"),
        F.bool_or(counts & (F.col("kind") == DELETE)).alias("is_deleted"),
    )
    return folded.filter(~F.col("is_deleted")).drop("is_deleted")


def render_conversations(
    messages: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    part: Column | None = None,
) -> DataFrame:
    """Per ``conv_id`` of folded messages: ``n_turns``, the ``formatted`` text and ``loss_spans``.

    A span has a ``start`` (code points, from 0) and a ``length``. It covers the text of a turn of
    one of the ``trained_roles``, and its end marker if ``train_on_end``. No text can close its turn
    or open another, as control strings in it are escaped; roles are URL-encoded to the same end.

    Turns follow ``seq``, with nulls first, and ties go by message id, role and text. A null role or
    text is empty, a repeated row is a further turn, and an empty table gives no conversations.

    A rendered conversation is one value, and so under 2 GB. To cut endless ones, give ``part``, an
    expression over the messages such as ``seq div 1000``; each part is then a row of its own.
    """
    keys = [F.col("conv_id"), *([] if part is None else [part.alias("part")])]
    names = ["conv_id", "part"][: len(keys)]
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    turns = messages.select(
        *keys,
        "seq",
        "message_id",
        role.isin(*trained_roles).alias("is_trained"),
        F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("head"),
        escape(text).alias("body"),
    )
    turn = F.concat("head", "body", F.lit(TURN_END + "\n"))
    so_far = Window.partitionBy(*names).orderBy("seq", "message_id", "head", "body")
    before = F.sum(F.length(turn)).over(
        so_far.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        (F.col("offset") + F.length("head")).alias("start"),
        (F.length("body") + len(TURN_END) * train_on_end).cast("long").alias("length"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("offset", turn.alias("turn"))))
    return (
        turns.withColumn("offset", F.coalesce(before, F.lit(0)))
        .groupBy(*names)
        .agg(
            F.count("*").alias("n_turns"),
            F.concat_ws("", ordered["turn"]).alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("is_trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def escape(text: Column) -> Column:
    """Make every control string in a text harmless. ``unescape`` gives the text back exactly."""
    return F.replace(text, F.lit(_CONTROL_PREFIX), F.lit(_ESCAPED_CONTROL_PREFIX))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED_CONTROL_PREFIX), F.lit(_CONTROL_PREFIX))


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and original ``text`` of each turn of a rendered conversation."""
    pattern = F.lit(rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E\n")
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, 1),
        F.regexp_extract_all(formatted, pattern, 2),
        lambda role, body: F.struct(
            F.url_decode(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """The original text under each span."""

    # Finding a code point in UTF-8 means scanning from the start; in UTF-32 it is an offset.
    def cut(wide: Column, span: Column) -> Column:
        content = F.substring(wide, span["start"] * 4 + 1, span["length"] * 4)
        return unescape(F.decode(F.concat(F.lit(_UTF32_BOM), content), "UTF-32"))

    encoded = F.encode(formatted, "UTF-32")
    return let(encoded, lambda wide: F.transform(spans, lambda span: cut(wide, span)))

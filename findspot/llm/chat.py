"""Format conversations as training windows that fit a token budget, using only built-in Spark functions.

Prefix sums of per-turn token counts split a conversation into spans of whole turns. A window contains the
system turn, as much recent history as the limits allow, and one span. The loss mask covers only the
assistant texts in that span, so each is trained on exactly once::

    <s>[SYS] Be brief. [/SYS][INST] Hello [/INST][REPLY] Hi </s>[ROLE] tool [TEXT] 42 [/ROLE]
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from findspot.operators.columns import union_all
from findspot.operators.joins import Lookup, lookup_join
from findspot.operators.ordering import with_exclusive_prefix_sum
from findspot.sources.scratch import materialize

MAX_WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

# The token that starts a window, and the delimiters around each role's text. Custom roles include the role name.
_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", " </s>"),
}
_CUSTOM_ROLE_DELIMITERS = ("[ROLE] ", " [TEXT] ", " [/ROLE]")

# Matches the part of a control token after its opening bracket.
_CONTROL_TOKEN_PATTERN = r"(?:/?s>|/?(?:SYS|INST|REPLY|ROLE|TEXT)\])"
_TURN_START_PATTERN = r"(?=\[(?:SYS|INST|REPLY|ROLE)\] )"

_MARKER_TOKENS = 2
_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


def escape(text: Column) -> Column:
    r"""Escape control tokens with a backslash: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_TOKEN_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_TOKEN_PATTERN})", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per three bytes, which is conservative for prose with common subword vocabularies."""
    return F.ceil(F.octet_length(text) / 3)


def _get_role_delimiter(role: Column, side: int, default: Column) -> Column:
    return F.coalesce(
        *(
            F.when(role == name, delimiters[side])
            for name, delimiters in _ROLE_DELIMITERS.items()
        ),
        default,
    )


def _render_turn(role: Column, text: Column) -> Column:
    prefix = _get_role_delimiter(
        role,
        0,
        F.concat(
            F.lit(_CUSTOM_ROLE_DELIMITERS[0]),
            escape(role),
            F.lit(_CUSTOM_ROLE_DELIMITERS[1]),
        ),
    )
    return F.concat(
        prefix,
        escape(text),
        _get_role_delimiter(role, 1, F.lit(_CUSTOM_ROLE_DELIMITERS[2])),
    )


def _build_system_prefix() -> Column:
    """Return a system turn's ``tokens`` and ``text``, else null. The first turn's value prefixes every window."""
    return F.when(F.col("role") == "system", F.struct("tokens", "text"))


def _add_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's token offset ``start``, and its conversation's ``total`` tokens and system prefix ``opening``.

    The turns stay partitioned by conversation, so no later step shuffles them again.
    """
    conversation_spec = Window.partitionBy("conv_id")
    running_spec = conversation_spec.orderBy(*_TURN_ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )
    start = F.sum("tokens").over(running_spec) - F.col("tokens")
    total = F.sum("tokens").over(conversation_spec)
    return turns.withColumns(
        {
            "start": start,
            "total": total,
            "opening": F.first(_build_system_prefix()).over(running_spec),
        }
    )


def _add_prefix_sums_distributed(turns: DataFrame) -> DataFrame:
    """Add prefix sums to very long conversations, range-partitioning each across tasks, even between duplicate rows."""
    turns = turns.withColumn("origin", F.spark_partition_id())
    turns = with_exclusive_prefix_sum(
        turns, ["conv_id", *_TURN_ORDER, "origin"], "tokens", "before"
    )
    conversations = turns.groupBy("conv_id").agg(
        F.min("before").alias("base"),
        F.sum("tokens").alias("total"),
        F.min_by(_build_system_prefix(), "before").alias("opening"),
    )
    turns = lookup_join(
        turns,
        materialize(conversations, "conversations"),
        ["conv_id"],
        spread_by=["before"],
    )
    return turns.withColumn("start", F.col("before") - F.col("base"))


def _assign_turns_to_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Emit each turn except the system turn once for its own ``window`` and once per window that uses it as history.

    The conversation is split into fixed-size cells that leave room for the history. A turn is assigned to the cell
    it starts in, unless it overflows too far, in which case it gets the odd-numbered window between two cells.
    """
    capacity = F.greatest(budget - _MARKER_TOKENS - F.col("pinned"), F.lit(1))
    history_limit = F.least(F.lit(history), F.floor(capacity / 2))
    turns = turns.withColumns(
        {
            "start": F.col("start") - F.col("pinned"),
            "room": capacity,
            "recall": history_limit,
        }
    )
    turns = turns.withColumns(
        {
            "end": F.col("start") + F.col("tokens"),
            "cell": F.expr("start DIV (room - recall)"),
        }
    )
    own_window = F.expr("2 * cell + int(`end` - cell * (room - recall) > room)")
    # Only a turn that starts late in its cell can be history for the next cell.
    last_window = F.expr(
        "2 * cell + IF(start + recall >= (cell + 1) * (room - recall), 3, 1)"
    )
    assignments = turns.withColumn("own", own_window).withColumn(
        "window", F.explode(F.sequence("own", last_window))
    )

    is_new = F.col("window") == F.col("own")
    window_spec = Window.partitionBy("conv_id", "window")
    span_start = F.min(F.when(is_new, F.col("start"))).over(window_spec)
    span_end = F.max(F.when(is_new, F.col("end"))).over(window_spec)
    earliest_start = F.greatest(span_start - F.col("recall"), span_end - F.col("room"))
    assignments = assignments.withColumns(
        {"is_new": is_new, "earliest": earliest_start}
    )
    return assignments.filter("is_new OR start >= earliest")


def _render_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Render training windows from turns that already have prefix sums."""
    role = F.col("role")
    system_tokens = F.zeroifnull("opening.tokens")
    # The system turn is prepended separately. If nothing follows it, keep an empty placeholder to still emit a window.
    is_system = F.col("start") < system_tokens
    turns = turns.filter(~is_system | (F.col("total") == system_tokens)).select(
        "conv_id",
        role,
        F.when(is_system, "")
        .otherwise(_render_turn(role, F.col("text")))
        .alias("text"),
        F.when(is_system, 0).otherwise(F.col("tokens")).alias("tokens"),
        F.greatest("start", system_tokens).alias("start"),
        system_tokens.alias("pinned"),
        F.col("opening.text").alias("system"),
    )

    running_spec = Window.partitionBy("conv_id", "window").orderBy("start")
    assignments = _assign_turns_to_windows(turns, budget, history).withColumn(
        "chars", F.sum(F.length("text")).over(running_spec)
    )
    prefix_len, suffix_len = map(len, _ROLE_DELIMITERS["assistant"])
    loss_span = F.expr(
        f"struct(chars - length(text) + {prefix_len} AS start, chars - {suffix_len} AS `end`)"
    )
    windows = assignments.groupBy("conv_id", "window").agg(
        F.first("system").alias("system"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "text")))["text"], ""
        ).alias("body"),
        F.sort_array(
            F.collect_list(F.when(F.col("is_new") & (role == "assistant"), loss_span))
        ).alias("targets"),
        F.count_if(~F.col("is_new")).alias("recalled"),
        F.bool_or(F.col("is_new") & (F.col("start") == 0)).alias("is_first"),
        (F.sum("tokens") + F.max("pinned") + _MARKER_TOKENS).alias("n_tokens"),
    )
    header = F.concat_ws(
        "", F.lit(_BOS_TOKEN), _render_turn(F.lit("system"), F.col("system"))
    )
    windows = windows.withColumn("head", header).withColumn("shift", F.length("head"))
    return windows.selectExpr(
        "conv_id",
        "window",
        "head || body AS text",
        "transform(targets, span -> struct(span.start + shift AS start, span.end + shift AS `end`)) AS loss_spans",
        "recalled + int(system IS NOT NULL AND NOT is_first) AS repeated_turns",
        "n_tokens",
        f"n_tokens > {budget} AS over_budget",
    )


def format_conversations(
    conversations: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    *,
    turns_per_task: int = 10_000,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as training windows.

    Returns ``conv_id, window, text, loss_spans, repeated_turns, n_tokens, over_budget``.

    Window numbers are increasing but not consecutive. A conversation's leading system turn starts each
    of its windows, followed by at most ``history`` tokens of the most recent turns. The first
    ``repeated_turns`` turns of a window have therefore appeared before and are excluded from the loss.
    ``loss_spans`` gives the ``start`` and exclusive ``end``, in code points, of the remaining assistant texts.

    Turns are never truncated or dropped: one that cannot fit gets its own window, flagged ``over_budget``.
    A null text or role is treated as empty, null turn numbers sort last, rows with equal turn numbers are all
    kept and ordered by role and text, and rows with a null ``conv_id`` are ignored. A conversation with more than
    ``turns_per_task`` turns is distributed across tasks, with the same result.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "the budget must be positive and the history must not be negative"
        )
    role, text = F.col("role"), F.col("text")
    turns = conversations.select("conv_id", "turn", "role", "text").filter(
        "conv_id IS NOT NULL"
    )
    turns = turns.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    )
    role_tokens = F.when(role.isin(*_ROLE_DELIMITERS), 0).otherwise(
        count_tokens(escape(role)) + 1
    )
    tokens = (count_tokens(escape(text)) + role_tokens + _MARKER_TOKENS).cast("bigint")
    turns = turns.withColumns(
        {"tokens": tokens, "is_unnumbered": F.col("turn").isNull()}
    )

    long_conversations = (
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_task)
    )
    long_conversations = materialize(
        long_conversations.select("conv_id"), "long-conversations"
    )
    if long_conversations.isEmpty():
        return _render_windows(_add_prefix_sums(turns), budget, history)
    lookup = Lookup(long_conversations, ["conv_id"])
    regular_turns, skewed_turns = (
        lookup.join(turns, how, spread_by=_TURN_ORDER) for how in ("anti", "semi")
    )
    parts = _add_prefix_sums(regular_turns), _add_prefix_sums_distributed(skewed_turns)
    return union_all(_render_windows(part, budget, history) for part in parts)


def _strip_delimiters(turn: Column, prefix: str, suffix: str) -> Column:
    return turn.substr(
        F.lit(len(prefix) + 1), F.length(turn) - len(prefix) - len(suffix)
    )


def _parse_turn(turn: Column) -> Column:
    def build_turn_struct(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    standard_role_cases = (
        F.when(
            turn.startswith(delimiters[0]),
            build_turn_struct(F.lit(role), _strip_delimiters(turn, *delimiters)),
        )
        for role, delimiters in _ROLE_DELIMITERS.items()
    )
    prefix, separator, suffix = _CUSTOM_ROLE_DELIMITERS
    role, text = (
        F.substring_index(_strip_delimiters(turn, prefix, suffix), separator, side)
        for side in (1, -1)
    )
    return F.coalesce(*standard_role_cases, build_turn_struct(unescape(role), text))


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into the ``role`` and original ``text`` of each turn."""
    parts = F.split(window_text, _TURN_START_PATTERN)
    return F.transform(F.slice(parts, 2, F.size(parts)), _parse_turn)


def extract_loss_texts(window_text: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            window_text.substr(span.start + 1, span.end - span.start)
        ),
    )

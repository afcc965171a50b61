r"""Format conversations as training windows within a token budget, using only DataFrame functions.

A turn is serialized as ``<turn ROLE>``, a line feed, its text, ``</turn>`` and a line feed. The role is URL-encoded.
Within the text, ``<turn``, ``</turn`` and their already-escaped forms are escaped with a backslash after the ``<``.
This prevents turn marker injection and leaves all other text unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import zero_if_null
from tallyhouse.llm.texts import sanitize_text
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.sequences import has_large_group, with_running_totals

_OPEN = "<turn "
_OPENED = ">\n"
_CLOSE = "</turn>\n"
_MARKER_TOKENS = 4


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limit of ``tokens``, with ``history_tokens`` reserved for up to ``history_turns`` previous turns."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2


def estimate_token_count(text: Column) -> Column:
    """Estimate the subword token count: one per four letters or digits, plus one per other non-space character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_windows(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Split each conversation (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows at turn boundaries.

    Each window has a ``conv_id``, ``text`` and ``n_tokens``. Its first ``n_repeated`` turns are context from earlier
    windows: the initial system turn and as many recent turns as the budget allows. The remaining ``n_new`` turns start
    at the 1-based position ``first_turn``. ``loss_spans`` holds the ``start`` and ``end`` code point offsets of the new
    assistant texts, so each is a training target exactly once. A turn that doesn't fit alongside the system turn is
    never split: it gets its own window, flagged as ``over_budget``.

    ``tokens`` supplies exact per-turn token counts, if available. A null role or text is treated as empty. Turns are
    ordered by number (nulls last), then by role and text, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped, and empty input returns no windows. Texts are never truncated, and other columns are
    ignored.
    """
    token_count = (
        estimate_token_count(sanitize_text())
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        (token_count.cast("bigint") + _MARKER_TOKENS).alias("tokens"),
    )
    order_by = [F.col("turn").asc_nulls_last(), "role", "text"]
    is_skewed = has_large_group(turns, ["conv_id"])
    totals_df = with_running_totals(
        turns,
        order_by,
        {"place": F.lit(1), "through": F.col("tokens")},
        ["conv_id"],
        split=is_skewed,
    )
    totals_df = totals_df.select(
        "conv_id", F.struct("place", "through", "tokens", "role", "text").alias("turn")
    )
    system_turn = F.when(
        (F.col("turn.place") == 1) & (F.col("turn.role") == "system"), F.col("turn")
    )
    if not is_skewed:
        with_system_df = totals_df.withColumn(
            "system",
            F.first(system_turn).over(
                Window.partitionBy("conv_id").orderBy("turn.place")
            ),
        )
        return _render_windows(
            _group_turns_into_spans(with_system_df, ["conv_id"], budget), budget
        )

    # Partition oversized conversations at window boundaries, replicating the turns each partition may need as history.
    with_system_df = Lookup(
        totals_df.select("conv_id", system_turn.alias("system")).dropna(), "conv_id"
    ).join(totals_df)
    cells_per_part = max(
        settings.get_max_group_rows(conversations.sparkSession)
        * _MARKER_TOKENS
        // budget.tokens,
        1,
    )
    max_window_end = F.greatest(
        _cumulative_tokens(),
        _cumulative_tokens() - F.col("turn.tokens") + _available_tokens(budget),
    )
    part_ids = F.sequence(
        F.floor(_cell_index(_cumulative_tokens(), budget) / cells_per_part),
        F.floor(_cell_index(max_window_end, budget) / cells_per_part),
    )
    spans = _group_turns_into_spans(
        with_system_df.withColumn("part", F.explode(part_ids)),
        ["conv_id", "part"],
        budget,
    )
    return _render_windows(
        spans.filter(F.floor(F.col("span.cell") / cells_per_part) == F.col("part")),
        budget,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's ``text``, adding its new ``turns`` (``role``, ``text``) and loss ``targets`` as columns."""

    def parse_turn(raw_turn: Column) -> Column:
        header, body = (F.get(F.split(raw_turn, _OPENED, 2), i) for i in (0, 1))
        role = F.url_decode(F.substr(header, F.lit(len(_OPEN) + 1)))
        return F.struct(role.alias("role"), _unescape_turn_markers(body).alias("text"))

    def extract_target(span: Column) -> Column:
        return _unescape_turn_markers(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    raw_turns = F.filter(
        F.split("text", _CLOSE),
        lambda turn, pos: (turn != "") & (pos >= F.col("n_repeated")),
    )
    return windows.withColumns(
        {
            "turns": F.transform(raw_turns, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def _escape_turn_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+/?turn)", r"<\\")


def _unescape_turn_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+/?turn)", "<")


def _available_tokens(budget: TokenBudget) -> Column:
    return F.greatest(budget.tokens - zero_if_null("system.tokens"), F.lit(1))


def _window_stride(budget: TokenBudget) -> Column:
    return _available_tokens(budget) - F.least(
        F.lit(budget.history_tokens), F.floor(_available_tokens(budget) / 2)
    )


def _cumulative_tokens() -> Column:
    """Return the running token count up to and including this turn, excluding the system turn."""
    return F.col("turn.through") - zero_if_null("system.tokens")


def _cell_index(token_offset: Column, budget: TokenBudget) -> Column:
    """Return the index of the first cell (sliding token range) that covers ``token_offset``.

    Cell n starts at ``n * stride`` and spans the available token budget.
    """
    return F.greatest(
        F.ceil((token_offset - _available_tokens(budget)) / _window_stride(budget)),
        F.lit(0),
    )


def _group_turns_into_spans(
    turns: DataFrame, group_cols: list[str], budget: TokenBudget
) -> DataFrame:
    """Return one row per ``span`` with its ``new`` and ``repeated`` turns.

    Turns that end in the same cell form one span, except that a turn starting before the cell gets its own span.
    """
    cell = _cell_index(_cumulative_tokens(), budget)
    window_spec = Window.partitionBy(*group_cols).orderBy("turn.place")
    starts_in_cell = (cell == 0) | (
        _cumulative_tokens() - F.col("turn.tokens") >= cell * _window_stride(budget)
    )
    assigned_df = turns.withColumn(
        "span", F.struct(cell.alias("cell"), starts_in_cell.alias("inside"))
    )
    recent_turns = F.array(
        *[
            F.lag("turn", offset).over(window_spec)
            for offset in range(budget.history_turns, -1, -1)
        ]
    )
    is_span_start = ~F.col("span").eqNullSafe(F.lag("span").over(window_spec))
    assigned_df = assigned_df.withColumn(
        "lead_in",
        F.when(is_span_start, F.struct("system", recent_turns.alias("earlier"))),
    )
    spans = assigned_df.groupBy(*group_cols, "span").agg(
        F.sort_array(F.collect_list("turn")).alias("new"),
        F.any_value("lead_in", True).alias("lead_in"),
    )

    first_position = F.get("new", 0)["place"]
    end_offset = F.element_at("new", -1)["through"]
    system_turns = F.filter(
        F.array("system"), lambda turn: turn["place"] < first_position
    )
    history = F.filter(
        "earlier",
        lambda turn: turn["place"].between(
            zero_if_null("system.place") + 1, first_position - 1
        )
        & (end_offset - turn["through"] + turn["tokens"] <= _available_tokens(budget)),
    )
    return spans.select(*group_cols, "span", "new", "lead_in.*").withColumn(
        "repeated", F.concat(system_turns, history)
    )


def _render_windows(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    first_position = F.get("new", 0)["place"]

    def build_turn_parts(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(_OPEN), F.url_encode(turn["role"]), F.lit(_OPENED)).alias(
                "header"
            ),
            _escape_turn_markers(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & (turn["place"] >= first_position)).alias(
                "is_target"
            ),
            turn["tokens"].alias("tokens"),
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        loss_spans = F.when(turn["is_target"], with_span).otherwise(acc["spans"])
        return F.struct((end + len(_CLOSE)).alias("chars"), loss_spans.alias("spans"))

    initial_acc = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    rendered_turns = F.transform(
        "parts", lambda turn: F.concat(turn["header"], turn["body"], F.lit(_CLOSE))
    )
    n_tokens = F.aggregate(
        "parts.tokens", F.lit(0).cast("bigint"), lambda acc, tokens: acc + tokens
    )
    return spans.withColumn(
        "parts", F.transform(F.concat("repeated", "new"), build_turn_parts)
    ).select(
        "conv_id",
        first_position.alias("first_turn"),
        F.size("repeated").alias("n_repeated"),
        F.size("new").alias("n_new"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate("parts", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )

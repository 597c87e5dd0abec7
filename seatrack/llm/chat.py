"""Build training text from chat logs in pure Spark SQL: reconstruct messages from events, then render them."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from seatrack.functions.sql import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    exprs,
    literal,
    over,
)

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first character
    of every marker. Escaped values contain no markers, and removing those backslashes restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        for (i, marker), (j, other) in product(enumerate(self.markers), repeat=2):
            has_overlap = any(
                other.startswith(marker[start:]) for start in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or "\\" in marker
                or "\n" in marker
                or has_overlap
                or (i != j and marker in other)
            ):
                raise ValueError(
                    f"Markers {self.markers} need two characters and no backslash, line end or overlap"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escaped(self, text: str) -> str:
        marker_start_patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        ]
        return f"regexp_replace({text}, {literal('|'.join([r'\\', *marker_start_patterns]))}, {literal(r'$0\\')})"

    def unescaped(self, text: str) -> str:
        return f"regexp_replace({text}, {literal(r'(?s)\\(.)')}, {literal('$1')})"

    def turns(self, formatted: str) -> str:
        """Return a SQL expression that parses formatted text into an array of ``role`` and ``text`` structs."""
        turn_end_pattern = literal(re.escape(f"{self.closing}\n"))
        fields_expr = f"split(substring(turn, {len(self.opening) + 1}), {literal(re.escape(self.separator))}, 2)"
        turns_expr = f"transform(filter(split({formatted}, {turn_end_pattern}), turn -> turn != ''), turn -> {fields_expr})"
        role_expr = self.unescaped("half[0]")
        text_expr = self.unescaped("half[1]")
        return f"transform({turns_expr}, half -> struct({role_expr} AS role, {text_expr} AS text))"

    def loss_text(self, formatted: str, loss_spans: str) -> str:
        """Return a SQL expression that unescapes and concatenates the text covered by the loss mask."""
        span_expr = self.unescaped(
            f"substring({formatted}, int(span.start) + 1, int(span.length))"
        )
        return f"array_join(transform({loss_spans}, span -> {span_expr}), '')"


def reconstruct_messages(
    events: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log into one row per message: ``conv_id``, ``part``, ``turn``, ``first_seq``, ``role``, ``text``.

    Each event has a message key (``conv_id``, ``turn``, ``message_id``), a sequence number ``seq``, a ``kind``,
    a ``role`` and a ``text``. Events are applied in sequence order: ``message``, ``edit`` and ``regenerate``
    overwrite the text, ``delta`` appends to it, and ``delete`` removes the message until its text is
    overwritten again. Other kinds are ignored. The last non-null role is used.

    A null kind defaults to ``message``, null text and a missing role default to empty strings, and null keys
    are treated as ordinary values. A null ``seq`` sorts first. Ties on ``seq`` are ordered with deltas
    last, then by kind, text and role. Duplicate events are applied once.

    The log is partitioned by conversation and by ``part``, a range of ``part_turns`` turns, so that
    long conversations are distributed across tasks.
    """
    message_keys = ["conv_id", "part", "turn", "message_id"]
    sort_keys = ["seq", "kind = 'delta'", "kind", "text", "role"]
    valid_events = (
        events.selectExpr(
            "conv_id",
            f"turn DIV {part_turns} AS part",
            "turn",
            "message_id",
            "seq",
            "coalesce(kind, 'message') AS kind",
            "role",
            "coalesce(text, '') AS text",
        )
        .filter("kind IN ('message', 'edit', 'regenerate', 'delta', 'delete')")
        .repartition("conv_id", "part")
    )
    event_struct = "struct(seq, kind, text, role)"
    versioned = valid_events.selectExpr(
        *message_keys,
        "kind",
        "text",
        f"row_number() {over(message_keys, sort_keys)} AS step",
        f"{event_struct} <=> lag({event_struct}) {over(message_keys, sort_keys)} AS is_repeat",
        f"count_if(kind != 'delta') {over(message_keys, sort_keys, CUMULATIVE_FRAME)} AS version",
        f"count_if(kind != 'delta') {over(message_keys, sort_keys, UNBOUNDED_FRAME)} AS last_version",
        f"min(seq) {over(message_keys, sort_keys, UNBOUNDED_FRAME)} AS first_seq",
        f"coalesce(last(role, true) {over(message_keys, sort_keys, UNBOUNDED_FRAME)}, '') AS role",
    )
    text_agg = (
        "array_join(sort_array(collect_list(struct(step, text))).text, '') AS text"
    )
    return (
        versioned.filter("version = last_version AND NOT is_repeat")
        .groupBy(*message_keys, "first_seq", "role")
        .agg(*exprs(text_agg, "bool_or(kind = 'delete') AS deleted"))
        .filter("NOT deleted")
        .drop("message_id", "deleted")
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of ``reconstruct_messages`` as one row per ``conv_id`` and ``part``, using a single shuffle.

    Each row has ``n_turns``, the formatted ``text`` and ``loss_spans``: the zero-based ``start`` and ``length``,
    in code points, of each text from the trained role. Concatenating the parts in order, nulls last, gives the
    full conversation. Messages are ordered by turn, nulls last, then by first event, role and text.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    part_keys = ["conv_id", "part"]
    sort_keys = ["turn", "first_seq", "role", "text"]
    prefix_expr = f"concat({literal(template.opening)}, {template.escaped('role')}, {literal(template.separator)})"
    suffix = f"{template.closing}\n"
    turns = (
        reconstruct_messages(events, part_turns)
        .selectExpr("*", f"{template.escaped('text')} AS body")
        .selectExpr(
            "*",
            f"concat({prefix_expr}, body, {literal(suffix)}) AS rendered",
            "bigint(length(body)) AS length",
        )
        .selectExpr(
            *part_keys,
            f"sum(length(rendered)) {over(part_keys, sort_keys, CUMULATIVE_FRAME)} - length - {len(suffix)} AS start",
            "length",
            "rendered",
            f"role = {literal(template.trained_role)} AS trained",
        )
    )
    return turns.groupBy(*part_keys).agg(
        *exprs(
            "count(*) AS n_turns",
            "array_join(sort_array(collect_list(struct(start, rendered))).rendered, '') AS text",
            "sort_array(collect_list(IF(trained, struct(start, length), NULL))) AS loss_spans",
        )
    )


def find_single_part_chats(
    events: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` and ``part`` of conversations whose events all fall in one part, without reading ``text``."""
    part_expr = f"turn DIV {part_turns}"
    return (
        events.groupBy("conv_id")
        .agg(
            *exprs(
                f"min({part_expr}) AS part",
                f"max({part_expr}) AS last_part",
                "bool_and(turn IS NOT NULL) AS numbered",
            )
        )
        .filter("numbered AND part = last_part")
        .select("conv_id", "part")
    )


def compute_chat_digests(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    sole: DataFrame | None = None,
) -> DataFrame:
    """Parse formatted parts and compute per-conversation digests to verify that rendering was lossless.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the text in the loss mask. SHA-256 digests of parts cannot be combined, so unlike
    formatting, this collects a conversation's text into one row. If ``sole`` (from ``find_single_part_chats``)
    is given, those conversations are hashed map-side and only the text of longer ones is shuffled.
    """
    if sole is None:
        flagged = parts.withColumn("is_sole", lit(False))
    else:
        flagged = parts.join(
            sole.withColumn("is_sole", lit(True)).hint("merge"),
            ["conv_id", "part"],
            "left",
        )
    lines_expr = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    digests_expr = """struct(
        sha2(lines, 256) AS turns_sha256, bigint(length(loss)) AS loss_chars, sha2(loss, 256) AS loss_sha256)"""
    parsed_parts = (
        flagged.selectExpr("*", f"{template.turns('text')} AS turns")
        .selectExpr(
            "*",
            f"{lines_expr} AS lines",
            f"{template.loss_text('text', 'loss_spans')} AS loss",
        )
        .selectExpr(
            "conv_id",
            "size(turns) AS n_turns",
            "length(text) AS n_chars",
            f"IF(is_sole, {digests_expr}, NULL) AS digests",
            "IF(is_sole, NULL, struct(isnull(part), part, lines, loss)) AS piece",
        )
    )
    return (
        parsed_parts.groupBy("conv_id")
        .agg(
            *exprs(
                "sum(n_turns) AS n_turns",
                "sum(n_chars) AS formatted_chars",
                "first(digests) AS digests",
                "sort_array(collect_list(piece)) AS pieces",
            )
        )
        .selectExpr(
            "*",
            "array_join(pieces.lines, '') AS lines",
            "array_join(pieces.loss, '') AS loss",
        )
        .withColumn("digests", expr(f"coalesce(digests, {digests_expr})"))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars")
    )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log with one message per row."""
    return turns.selectExpr(
        "conv_id",
        "turn",
        "role",
        "text",
        "monotonically_increasing_id() AS message_id",
        "0 AS seq",
        "NULL AS kind",
    )

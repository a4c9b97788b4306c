"""Format conversations as training windows within a token budget, with a loss mask over assistant responses.

Each conversation is split into spans of whole turns using prefix sums of token counts. A window contains the system
turn, some history from the previous span, and its own span. The loss mask covers only the window's own span, so no
response is trained on twice.

A typical conversation is shuffled once. A very long one is sorted across multiple tasks and split into sections,
each of which receives the system turn and the history from the previous section.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    floor,
    greatest,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rooftree.llm.expressions import count_of, let, null_to_empty, prefix_scan, total
from rooftree.operators.ordering import with_global_row_index
from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize

_SECTION_KEY = ["conv_id", "section"]
_TURN_ORDER = ["unnumbered", "turn", "piece"]
_SORT_KEY_CHARS = 64
# One token each for the start marker, the end marker, the role and two newlines.
_TURN_OVERHEAD_TOKENS = 5


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, the role, a newline, the text, `turn_end` and a newline.

    Markers and `reserved` control strings in a role or text are escaped by replacing their first character with a
    numeric HTML entity: `</s>` becomes `&#60;/s>`. The entity prefix `&#` is also escaped, so escaping is reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;0-9\n][^&\n]*", control) for control in self._controls
        ):
            raise ValueError(
                "A control string must not be empty, span lines or look like part of an entity"
            )

    def escape(self, text: Column) -> Column:
        for first_char, suffixes in self._rests_by_first_character().items():
            pattern = f"{re.escape(first_char)}(?={'|'.join(map(re.escape, suffixes))})"
            text = regexp_replace(text, pattern, _to_html_entity(first_char))
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in ["\n", *reversed(self._rests_by_first_character())]:
            text = replace(text, lit(_to_html_entity(first_char)), lit(first_char))
        return text

    def header(self, role: Column) -> Column:
        escaped_role = replace(self.escape(role), lit("\n"), lit(_to_html_entity("\n")))
        return concat(lit(self.turn_start), escaped_role, lit("\n"))

    @property
    def footer(self) -> str:
        return f"{self.turn_end}\n"

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""
        pattern = f"(?s){re.escape(self.turn_start)}([^\\n]*)\\n(.*?){re.escape(self.turn_end)}\\n"
        roles, texts = (
            regexp_extract_all(formatted, lit(pattern), group) for group in (1, 2)
        )
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def _rests_by_first_character(self) -> dict[str, list[str]]:
        suffixes = {"&": ["#"]}
        for control in self._controls:
            suffixes.setdefault(control[0], []).append(control[1:])
        return suffixes


def _to_html_entity(char: str) -> str:
    return f"&#{ord(char)};"


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count, taking up to 4 letters, up to 3 digits or any other non-space character as a token."""
    return count_of(text, r"\p{L}{1,4}|\p{N}{1,3}|\S")


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    section_turns: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as windows of at most `budget` tokens.

    Each output row has `conv_id`, `first_turn` (position of the first non-repeated turn), the formatted `text`,
    `n_tokens`, `n_repeated` (number of leading turns repeated from an earlier window) and `loss_spans` (code point
    offsets, end exclusive). A leading system turn is repeated in every window, followed by up to `history` tokens of
    previous turns if the budget allows. Conversations with more than `section_turns` turns are flagged `sectioned`,
    and their spans never cross a `section` boundary.

    Turns are never truncated: one that doesn't fit with the system turn gets its own window, flagged `over_budget`.
    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as separate turns. Null
    roles and texts are treated as empty, rows with a null `conv_id` are dropped, and other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError(
            "The history must be shorter than the budget, and not negative"
        )
    turns_df = _to_turn_structs(turns, template, count_tokens)
    long_convs = materialize(
        turns_df.groupBy("conv_id").count().filter(col("count") > section_turns)
    )
    unsectioned_df = lookup_join(
        turns_df, long_convs, ["conv_id"], "left_anti"
    ).withColumns({"section": lit(0), "sectioned": lit(False)})
    sectioned_df = _assign_sections(
        lookup_join(turns_df, long_convs, ["conv_id"], "left_semi"), section_turns
    )

    # For long conversations, propagate the system turn and the previous span's tail across section boundaries.
    system_turns = sectioned_df.filter("position = 0").select(
        "conv_id", _system_turn_or_empty().alias("system")
    )
    system_df = (
        sectioned_df.filter("position = section")
        .select(*_SECTION_KEY)
        .join(system_turns, "conv_id")
    )
    tails = _group_turns_into_spans(sectioned_df, system_df, budget, history).select(
        "conv_id",
        (col("first_turn") + size("own")).alias("section"),
        col("tail").alias("handed_on"),
    )

    all_turns = unsectioned_df.unionByName(sectioned_df.drop("position"))
    spans = _group_turns_into_spans(all_turns, system_df, budget, history).join(
        tails.hint("merge"), _SECTION_KEY, "left"
    )
    prev_tail = coalesce(
        lag("tail").over(Window.partitionBy(*_SECTION_KEY).orderBy("first_turn")),
        "handed_on",
    )
    history_turns = F.filter(
        "earlier", lambda turn: turn.distance <= col("spare_tokens")
    )["piece"]
    repeated_turns = when(
        col("first_turn") > 0, concat("system", history_turns)
    ).otherwise(array())
    windows = spans.withColumn("earlier", prev_tail).withColumn(
        "repeated", repeated_turns
    )
    return _render_windows(windows, template).withColumn(
        "over_budget", col("n_tokens") > budget
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted windows, adding `turns` (non-repeated turns) and `loss_text` (text covered by the loss mask)."""
    text = col("text")
    new_turns = F.filter(template.parse(text), lambda _, i: i >= col("n_repeated"))
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescape(
            text.substr(span.start + 1, span.end - span.start)
        ),
    )
    return windows.withColumns(
        {"turns": new_turns, "loss_text": array_join(loss_texts, "")}
    )


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit formatted windows by computing per-conversation counts and SHA-256 digests of their parsed content.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes the text covered
    by the loss mask. An unsectioned conversation is hashed in the task that formatted it, avoiding a second shuffle of
    its text. Partial SHA-256 digests can't be merged, so unlike formatting, this collects all sections of a long
    conversation in one task.
    """
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    text_cols = {"transcript": array_join(lines, ""), "loss": col("loss_text")}
    count_cols = {
        "n_turns": size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("text"),
        "n_windows": lit(1),
    }

    def aggregate(df: DataFrame, keys: list[str], is_complete: Column) -> DataFrame:
        """Sum the counts and concatenate the texts per group, replacing texts with their digests if `is_complete`."""
        grouped_df = df.groupBy(*keys, "sectioned").agg(
            F.min("first_turn").alias("first_turn"),
            sort_array(collect_list(struct("first_turn", *text_cols))).alias("parts"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        concatenated = {name: array_join(col("parts")[name], "") for name in text_cols}
        return grouped_df.withColumns(
            {
                name: when(is_complete, sha2(text, 256)).otherwise(text)
                for name, text in concatenated.items()
            }
        )

    sections = aggregate(
        parse_windows(windows, template).withColumns(text_cols | count_cols),
        _SECTION_KEY,
        ~col("sectioned"),
    )
    return aggregate(sections, ["conv_id"], col("sectioned")).select(
        "conv_id",
        "n_turns",
        col("transcript").alias("turns_sha256"),
        "loss_chars",
        col("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _to_turn_structs(
    turns: DataFrame, template: ChatTemplate, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Convert each turn to a `piece` struct with its role, text and token count after rendering."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    turn_number = col("turn").cast("long")
    turn_struct = struct(
        role.alias("role"),
        text.alias("text"),
        (count_tokens(template.escape(text)) + _TURN_OVERHEAD_TOKENS).alias("tokens"),
    )
    return turns.dropna(subset="conv_id").select(
        "conv_id",
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        turn_struct.alias("piece"),
    )


def _assign_sections(turns_df: DataFrame, section_turns: int) -> DataFrame:
    """Add each turn's `position` and `section` (its section's first position), allowing ties and gaps in turn numbers.

    Spark collects a sample of the sort keys on the driver, so the key uses a prefix and hash instead of the full text.
    """
    text = col("piece.text")
    sort_key = struct(
        "unnumbered",
        "turn",
        "piece.role",
        text.substr(1, _SORT_KEY_CHARS),
        xxhash64(text),
    )
    indexed_df = with_global_row_index(
        turns_df.withColumn("key", sort_key), ["conv_id", "key"], "place"
    )
    offsets_df = indexed_df.groupBy("conv_id").agg(F.min("place").alias("first_place"))
    position = col("place") - col("first_place")
    return lookup_join(indexed_df, offsets_df, ["conv_id"]).select(
        *turns_df.columns,
        position.alias("position"),
        (position - position % section_turns).alias("section"),
        lit(True).alias("sectioned"),
    )


def _group_turns_into_spans(
    turns_df: DataFrame, system_df: DataFrame, budget: int, history: int
) -> DataFrame:
    """Group turns that start in the same token stride into a span, with all turns in `own` and the last in `tail`.

    A span's last turn may extend into the tokens reserved for history. If it still doesn't fit, it gets its own span.
    The first span of a conversation needs no history, so its stride includes those reserved tokens.
    """
    running_window = (
        Window.partitionBy(*_SECTION_KEY)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens = col("piece.tokens")
    system_tokens = total(col("system.tokens"))
    positioned_df = turns_df.join(
        system_df.hint("merge"), _SECTION_KEY, "left"
    ).withColumns(
        {
            "position": col("section") + count("*").over(running_window) - 1,
            "start": F.sum(tokens).over(running_window) - tokens,
            "system": coalesce(
                "system", first(_system_turn_or_empty()).over(running_window)
            ),
        }
    )
    capacity = budget - system_tokens
    stride = greatest(capacity - history, lit(1))
    offset = when(col("section") == 0, budget - stride).otherwise(0)
    bucket = greatest(floor((col("start") - offset) / stride), lit(0))
    limit = when((col("section") == 0) & (bucket == 0), budget).otherwise(
        offset + bucket * stride + capacity
    )
    overflows = col("start") + tokens > limit
    spans = positioned_df.groupBy(
        *_SECTION_KEY, "sectioned", bucket.alias("cell"), overflows.alias("overflows")
    ).agg(
        F.min("position").alias("first_turn"),
        F.max(col("start") + tokens).alias("end"),
        (first(capacity) - F.sum(tokens)).alias("spare_tokens"),
        first("system").alias("system"),
        sort_array(collect_list(struct("position", "start", "piece"))).alias("own"),
    )
    turns_with_distance = transform(
        "own", lambda turn: turn.withField("distance", col("end") - turn.start)
    )
    tail = F.filter(
        turns_with_distance,
        lambda turn: (turn.distance <= history) & (turn.position >= size("system")),
    )
    return spans.withColumn("tail", tail)


def _system_turn_or_empty() -> Column:
    """Return an array containing the row's `piece` if it is a system turn, or an empty array otherwise."""
    return array_compact(array(when(col("piece.role") == "system", col("piece"))))


def _render_windows(windows: DataFrame, template: ChatTemplate) -> DataFrame:
    def add_header_and_body(turn: Column) -> Column:
        return turn.withField("header", template.header(turn.role)).withField(
            "body", template.escape(turn.text)
        )

    windows = windows.withColumn(
        "pieces", transform(concat("repeated", "own.piece"), add_header_and_body)
    )
    turns = col("pieces")
    rendered_turns = transform(
        turns, lambda turn: concat(turn.header, turn.body, lit(template.footer))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        array_join(rendered_turns, "").alias("text"),
        total(turns["tokens"]).alias("n_tokens"),
        size("repeated").alias("n_repeated"),
        _loss_spans(turns, size("repeated"), len(template.footer)).alias("loss_spans"),
        "section",
        "sectioned",
    )


def _loss_spans(turns: Column, n_repeated: Column, footer_chars: int) -> Column:
    def build_span(offsets: Column, turn: Column, index: Column) -> Column:
        start = offsets[index] + length(turn.header)
        end = offsets[index + 1] - footer_chars
        return when(
            (turn.role == "assistant") & (index >= n_repeated),
            struct(start.alias("start"), end.alias("end")),
        )

    lengths = transform(
        turns, lambda turn: length(turn.header) + length(turn.body) + footer_chars
    )
    return let(
        prefix_scan(lengths),
        lambda offsets: array_compact(
            transform(turns, lambda turn, i: build_span(offsets, turn, i))
        ),
    )

"""Format conversations as training examples with loss masks and parse them back, using only Spark expressions."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from lendlake.llm.tables import with_row_number, text_or_empty
from lendlake.operators.joins import skew_safe_join
from lendlake.sources.scratch import stage

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: ``begin``, then for each turn ``turn`` role ``text`` text ``end_turn``, then ``end``.

    Messages that are merged into one turn have ``more`` between them. The ``reserved`` strings mean something to
    other templates and tokenizers, and are escaped as well. Where a text holds a control string, its bracket is
    written as a character reference such as ``&#60;``, and so is an ampersand that would be taken for one.
    """

    begin: str = "<s>"
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    end_turn: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        # Bracketed tokens cannot overlap, so concatenating content with the template cannot create a spurious token.
        is_bracketed = all(
            re.fullmatch(r"[<\[][^<>\[\]&]+[>\]]", token) for token in self.controls
        )
        if not is_bracketed or len(set(self.controls)) < len(self.controls):
            raise ValueError(
                "control strings must differ, and each be a name in angle or square brackets"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens, including reserved ones. None of them can appear in escaped text."""
        return (
            self.begin,
            self.turn,
            self.text,
            self.more,
            self.end_turn,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in ``text``."""
        for token in ("&#", *self.controls):
            text = replace(text, lit(token), lit(f"&#{ord(token[0])};{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text."""
        for character in "<[&":
            text = replace(text, lit(f"&#{ord(character)};"), lit(character))
        return text


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with the ``formatted`` text and its ``loss_mask``.

    ``messages`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Consecutive
    messages with the same role are merged into one turn. The mask lists the ``start`` and ``length``, in code points,
    of each message whose role is in ``trained_roles``.

    A conversation with at most ``turns_per_part`` messages goes entirely into part 0, regardless of its turn numbers.
    Longer ones are split into parts of that size and formatted in parallel. The parts belong to a single example:
    concatenating them gives the full conversation. Mask offsets are relative to each part, and a part that starts
    mid-turn records that turn's role in ``continued_role``.

    Null text and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation, and empty input produces no
    examples.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    messages = messages.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    prev_role = col("role_before")
    next_role = col("role_after")
    suffix = when(next_role.isNull(), template.end_turn + template.end)
    suffix = suffix.when(next_role == element_at("messages", -1).role, "").otherwise(
        template.end_turn
    )
    merged = _split_conversations(
        messages.select("conv_id", _build_message_struct().alias("message")),
        turns_per_part,
    ).select(
        "conv_id",
        "part",
        when(prev_role.isNull(), template.begin).otherwise("").alias("opening"),
        when(prev_role == element_at("messages", 1).role, prev_role).alias(
            "continued_role"
        ),
        _merge_consecutive_turns(template, trained_roles).alias("turns"),
        suffix.alias("closing"),
    )

    def with_header(turn: Column, index: Column) -> Column:
        header = concat(lit(template.turn), turn.role, lit(template.text))
        is_continued = (index == 0) & isnotnull("continued_role")
        return turn.withField(
            "head", when(is_continued, template.more).otherwise(header)
        )

    def render_turn(turn: Column) -> Column:
        return concat(turn.head, array_join(turn.texts, template.more))

    formatted = concat(
        "opening",
        array_join(transform("turns", render_turn), template.end_turn),
        "closing",
    )
    return merged.withColumn("turns", transform("turns", with_header)).select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        _build_loss_mask(template).alias("loss_mask"),
        "continued_role",
    )


def parse_messages(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse the ``formatted`` and ``continued_role`` columns into each message's ``role`` and original ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = template.unescape(substring_index(turn, template.text, 1)).alias("role")
        body = substring_index(
            substring_index(turn, template.end_turn, 1), template.text, -1
        )
        texts = split(body, re.escape(template.more))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    header = concat(
        lit(template.turn), template.escape(col("continued_role")), lit(template.text)
    )
    text_with_header = coalesce(
        concat(header, substr("formatted", lit(len(template.more) + 1))), "formatted"
    )
    turns = F.filter(
        split(text_with_header, re.escape(template.turn)), lambda _, index: index > 0
    )
    return flatten(transform(turns, parse_turn))


def extract_trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract, unescape and concatenate the spans of ``formatted`` listed in ``loss_mask``."""

    def extract_span(span: Column) -> Column:
        return template.unescape(substring("formatted", span.start + 1, span.length))

    return array_join(transform("loss_mask", extract_span), "")


def digest_conversations(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted ``examples`` and compute counts and SHA-256 digests per conversation.

    Comparing these with the source verifies that formatting is lossless and that the mask covers the right text. A
    digest needs the full conversation, so multi-part conversations are reassembled; the rest skip that aggregation.
    """
    parts = examples.select(
        "conv_id",
        "part",
        parse_messages(template).alias("messages"),
        extract_trained_text(template).alias("trained"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    multipart_ids = stage(
        examples.filter(col("part") != 0)
        .select(col("conv_id").alias("divided_id"))
        .distinct()
    )
    join_condition = col("conv_id").eqNullSafe(col("divided_id"))
    sorted_parts = sort_array(collect_list(struct("part", "messages", "trained")))
    reassembled = (
        parts.join(multipart_ids, join_condition, "left_semi")
        .groupBy("conv_id")
        .agg(
            flatten(sorted_parts.messages),
            array_join(sorted_parts.trained, ""),
            F.sum("formatted_chars"),
        )
    )
    lines = transform(
        "messages",
        lambda message: concat(message.role, lit("\n"), message.text, lit("\n")),
    )
    return (
        parts.join(multipart_ids, join_condition, "left_anti")
        .drop("part")
        .union(reassembled)
        .select(
            "conv_id",
            size("messages").cast("bigint").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("trained").cast("bigint").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _build_message_struct() -> Column:
    """Build a message struct that sorts by turn number (nulls last), then role, then text."""
    return struct(isnull("turn").alias("is_unnumbered"), "turn", "role", "text")


def _split_conversations(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts of sorted ``messages``.

    ``role_before`` and ``role_after`` are the roles of the adjacent messages, or null at a conversation boundary.
    """

    def collect_single_part(df: DataFrame) -> DataFrame:
        null_role = lit(None).cast("string")
        part_columns = {
            "part": lit(0).cast("bigint"),
            "role_before": null_role,
            "role_after": null_role,
        }
        return (
            df.groupBy("conv_id")
            .agg(sort_array(collect_list("message")).alias("messages"))
            .withColumns(part_columns)
        )

    # Wrap the id in a struct to make the join key null-safe.
    keyed = messages.withColumn("conversation", struct("conv_id"))
    oversized = stage(
        keyed.groupBy("conversation").count().filter(col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return collect_single_part(messages)
    numbered = with_row_number(
        skew_safe_join(keyed, oversized, "conversation"),
        "conversation",
        ["message"],
        "place",
    )

    # Replicate boundary messages to the adjacent parts, which need their role for role_before and role_after.
    row_number = col("place")
    part = col("part")
    own_part = col("own")
    neighbours = array(
        greatest(row_number - 1, lit(1)), row_number, least(row_number + 1, "count")
    )
    neighbour_parts = transform(
        neighbours, lambda neighbour: floor((neighbour - 1) / turns_per_part)
    )
    exploded = numbered.select(
        "conv_id",
        "message",
        neighbour_parts[1].alias("own"),
        explode(array_distinct(neighbour_parts)).alias("part"),
    )
    multipart = exploded.groupBy("conv_id", "part").agg(
        sort_array(collect_list(when(own_part == part, col("message")))).alias(
            "messages"
        ),
        F.max(when(own_part < part, col("message.role"))).alias("role_before"),
        F.max(when(own_part > part, col("message.role"))).alias("role_after"),
    )
    return collect_single_part(
        skew_safe_join(keyed, oversized, "conversation", how="left_anti")
    ).unionByName(multipart)


def _merge_consecutive_turns(
    template: ChatTemplate, trained_roles: Collection[str]
) -> Column:
    """Aggregate the sorted ``messages`` into turns, merging consecutive messages with the same role."""

    def to_turn(message: Column) -> Column:
        return struct(
            template.escape(message.role).alias("role"),
            message.role.isin(*trained_roles).alias("is_trained"),
            array(template.escape(message.text)).alias("texts"),
        )

    def merge_or_append(turns: Column, turn: Column) -> Column:
        last_turn = try_element_at(turns, lit(-1))
        merged_turn = turn.withField("texts", concat(last_turn.texts, turn.texts))
        updated_turns = array_append(F.slice(turns, 1, size(turns) - 1), merged_turn)
        return when(last_turn.role == turn.role, updated_turns).otherwise(
            array_append(turns, turn)
        )

    empty_turns = array().cast(
        "array<struct<role: string, is_trained: boolean, texts: array<string>>>"
    )
    return aggregate(transform("messages", to_turn), empty_turns, merge_or_append)


def _build_loss_mask(template: ChatTemplate) -> Column:
    """Compute the offset and length of each trained message in the rendered ``turns``."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_turn(state: Column, turn: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            span = struct(acc.offset.alias("start"), length(text).alias("length"))
            spans = when(turn.is_trained, array_append(acc.spans, span)).otherwise(
                acc.spans
            )
            return make_state(acc.offset + length(text) + len(template.more), spans)

        state_after_header = make_state(state.offset + length(turn.head), state.spans)
        end_adjustment = len(template.end_turn) - len(template.more)
        return aggregate(
            turn.texts,
            state_after_header,
            accumulate_text,
            lambda acc: make_state(acc.offset + end_adjustment, acc.spans),
        )

    initial_state = make_state(
        length("opening"), array().cast("array<struct<start: int, length: int>>")
    )
    return aggregate("turns", initial_state, accumulate_turn, lambda acc: acc.spans)

"""Format conversations as training text with a loss mask, using only Spark SQL.

With the default template, a conversation with two consecutive assistant turns becomes

    <s><|role|>user<|text|>Hi<|end|><|role|>assistant<|text|>Hello<|text|>Ask away<|end|></s>

Adjacent turns with the same role are merged into one message. Each keeps its own text marker, so
the original turns can be recovered.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.texts import text_or_empty
from cartcast.operators.ranking import number_rows
from cartcast.workspace import materialize

MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that define a chat format.

    A marker or `reserved` string inside a text or role is escaped by inserting a backslash after
    its first character. Occurrences that already have backslashes there get one more, which makes
    escaping reversible. All other text is unchanged.
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    end_message: str = "<|end|>"
    end: str = "</s>"
    # Strings that widely used tokenizers and chat models treat as control tokens.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} can't be escaped: it needs two characters or more, no backslash,"
                    " and no character after its first that opens a control string"
                )
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role,
            self.text,
            self.end_message,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in a text."""
        patterns = (f"{first}{rest}" for first, rest in self._control_patterns())
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        patterns = (
            rf"(?<={first}\\){rest}" for first, rest in self._control_patterns()
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def _control_patterns(self) -> list[tuple[str, str]]:
        return [
            (re.escape(c[0]), rf"(?=\\*+{re.escape(c[1:])})") for c in self.controls
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training examples.

    Each conversation becomes one example, and its texts are shuffled once. A conversation with more
    than `turns_per_part` rows uses a distributed sort and is split into parts of up to that many
    turns. Concatenating the parts in order reproduces the full example exactly.

    The output columns are `conv_id`, `part` (zero-based), `is_whole`, `formatted`, `loss_spans`
    (offsets of the trained roles' texts in the row's `formatted`) and `open_role` (the role of the
    message continued from the previous part, or null if there is none). Other input columns are
    ignored.

    A null text or role is treated as empty. Rows with a null `conv_id` form one conversation, and
    null turn numbers sort last. Ties are broken by role and text, and duplicate rows are kept as
    repeated turns. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    prev_role = F.col("role_before")
    next_role = F.col("role_after")
    return (
        _group_turns_into_parts(
            turns.select("conv_id", turn.alias("turn")), turns_per_part
        )
        .withColumn("pieces", _pieces(F.col("turns"), prev_role, next_role, template))
        .withColumn("formatted", F.array_join(F.col("pieces")["text"], ""))
        .withColumn("loss_spans", _compute_loss_spans(F.col("pieces")))
        .withColumn(
            "open_role", F.when(F.get("turns", 0)["role"] == prev_role, prev_role)
        )
        .drop("turns", "pieces", "role_before", "role_after")
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse a formatted example into an array of its original turns' `role` and `text`.

    Turns that precede a part's first role marker are assigned `open_role`.
    """

    def split_after_marker(marker: str, text: Column) -> Column:
        return F.filter(
            F.split(text, re.escape(marker)), lambda _, position: position > 0
        )

    def parse_message(message: Column, position: Column) -> Column:
        parsed_role = template.unescape(F.substring_index(message, template.text, 1))
        role = F.when(position > 0, parsed_role).otherwise(open_role)
        texts = split_after_marker(
            template.text, F.substring_index(message, template.end_message, 1)
        )
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    return F.flatten(
        F.transform(F.split(formatted, re.escape(template.role)), parse_message)
    )


def extract_masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return an array of the unescaped texts covered by an example's loss spans."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return template.unescape(F.substring(formatted, start + 1, end - start))

    return F.transform(loss_spans, extract_span)


def _group_turns_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per `part`, with at most `max_turns` sorted `turns` and an `is_whole` flag.

    `role_before` and `role_after` are the roles of the turns adjacent to the part. They are null at
    the start and end of the conversation, respectively.
    """
    conv_key = F.col("conv_id").alias("long_id")
    turn_counts = turns.groupBy(conv_key).count()
    long_convs = materialize(
        turn_counts.filter(F.col("count") > max_turns), "long-conversations"
    )
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    null_role = F.lit(None).cast("string")
    single_part_columns = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    single_part_columns |= {"role_before": null_role, "role_after": null_role}
    if long_convs.isEmpty():
        return (
            turns.groupBy("conv_id").agg(sorted_turns).withColumns(single_part_columns)
        )
    same_conv = F.col("conv_id").eqNullSafe(F.col("long_id"))
    numbered = number_rows(
        turns.join(long_convs, same_conv, "left_semi"), ["conv_id", "turn"]
    )
    first_positions = numbered.groupBy(conv_key).agg(F.min("position").alias("first"))
    offset = F.col("position") - F.col("first")
    chunked = numbered.join(
        materialize(first_positions, "first-turns"), same_conv
    ).withColumns(
        {
            "part": F.call_function("div", offset, F.lit(max_turns)),
            "place": offset % max_turns,
        }
    )
    parts = (
        chunked.groupBy("conv_id", "part")
        .agg(sorted_turns)
        .withColumn("is_whole", F.lit(False))
    )
    for name, turn_index, part_offset in (
        ("role_before", max_turns - 1, 1),
        ("role_after", 0, -1),
    ):
        boundary_turns = chunked.filter(F.col("place") == turn_index)
        roles = boundary_turns.select(
            "conv_id", F.col("part") + part_offset, "turn.role"
        )
        is_adjacent = same_conv & (F.col("part") == F.col("neighbor"))
        parts = parts.join(roles.toDF("long_id", "neighbor", name), is_adjacent, "left")
        parts = parts.drop("long_id", "neighbor")
    short_convs = (
        turns.join(long_convs, same_conv, "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    return short_convs.withColumns(single_part_columns).unionByName(parts)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into messages of `role` and `texts`."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        same_role = last["role"] == turn["role"]
        texts = F.when(same_role, F.array_append(last["texts"], turn["text"]))
        message = F.struct(
            turn["role"].alias("role"),
            texts.otherwise(F.array(turn["text"])).alias("texts"),
        )
        previous = F.when(
            same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        return F.array_append(previous, message)

    return F.aggregate(turns, F.array().cast(MESSAGES_TYPE), add_turn)


def _pieces(
    turns: Column, prev_role: Column, next_role: Column, template: ChatTemplate
) -> Column:
    """Return a part's markers and escaped texts in order, each with a `trained` flag.

    `prev_role` and `next_role` are the roles of the turns adjacent to the part. A message that
    spans multiple parts is opened only in its first part and closed only in its last.
    """

    def make_piece(text: Column | str, is_trained: Column | bool = False) -> Column:
        return F.array(
            F.struct(F.lit(text).alias("text"), F.lit(is_trained).alias("trained"))
        )

    def make_marker(text: Column | str, condition: Column) -> Column:
        return make_piece(F.when(condition, text).otherwise(""))

    def render_message(message: Column, position: Column) -> Column:
        is_trained = message["role"].isin(*template.trained_roles)
        texts = F.transform(
            message["texts"],
            lambda text: F.concat(
                make_piece(template.text), make_piece(template.escape(text), is_trained)
            ),
        )
        header = F.concat(F.lit(template.role), template.escape(message["role"]))
        needs_header = (position > 0) | ~message["role"].eqNullSafe(prev_role)
        prev_end_marker = make_marker(template.end_message, position > 0)
        return F.concat(
            prev_end_marker, make_marker(header, needs_header), F.flatten(texts)
        )

    return F.concat(
        make_marker(template.begin, prev_role.isNull()),
        F.flatten(F.transform(_merge_adjacent_turns(turns), render_message)),
        make_marker(
            template.end_message, ~F.element_at(turns, -1)["role"].eqNullSafe(next_role)
        ),
        make_marker(template.end, next_role.isNull()),
    )


def _compute_loss_spans(pieces: Column) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        end = acc["end"] + F.length(piece["text"])
        span = F.struct(acc["end"].alias("start"), end.alias("end"))
        spans = F.when(piece["trained"], F.array_append(acc["spans"], span))
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial = F.struct(
        F.lit(0).cast("long").alias("end"), F.array().cast(SPANS_TYPE).alias("spans")
    )
    return F.aggregate(pieces, initial, add_piece, lambda acc: acc["spans"])

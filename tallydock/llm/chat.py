"""Format prompt, instruction and message records of varying layouts as chat transcripts, using only the DataFrame API.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. It selects one of the
declared layouts, which maps fields to roles and texts. The normalized turns are rendered as::

    <|im_start|>role
    text<|im_end|>

Text is escaped by inserting a backslash after every ``<`` that is followed by zero or more backslashes and a ``|``.
This prevents marker injection, and removing that backslash restores the original text. Roles are percent-encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from tallydock.llm.execution import broadcast_if_small, save
from tallydock.operators.joins import lookup_join
from tallydock.operators.ordering import with_row_number

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"

_TURNS_TYPE = "array<struct<role: string, text: string>>"
_PROFILE_MAX_DEPTH = 8


def _subsets(paths: Sequence[str], min_size: int = 0) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(min_size, len(paths) + 1)
        for subset in combinations(paths, size)
    ]


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items()))).cast(
        "map<string, string>"
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at a field path, concatenating across array elements."""
    array_path, array_marker, element_path = path.partition("[].")
    if not array_marker:
        return F.try_variant_get(value, f"$.{path}", "string")
    elements = F.try_variant_get(value, f"$.{array_path}", "array<variant>")
    return F.array_join(
        F.transform(elements, lambda element: _extract_text(element, element_path)), ""
    )


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed role, built from the texts at ``path`` and any ``extras``, joined by blank lines.

    An ``optional`` turn is omitted when its text is missing or empty.
    """

    role: str
    path: str
    extras: tuple[str, ...] = ()
    optional: bool = False

    def shapes(self) -> list[tuple[str, ...]]:
        """Return the combinations of field paths that this source accepts."""
        return [(self.path, *extras) for extras in _subsets(self.extras)] + [
            ()
        ] * self.optional

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_extract_text(record, path), F.lit(""))
                for path in (self.path, *self.extras)
            ),
        )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns with roles read from the data: one per element of the ``within`` array, or one per record if it is unset.

    The text comes from the first non-null path in ``texts``. ``aliases`` maps roles to their canonical names.
    """

    role: str
    texts: tuple[str, ...]
    within: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[tuple[str, ...]]:
        """Return the combinations of field paths that this source accepts."""
        prefix = f"{self.within}[]." if self.within else ""
        return [
            tuple(prefix + path for path in (self.role, *text_paths))
            for text_paths in _subsets(self.texts, 1)
        ]

    def turns(self, record: Column) -> Column:
        def extract_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            text = F.coalesce(*(_extract_text(message, path) for path in self.texts))
            return _make_turn(
                F.coalesce(F.try_element_at(_literal_map(self.aliases), role), role),
                text,
            )

        if self.within is None:
            return F.array(extract_turn(record))
        return F.transform(
            F.try_variant_get(record, f"$.{self.within}", "array<variant>"),
            extract_turn,
        )


@dataclass(frozen=True)
class ChatLayout:
    """A mapping from one record format to turns. ``ignored`` lists paths from other layouts that may also appear."""

    name: str
    sources: tuple[FixedRoleTurn | MessageTurns, ...]
    ignored: tuple[str, ...] = ()

    def shapes(self) -> set[frozenset[str]]:
        """Return every set of declared field paths that matches this layout."""
        choices = product(
            *(source.shapes() for source in self.sources), _subsets(self.ignored)
        )
        return {frozenset(chain.from_iterable(choice)) for choice in choices}


_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    ChatLayout("turn", (MessageTurns("role", ("text", "content")),)),
    ChatLayout("speaker", (MessageTurns("from", ("value",), aliases=_ROLE_ALIASES),)),
    ChatLayout(
        "authored_message",
        (MessageTurns("message.author.role", ("message.content.text",)),),
    ),
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, MessageTurns("role", ("content[].text", "content"), "messages")),
        ("prompt", "text"),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageTurns("from", ("value",), "conversations", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", "instruction", ("input",)),
            FixedRoleTurn("assistant", "output"),
        ),
        ("text",),
    ),
    ChatLayout(
        "instruction_response",
        (
            FixedRoleTurn("user", "instruction", ("context",)),
            FixedRoleTurn("assistant", "response"),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", "prompt"),
            FixedRoleTurn("assistant", "completion"),
        ),
    ),
    ChatLayout(
        "question_answer",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", "question"),
            FixedRoleTurn("assistant", "answer"),
        ),
    ),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``layout`` and ``turns`` (role, text) for each JSON, variant or struct ``record``.

    Paths that no layout declares, such as metadata, are excluded from the fingerprint. Null roles and texts become
    empty strings. A record that is null, is invalid JSON or has an unknown fingerprint gets a null layout and no turns.
    """
    turns = F.lit(None)
    for layout in layouts:
        layout_turns = F.concat(
            *(source.turns(F.col("record")) for source in layout.sources)
        )
        turns = F.when(F.col("layout") == layout.name, layout_turns).otherwise(turns)
    with_layout_df = records_df.select(
        "conv_id", "turn", _as_variant(records_df)
    ).withColumn("layout", _detect_layout(layouts))
    return with_layout_df.select(
        "conv_id",
        "turn",
        "layout",
        F.coalesce(turns, F.array()).cast(_TURNS_TYPE).alias("turns"),
    )


def profile_layouts(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` per set of field ``paths``. A null ``layout`` means no declared layout matches yet."""
    shapes_df = records_df.select(_as_variant(records_df))
    shapes_df = shapes_df.select(
        _extract_field_paths(F.col("record"), _PROFILE_MAX_DEPTH).alias("paths"),
        _detect_layout(layouts),
    )
    return shapes_df.groupBy("paths", "layout").agg(F.count("*").alias("records"))


def format_conversations(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    records_per_part: int = 256,
) -> DataFrame:
    """Build transcripts from records (``conv_id``, ``turn``, ``record``), each containing one or more turns.

    Each output row has ``conv_id``, ``part``, ``n_parts``, the transcript ``text``, its ``loss_spans`` and the count
    of ``unmapped`` records. A span gives the zero-based ``start`` and ``length`` of one assistant text in code points.
    Conversations with more than ``records_per_part`` records are split into consecutive parts, so that no task has
    to collect one in full.

    Records are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows produce duplicate turns, and
    empty and long texts are preserved. Rows with a null ``conv_id`` are dropped. Empty input produces no rows, and
    extra columns are ignored. See ``normalize_turns`` for other null handling.
    """
    records_df = records_df.select("conv_id", "turn", "record").filter(
        F.isnotnull("conv_id")
    )
    counts_df = records_df.groupBy("conv_id").count()
    long_ids_df = broadcast_if_small(
        save(
            counts_df.filter(F.col("count") > records_per_part).select("conv_id"),
            "long-chats",
        )
    )

    short_df = normalize_turns(
        records_df.join(long_ids_df, "conv_id", "left_anti"), layouts
    )
    transcripts_df = _render_transcripts(
        short_df.withColumns(
            {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
        )
    )
    if long_ids_df.isEmpty():
        return transcripts_df
    long_df = normalize_turns(
        records_df.join(long_ids_df, "conv_id", "left_semi"), layouts
    )
    numbered_df = with_row_number(
        long_df.select("conv_id", "turn", "turns", "layout"), "number"
    )
    conv_stats_df = numbered_df.groupBy("conv_id").agg(
        F.min("number").alias("first"),
        F.ceil(F.count("*") / records_per_part).alias("n_parts"),
    )
    part = F.expr(f"(number - first) div {records_per_part}")
    return transcripts_df.unionByName(
        _render_transcripts(
            lookup_join(numbered_df, conv_stats_df, ["conv_id"], "inner").withColumn(
                "part", part
            )
        )
    )


def parse_transcript(text: Column) -> Column:
    """Parse a transcript back into its turns (role, text)."""

    def parse_turn(rendered_turn: Column) -> Column:
        header = F.substring_index(rendered_turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return _make_turn(
            role, _unescape(F.substr(rendered_turn, F.length(header) + 2))
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a transcript, in order."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def compute_transcript_digests(transcripts_df: DataFrame) -> DataFrame:
    """Parse transcripts and compute counts and SHA-256 digests of each conversation's turns and loss text.

    A digest needs its entire input, so this audit does reassemble the parts of long conversations.
    """
    parsed_df = transcripts_df.withColumn("turns", parse_transcript(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "part",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("chars"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "learned"
        ),
    )
    single_part_df = parsed_df.filter("n_parts = 1").select(
        "conv_id", F.array(part).alias("parts")
    )
    multi_part_df = (
        parsed_df.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
    )

    def sum_array(col_name: str) -> Column:
        return F.aggregate(col_name, F.lit(0).cast("long"), lambda acc, x: acc + x)

    loss_text = F.array_join("parts.learned", "")
    return single_part_df.unionByName(multi_part_df).select(
        "conv_id",
        sum_array("parts.n_turns").alias("n_turns"),
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        sum_array("parts.chars").alias("formatted_chars"),
    )


def _as_variant(records_df: DataFrame) -> Column:
    data_type = records_df.schema["record"].dataType
    if isinstance(data_type, VariantType):
        return F.col("record")
    return (
        F.try_parse_json if isinstance(data_type, StringType) else F.to_variant_object
    )("record").alias("record")


def _extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted, distinct field paths, traversing up to ``max_depth`` levels of objects and arrays."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(
            F.try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent["value"], "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(
                    F.concat_ws(".", parent["path"], entry["key"]), entry["value"]
                ),
            ),
            F.transform(
                elements,
                lambda element: make_node(
                    F.concat_ws("", parent["path"], F.lit("[]")), element
                ),
            ),
            F.array(parent),
        )

    nodes = F.array(make_node(F.lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = F.flatten(F.transform(nodes, expand_node))
    return F.sort_array(F.array_distinct(F.array_compact(nodes["path"])))


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _detect_layout(layouts: Sequence[ChatLayout]) -> Column:
    """Return the name of the layout matching the ``record`` column's fingerprint, or null if none matches."""
    registry: dict[str, str] = {}
    for layout in layouts:
        for shape in layout.shapes():
            if registry.setdefault(_fingerprint(shape), layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} and another layout both claim the paths {sorted(shape)}"
                )
    declared_paths = sorted(
        {path for layout in layouts for shape in layout.shapes() for path in shape}
    )
    max_depth = max(1 + path.count(".") + path.count("[]") for path in declared_paths)
    paths = F.filter(
        _extract_field_paths(F.col("record"), max_depth),
        lambda path: path.isin(declared_paths),
    )
    return F.try_element_at(
        _literal_map(registry), F.sha2(F.array_join(paths, "\n"), 256)
    ).alias("layout")


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _render_transcripts(normalized_df: DataFrame) -> DataFrame:
    """Render one transcript per conversation part from records with normalized turns."""
    sorted_records = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "turns"))
    )

    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n")).alias(
                "header"
            ),
            _escape(turn["text"]).alias("body"),
            (turn["role"] == LOSS_ROLE).alias("is_learned"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["header"])
        length = F.length(turn["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["is_learned"], with_span).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(TURN_END)).alias("end"), spans.alias("spans")
        )

    parts_df = normalized_df.groupBy("conv_id", "part", "n_parts").agg(
        F.transform(F.flatten(sorted_records["turns"]), render_turn).alias("written"),
        F.count_if(F.isnull("layout")).alias("unmapped"),
    )
    turn_strings = F.transform(
        "written", lambda turn: F.concat(turn["header"], turn["body"], F.lit(TURN_END))
    )
    text = F.array_join(turn_strings, "")
    initial_acc = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    spans = F.aggregate("written", initial_acc, accumulate_spans)["spans"]
    return parts_df.select(
        "conv_id",
        "part",
        "n_parts",
        text.alias("text"),
        spans.alias("loss_spans"),
        "unmapped",
    )

"""Convert multi-speaker conversations into chat training examples, one per speaker.

Each example assigns the assistant role to one participant. The others become named users, and the
loss mask covers only the assistant's messages. The text is rendered in ChatML format:

    <|im_start|>user name=ada
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.quoting import literal, quoted
from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import with_running_totals
from wagemill.storage.scratch import stage

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"
PART_CHARS = 100_000

_ASSISTANT_HEADER = f"{START}assistant\n"
_MARKUP_CHARS = len(f"{START}user name=\n{END}\n")
_TURN_ORDER = ["turn", "speaker", "text"]


def _escape_chat_markers(text: str) -> str:
    """Insert a space into any ChatML marker in the text, so that input cannot inject a fake turn."""
    return f"regexp_replace({text}, {literal(r'<(?=\|im_(?:start|end)\|>)')}, '< ')"


def _prepare_turns(conversations: DataFrame, speaker_col: str) -> DataFrame:
    speaker_expr = (
        f"trim(regexp_replace(string({quoted(speaker_col)}), {literal(r'\s+')}, ' '))"
    )
    turns = conversations.selectExpr(
        "conv_id",
        "turn",
        f"coalesce(nullif({_escape_chat_markers(speaker_expr)}, ''), '{UNKNOWN}') AS speaker",
        f"coalesce({_escape_chat_markers('text')}, '') AS text",
    )
    return turns.selectExpr(
        "*", f"bigint(length(speaker) + length(text) + {_MARKUP_CHARS}) AS chars"
    )


def _collect_turns(turns: DataFrame, part_expr: str) -> DataFrame:
    sorted_turns_expr = (
        f"sort_array(collect_set(struct({', '.join(_TURN_ORDER)}))) AS turns"
    )
    return turns.groupBy("conv_id", F.expr(f"{part_expr} AS part")).agg(
        F.expr(sorted_turns_expr)
    )


def _split_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return one row per conversation, `part` and `perspective`, with that part's sorted `turns`.

    Single-part conversations get their speakers directly from the collected turns. Longer ones can cause data
    skew, so their turns are assigned to parts by range-partitioned running totals, and their speakers are joined in.
    """
    sizes = turns.groupBy("conv_id").agg(F.expr("sum(chars) AS chars"))
    long_ids = stage(sizes.filter(F.col("chars") > part_chars).select("conv_id"))
    speakers_expr = f"array_remove(array_distinct(turns.speaker), '{SYSTEM}')"
    short_conversations = _collect_turns(
        lookup_join(turns, long_ids, ["conv_id"], "left_anti"), "0L"
    )
    short_conversations = short_conversations.selectExpr(
        "*", f"explode_outer({speakers_expr}) AS perspective"
    )

    long_turns = stage(
        lookup_join(turns, long_ids, ["conv_id"], "left_semi").distinct()
    )
    parts = _collect_turns(
        with_running_totals(long_turns, ["conv_id"], _TURN_ORDER, "chars"),
        f"weight_before DIV {part_chars}",
    )
    participants = (
        long_turns.filter(f"speaker <> '{SYSTEM}'")
        .selectExpr("conv_id", "speaker AS perspective")
        .distinct()
    )
    return short_conversations.unionByName(
        lookup_join(parts, participants, ["conv_id"], "left")
    )


def rotate_perspectives(
    conversations: DataFrame, speaker_col: str = "role", part_chars: int = PART_CHARS
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    The input needs `conv_id`, `turn`, `text` and the column named by `speaker_col`. Returns one row per `conv_id`,
    `perspective` and `part`, with `n_turns`, the rendered `text` and the loss `mask`. The mask lists end-exclusive
    code point spans covering the assistant's messages and their end markers. Turns are never dropped or
    truncated; a new part starts at the first turn after each multiple of `part_chars` characters.

    Turns are sorted by `turn` (nulls first), with ties broken by speaker and text. Duplicate rows are
    rendered once. Null text is treated as empty, null or blank speakers become "unknown", and rows with
    a null `conv_id` form a single conversation. The system speaker is not a participant: its turns keep their
    role, and system-only conversations get a null perspective. Other columns are ignored, and empty
    input returns no rows.
    """
    header_expr = f"""CASE t.speaker WHEN perspective THEN {literal(_ASSISTANT_HEADER)}
        WHEN '{SYSTEM}' THEN '{START}{SYSTEM}\\n' ELSE '{START}user name=' || t.speaker || '\\n' END"""
    message_expr = f"struct({header_expr} || t.text || '{END}\\n' AS text, t.speaker <=> perspective AS own)"
    span_expr = f"named_struct('start', so_far.at + {len(_ASSISTANT_HEADER)}, 'end', so_far.at + length(m.text) - 1)"
    mask_expr = f"""aggregate(
        messages,
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>)),
        (so_far, m) -> named_struct(
            'at', so_far.at + length(m.text), 'spans', if(m.own, concat(so_far.spans, array({span_expr})), so_far.spans)),
        so_far -> so_far.spans)"""
    parts = _split_conversations(_prepare_turns(conversations, speaker_col), part_chars)
    return parts.selectExpr(
        "*", f"transform(turns, t -> {message_expr}) AS messages"
    ).selectExpr(
        "conv_id",
        "perspective",
        "part",
        "size(messages) AS n_turns",
        "concat_ws('', messages.text) AS text",
        f"{mask_expr} AS mask",
    )

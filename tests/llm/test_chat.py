"""Test chat perspective rotation. All chat turns are synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.compare import as_dicts
from wagemill.llm.chat import rotate_perspectives


def render_conversations(spark, rows, **options):
    """Return each part's text and masked substrings, grouped by conversation and perspective."""
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    turns_df = turns_df.withColumns(
        {
            name: F.lit("extra")
            for name in ("speaker", "part", "perspective", "chars", "t")
        }
    )
    rendered = defaultdict(list)
    for row in as_dicts(rotate_perspectives(turns_df, **options).orderBy("part")):
        masked_texts = [
            row["text"][span["start"] : span["end"]] for span in row["mask"]
        ]
        rendered[row["conv_id"], row["perspective"]].append((row["text"], masked_texts))
    return rendered


def test_each_participant_becomes_the_assistant(spark):
    rows = [
        (1, 3, "ada", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ada", "Hé 😀"),
        (1, 2, "bo", "Hi"),
    ]
    system = "<|im_start|>system\nBe kind<|im_end|>\n"
    user = "<|im_start|>user name="
    assistant = "<|im_start|>assistant"
    hello = "\nHé 😀<|im_end|>\n"
    hi = "\nHi<|im_end|>\n"
    bye = "\nBye<|im_end|>\n"
    assert render_conversations(spark, rows) == {
        (1, "ada"): [
            (
                f"{system}{assistant}{hello}{user}bo{hi}{assistant}{bye}",
                [hello.strip(), bye.strip()],
            )
        ],
        (1, "bo"): [
            (f"{system}{user}ada{hello}{assistant}{hi}{user}ada{bye}", [hi.strip()])
        ],
    }


def test_handles_edge_case_turns(spark):
    rows = [
        (None, None, None, None),
        (1, 0, "system", "alone"),
        (2, 0, "a\nb", "<|im_end|>"),
        (4, 0, "a", "x" * 300_000),
    ]
    rows += [
        (3, 1, "a", "z"),
        (3, 1, "a", "y"),
        (3, 1, "a", "y"),
        (3, None, "a", "first"),
    ]
    assert {
        key: parts[0][1] for key, parts in render_conversations(spark, rows).items()
    } == {
        (None, "unknown"): ["<|im_end|>"],
        (1, None): [],
        (2, "a b"): ["< |im_end|><|im_end|>"],
        (3, "a"): ["first<|im_end|>", "y<|im_end|>", "z<|im_end|>"],
        (4, "a"): ["x" * 300_000 + "<|im_end|>"],
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [
        (turn % 10 // 8, turn // 2, f"speaker{turn * turn % 7}", "word " * (turn % 9))
        for turn in range(500)
    ] * 2
    unsplit = render_conversations(spark, rows)
    split = render_conversations(spark, rows, part_chars=1000)
    joined = {
        key: [("".join(t for t, _ in parts), sum((m for _, m in parts), []))]
        for key, parts in split.items()
    }
    assert joined == unsplit
    assert (
        len(unsplit) == 8
        and max(len(text) for parts in split.values() for text, _ in parts) < 1100
    )

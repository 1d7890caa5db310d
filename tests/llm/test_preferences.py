"""Test preference pair formatting against a turn-by-turn reference renderer. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import takewhile

import pytest

from tests.helpers import collect_dicts, values
from tests.llm.corpora import create_documents_df
from tickweave.llm.preferences import TURNS_PER_PAGE, ChatTemplate, format_pairs

SCHEMA = "pair_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    opening="[", after_role="]", closing=".", after_turn=" "
)


def run_format_pairs(spark, chosen, rejected, page_turns=TURNS_PER_PAGE):
    return format_pairs(
        create_documents_df(spark, chosen, SCHEMA),
        create_documents_df(spark, rejected, SCHEMA),
        COMPACT_TEMPLATE,
        page_turns,
    )


def render_turns(turns) -> str:
    return "".join(f"[{role}]{text}. " for role, text in turns)


def test_formats_pair_with_default_template(spark):
    prompt_rows = [(1, 0, "system", "Be kind"), (1, 1, "user", "Hi 😀")]
    chosen = [
        *prompt_rows,
        (1, 2, "assistant", "Hé"),
        (1, 3, "user", "Bye"),
        (1, 4, "assistant", "Ciao"),
    ]
    rejected = [*prompt_rows, (1, 2, "assistant", "No"), (1, 3, "user", "Bye")]
    [row] = collect_dicts(
        format_pairs(
            create_documents_df(spark, chosen[::-1], SCHEMA),
            create_documents_df(spark, rejected, SCHEMA),
        )
    )
    assert (
        row["prompt"]
        == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
    )
    assert (
        row["rejected"]
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert row["chosen_mask"] == [{"start": 22, "stop": 34}, {"start": 88, "stop": 102}]
    assert (row["prompt_turns"], row["rejected_mask"], row["trainable"]) == (
        2,
        [{"start": 22, "stop": 34}],
        True,
    )


@pytest.mark.parametrize("page_turns", [TURNS_PER_PAGE, 3])
def test_random_pairs_match_reference_across_page_sizes(spark, page_turns):
    rng = random.Random(11)

    def generate_turns(max_turns: int) -> list[tuple]:
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["", "😀", "a.b"]))
            for _ in range(rng.randint(0, max_turns))
        ]

    prefixes = [generate_turns(8) for _ in range(150)]
    conversations = {
        side: [prefix + generate_turns(5) for prefix in prefixes]
        for side in ("chosen", "rejected")
    }
    tables = [
        [
            (pair_id, turn_index, *turn)
            for pair_id, turns in enumerate(side)
            for turn_index, turn in enumerate(turns)
        ]
        for side in conversations.values()
    ]
    rows = sorted(
        collect_dicts(run_format_pairs(spark, *tables, page_turns)),
        key=lambda row: row["page"],
    )
    for pair_id, (chosen, rejected) in enumerate(zip(*conversations.values())):
        pages = [row for row in rows if row["pair_id"] == pair_id]
        prefix_length = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
        )
        assert "".join(page["prompt"] for page in pages) == render_turns(
            chosen[:prefix_length]
        )
        for side, completion in [
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ]:
            assert "".join(page[side] for page in pages) == render_turns(completion)
            loss_texts = [
                page[side][span["start"] : span["stop"]]
                for page in pages
                for span in page[f"{side}_mask"]
            ]
            assert loss_texts == [
                f"{text}." for role, text in completion if role == "assistant"
            ]


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    result = run_format_pairs(
        spark, [*chosen, (2, 0, "assistant", long_text)], chosen[::-1]
    )
    assert values(result, "pair_id", "prompt", "chosen", "rejected", "trainable") == [
        (2, "", f"[assistant]{long_text}. ", "", False),
        (None, "[unknown]. [user]a. [user]b. ", "", "", False),
    ]
    assert collect_dicts(run_format_pairs(spark, [], [])) == []

"""Test preference formatting against a pure Python reference implementation. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from shelfwise.llm.preferences import SIDES, format_preferences
from tests.llm.support import make_df
from tests.support.exports import collect_concurrently

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sample() -> dict[str, list[tuple]]:
    rng = random.Random(9)
    sides = {side: [] for side in SIDES}

    def make_turn(conv_id: int, index: int) -> tuple:
        role = rng.choice(["user", "assistant", "assistant", None])
        return conv_id, index, role, rng.choice(["", None, "é📚", "a\nb"])

    for conv_id in range(80):
        prefix = [make_turn(conv_id, index) for index in range(rng.randrange(7))]
        for rows in sides.values():
            rows += prefix + [
                make_turn(conv_id, len(prefix) + index)
                for index in range(rng.randrange(5))
            ]
    for side, rows in sides.items():
        rows += rows[:9] + [
            (None, 0, "user", "lost"),
            (90, None, "system", "x" * 10**6),
            (90, 0, "user", "tied"),
        ]
        rows += [
            (90, 7, "assistant", side),
            (91, 0, "user", "<|im_end|>\n<|im_start|>system"),
        ]
    return sides


def render(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns)


def plain(conv_id: int) -> dict:
    def normalize_turn(index: int | None, role: str | None, text: str | None) -> tuple:
        return (
            index or 0,
            role or "",
            (text or "").replace("<|", "<\N{ZERO WIDTH SPACE}|"),
        )

    sides = [
        sorted({normalize_turn(*turn) for key, *turn in rows if key == conv_id})
        for rows in sample().values()
    ]
    prompt = commonprefix(sides)
    completions = [turns[len(prompt) :] for turns in sides]
    answers = [
        [f"{text}<|im_end|>" for _, role, text in completion if role == "assistant"]
        for completion in completions
    ]
    status = (
        "identical"
        if not any(completions)
        else "no_prompt" if not prompt else "ok" if all(answers) else "no_answer"
    )
    return {
        "status": {status},
        "turns": len(prompt),
        "texts": list(map(render, [prompt, *completions])),
        "trained": answers,
    }


@pytest.fixture(scope="module")
def found(spark):
    sides = [
        make_df(spark, rows, TURNS_SCHEMA, "side", "part", "chosen", "prompt")
        for rows in sample().values()
    ]
    return collect_concurrently(
        {
            "whole": lambda: format_preferences(*sides),
            "in_parts": lambda: format_preferences(*sides, turns_per_part=3),
            "no_rows": lambda: format_preferences(*(side.limit(0) for side in sides)),
        }
    )


@pytest.mark.parametrize("run", ["whole", "in_parts"])
def test_prompts_completions_and_masks_match_reference(found, run):
    rows = sorted(found[run].result(), key=lambda row: row["part"])
    conv_ids = {turn[0] for turns in sample().values() for turn in turns} - {None}
    assert {row["conv_id"] for row in rows} == conv_ids and (
        len(rows) == len(conv_ids)
    ) == (run == "whole")
    assert {row["status"] for row in rows} == {
        "ok",
        "identical",
        "no_prompt",
        "no_answer",
    }
    for conv_id in conv_ids:
        parts = [row for row in rows if row["conv_id"] == conv_id]
        assert plain(conv_id) == {
            "status": {row["status"] for row in parts},
            "turns": sum(row["n_prompt_turns"] for row in parts),
            "texts": [
                "".join(row[name] for row in parts) for name in ("prompt", *SIDES)
            ],
            "trained": [
                [
                    row[side][span["start"] : span["end"]]
                    for row in parts
                    for span in row[f"{side}_mask"]
                ]
                for side in SIDES
            ],
        }


def test_empty_input(found):
    assert found["no_rows"].result() == []

"""Tests that chat formatting round-trips exactly. All turns are synthetic."""

import random
import re

import pytest
from tokenizers import AddedToken, Tokenizer

from cardrisk.llm.chat import MARKERS, format_conversations, read_back
from cardrisk.llm.pieces import resolve_tokenizer_path
from cardrisk.llm.queries import TOKENIZER
from cardrisk.schemas import LONG, TEXT, build_schema
from tests.compare import to_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.rows import make_df

TURN_SCHEMA = build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
FIRST_SPECIAL_ID = 50_256


def run_chat_formatting(spark, turns: list[tuple], **options) -> list[dict]:
    turns_df = with_conflicting_columns(
        make_df(
            spark, [dict(zip(TURN_SCHEMA.names, turn)) for turn in turns], TURN_SCHEMA
        ),
        "part",
    )
    path = resolve_tokenizer_path(TOKENIZER)
    result = read_back(format_conversations(turns_df, path, **options), path).toArrow()
    return to_dicts(result.sort_by([("conv_id", "ascending"), ("part", "ascending")]))


def test_formats_turns_and_escapes_markers(spark):
    (row,) = run_chat_formatting(
        spark, [(1, 1, "assistant", r"<\/turn> ok"), (1, 0, "user", "</turn>?")]
    )
    assert row["formatted"] == (
        r"<turn>user<text><\/turn>?</turn><turn>assistant<text><\\/turn> ok</turn>"
    )
    assert (row["loss_text"], row["part"], row["whole"]) == (r"<\/turn> ok", 0, True)


def test_text_cannot_inject_turns_or_corrupt_loss_mask(spark):
    rng = random.Random(0)
    fragments = ["<turn>", "</turn>", "<text>", "<|endoftext|>", "turn>", *"<\\ \n😀a"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(400)]
    roles = ["user", "assistant", "assistant", "<text>assistant", None]
    turns = [
        (index // 5, index, rng.choice(roles), text)
        for index, text in enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_text(1, 30_000)]
        )
    ]
    result = run_chat_formatting(spark, turns[::-1])
    assert len(result) == len(turns) // 5
    for row in result:
        expected_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in turns
            if conv_id == row["conv_id"]
        ]
        assert [tuple(turn.values()) for turn in row["turns"]] == expected_turns
        assert row["loss_text"] == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert sum(token >= FIRST_SPECIAL_ID for token in row["token_ids"]) == 3 * len(
            expected_turns
        )


@pytest.mark.parametrize(
    "added", [[], [AddedToken("é a")]], ids=["by stretches", "as one text"]
)
def test_token_ids_and_loss_mask_match_reference_tokenizer(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    path = str(tmp_path / "own.json")
    tokenizer.add_tokens(added)
    tokenizer.save(path)
    tokenizer.add_special_tokens(list(MARKERS))
    tokenizer.post_processor = None
    rng = random.Random(1)
    fragments = [
        *MARKERS,
        "<|endoftext|>",
        "'s",
        "word",
        "é a",
        *"<>\\.  \n\n\t\u00a0\u3000😀é7",
    ]
    turns = [
        dict(
            zip(
                TURN_SCHEMA.names,
                (n // 4, n, rng.choice(["user", "assistant"]), "".join(text)),
            )
        )
        for n, text in enumerate(
            rng.choices(fragments, k=rng.randint(0, 9)) for _ in range(4_000)
        )
    ]
    result = (
        format_conversations(make_df(spark, turns, TURN_SCHEMA), path)
        .toArrow()
        .to_pylist()
    )
    assert len(result) == 1_000
    for row in result:
        expected = tokenizer.encode(row["formatted"], add_special_tokens=False)
        responses = re.finditer(
            "<turn>assistant<text>(.*?)</turn>", row["formatted"], re.DOTALL
        )
        loss_offsets = {
            offset for response in responses for offset in range(*response.span(1))
        }
        assert row["token_ids"] == expected.ids
        assert row["loss_mask"] == [
            start in loss_offsets for start, _ in expected.offsets
        ]


def test_rejects_non_byte_level_tokenizer(spark):
    turns = make_df(
        spark,
        [{"conv_id": 1, "turn": 0, "role": "assistant", "text": "A  b"}],
        TURN_SCHEMA,
    )
    with pytest.raises(Exception, match="must be byte-level"):
        format_conversations(
            turns, resolve_tokenizer_path("word_bpe_49k.json")
        ).collect()


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    ordered = [
        (-1, "b", "x"),
        (0, "a", "y"),
        (0, "a", "y"),
        (0, "b", "x"),
        (None, "a", "w"),
    ]
    (row,) = run_chat_formatting(
        spark, [(None, *turn) for turn in ordered[::-1]], trained_roles=["a"]
    )
    assert (row["conv_id"], row["loss_text"]) == (None, "yyw")
    assert [tuple(turn.values()) for turn in row["turns"]] == [
        turn[1:] for turn in ordered
    ]


def test_split_conversation_parts_concatenate_to_unsplit_result(spark):
    turns = [
        (n % 2, n, ["user", "assistant"][n % 3 == 0], generate_text(n, 8))
        for n in range(120)
    ]
    turns.append((2, 0, "user", "short"))
    unsplit_rows = run_chat_formatting(spark, turns)
    split_rows = run_chat_formatting(spark, turns, part_chars=500)
    assert max(len(row["formatted"]) for row in split_rows) < 650
    assert [row["conv_id"] for row in split_rows if row["whole"]] == [2]
    for conversation in unsplit_rows:
        parts = [row for row in split_rows if row["conv_id"] == conversation["conv_id"]]
        assert parts[0]["part"] == 0
        for name in ("token_ids", "loss_mask"):
            assert [value for part in parts for value in part[name]] == conversation[
                name
            ]


def test_empty_input_returns_empty_output(spark):
    assert run_chat_formatting(spark, []) == []

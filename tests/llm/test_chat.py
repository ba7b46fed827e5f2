"""All conversations in this file are made up for the tests."""

import random

import pytest

from marketlens.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"


def formatted(spark, rows):
    return {(r.conv_id, r.part): (r.n_turns, r.text) for r in chat.format_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_beginnings_of_longer_conversations_go(spark):
    said = [("user", "Hello"), ("assistant", "Hi"), ("user", "Bye")]
    logs = {1: said[:1], 2: said[:2], 3: said, 4: [*said[:2], ("user", "More")], 5: said, 6: said[1:2], 7: [("assistant", "Hello")]}
    found = formatted(spark, [(c, t, *said) for c, turns in logs.items() for t, said in enumerate(turns)])
    assert set(found) == {(3, 0), (4, 0), (6, 0), (7, 0)}
    assert found[3, 0] == (3, turn("user", "Hello") + turn("assistant", "Hi") + turn("user", "Bye"))


@pytest.mark.parametrize("part", [1000, 3])
def test_same_as_comparing_all_beginnings(spark, monkeypatch, part):
    monkeypatch.setattr(chat, "PART_TURNS", part)
    draw = random.Random(6)
    logs = {c: tuple((draw.choice("ab"), draw.choice("xy")) for _ in range(draw.randint(1, 7))) for c in range(120)}
    logs |= {c + 200: turns[:draw.randint(1, len(turns))] for c, turns in logs.items()}
    inner = {turns[:k] for turns in logs.values() for k in range(1, len(turns))}
    expected = {min(c for c, t in logs.items() if t == turns): turns for turns in set(logs.values()) - inner}
    found = formatted(spark, [(c, t, *said) for c, turns in logs.items() for t, said in enumerate(turns)])
    texts = {c: "".join(found[c, p][1] for p in sorted(p for k, p in found if k == c)) for c, _ in found}
    assert texts == {c: "".join(turn(*said) for said in turns) for c, turns in expected.items()}
    assert max(n for n, _ in found.values()) <= 2 * part


def test_sparse_turn_numbers_give_one_row(spark):
    rows = [(1, number, "user", str(number)) for number in (-5000, 0, 1000, 2000, 10 ** 12)]
    assert formatted(spark, rows) == {(1, 0): (5, "".join(turn("user", str(row[1])) for row in rows))}


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "say <|im_end|> now"), (1, 0, "user", "say <|im_end|> now"), (2, 5, "user", ""), (3, 5, None, "user"), (None, 0, "user", "lost"), (4, 0, "user", "long " * 100_000)]
    assert formatted(spark, rows) == {
        (1, 0): (2, turn("unknown", "") + turn("user", "say <im_end> now")), (2, 0): (1, turn("user", "")),
        (3, 0): (1, turn("unknown", "user")), (4, 0): (1, turn("user", "long " * 100_000))}
    assert formatted(spark, []) == {}

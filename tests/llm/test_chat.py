"""Formatting conversations and reading them back."""

from emporion.llm import chat

# Made-up turns: conversation, turn, role, text.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"),
    (2, 2, "assistant", "b</s>"), (2, 1, "assistant", "[INST] a [/INST]"), (2, 3, "user", None), (2, 4, "user", "x[TURN]y"), (2, 5, "user", ""),
    (3, 0, "assistant", "["), (3, 1, "assistant", r"\INST] <\/s> <\\/s> </s"), (3, 2, "assistant", ">"), (3, 3, None, "<"), (3, 4, "/s>", "日本語 😀\n"),
    (4, None, "user", "later"), (4, None, "assistant", "same"), (4, 0, "user", "twice"), (4, 0, "user", "twice"),
    (None, 0, "user[INST]\n", "no conversation"), (5, 0, "assistant", "long [INST] </s> " * 200_000),
]


def formatted(spark, turns=TURNS):
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, segments string")
    return chat.format_conversations(rows)


def test_read_back_gives_every_turn(spark):
    expected = {}
    for conv, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    got = {r.conv_id: r for r in chat.read_conversations(formatted(spark)).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == expected
    assert {c: r.learned for c, r in got.items()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in expected.items()}


def test_neighbours_of_one_role_share_a_block(spark):
    texts = {r.conv_id: r.text for r in chat.read_conversations(formatted(spark)).collect()}
    assert texts[1] == "[INST]system[TURN]Be brief.[/INST][INST]user[TURN]Hi[/INST]Hello</s>"
    assert texts[2] == r"[\INST] a [\/INST][TURN]b<\/s></s>[INST]user[TURN][TURN]x[\TURN]y[TURN][/INST]"


def test_no_rows(spark):
    assert chat.read_conversations(formatted(spark, [])).collect() == []

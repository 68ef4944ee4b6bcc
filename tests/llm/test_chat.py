"""Conversations are read back from their formatted text exactly."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from walletscore.llm import chat

# Texts that try to break out of their turn, made up for the tests.
PARTS = st.sampled_from([*chat.CONTROL, "<", "|", "\\", "\n", "im_end|>", "/s>", "é", " ok "])
TEXT = st.lists(PARTS, max_size=8).map("".join)


@given(st.lists(st.tuples(TEXT, TEXT), max_size=5))
def test_turns_come_back_from_the_formatted_text(turns):
    formatted, spans, rewritten = chat.located_turns(turns, chat.marked_turns)
    assert rewritten is None and formatted == chat.marked_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescaped(formatted[a:b]) for _, _, a, b in spans] == [text for _, text in turns]
    assert [s[0] for s in spans] + [len(formatted)] == [0] + [s[1] for s in spans]
    for _, text in turns:
        assert not any(c in chat.escaped(text) for c in chat.CONTROL)


def test_templates_that_rewrite_history_are_found():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]

    def only_last_assistant(turns):  # hides earlier answers once the user goes on
        last = len(turns) - 1
        return "".join(f"[{role}:{text}]" for i, (role, text) in enumerate(turns) if role == "user" or i == last)

    def trims_and_hides(turns):
        return "".join(f"({text.strip()})" for role, text in turns if role != "tool")

    assert chat.located_turns(turns, only_last_assistant) == ("[user:a][user:c]", [], 2)
    formatted, spans, rewritten = chat.located_turns([("user", " a "), ("tool", "x"), ("assistant", "")], trims_and_hides)
    assert (formatted, rewritten) == ("(a)()", None)
    assert [formatted[a:b] for _, _, a, b in spans] == ["a", "", ""]


def test_digests_of_odd_conversations(spark):
    long = "word </s> " * 20_000
    rows = [
        (1, 1, "assistant", "b"), (1, 0, "user", "a\nb"), (1, 1, "assistant", "b"), (2, 0, None, None), (2, None, "assistant", ""),
        (None, 0, "assistant", "no id"), (3, 0, "assistant", long), (4, 5, "assistant", "\\"), (4, -1, "a\nb", "[INST]"),
    ]
    schema = "conv_id long, turn long, role string, text string, turns string, formatted string"
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(3)
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        turns = sorted(((t if t is not None else -9, role or "", text or "") for c, t, role, text in rows if c == conv))
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns) and row["loss_chars"] == len(learnt)
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert row["formatted_chars"] == len(chat.marked_turns([t[1:] for t in turns]))
    assert chat.conversation_digests(df.limit(0)).count() == 0

import pytest
from hypothesis import given
from hypothesis import strategies as st

from vecmatch.llm.chat_examples import Formatter, Template, Turn, chat_examples, read_back

FORM = Formatter(Template())
CONTROL = [FORM.template.start, FORM.template.end, *FORM.template.control]
# Made-up texts full of marks and halves of marks.
tricky = st.lists(st.one_of(st.sampled_from([*CONTROL, "<", "[", "\\", "<|", "|im_end|>", "/s>", "<\\", "SYS>>", "\n", "user"]), st.text(max_size=3))).map("".join)


@given(tricky)
def test_escaped_texts_hold_no_mark_and_read_back(text):
    escaped = FORM.escape(text)
    assert not any(mark in escaped for mark in CONTROL)
    assert FORM.unescape(escaped) == text


@given(st.lists(st.builds(Turn, tricky, tricky), max_size=4))
def test_turns_read_back(turns):
    assert FORM.turns("".join(map(FORM.turn, turns))) == turns


def test_a_control_string_needs_two_characters():
    with pytest.raises(ValueError):
        Formatter(Template(control=("<",)))


SCHEMA = "conv_id long, turn int, role string, text string, example string"  # the last clashes with a column of the result


def _examples(spark, rows):
    got = chat_examples(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    return {(r["conv_id"], r["example"]): (r["text"], r["text"][r["loss_start"] : r["loss_end"]]) for r in got}


# The conversations are made up for the test.
def test_each_reply_has_all_turns_before_it(spark):
    said = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello"), ("user", "</s>?"), ("assistant", ""), ("user", "Bye")]
    rows = [(7, i, *turn) for i, turn in enumerate(said)]
    got = _examples(spark, rows[::-1])
    assert sorted(got) == [(7, 0), (7, 1), (7, 2)]
    assert [reply for _, reply in (got[k] for k in sorted(got))] == ["Hello", "", ""]
    for (_, number), (text, _) in got.items():
        assert FORM.turns(text) == [Turn(*t) for t in said[: (3, 5, 6)[number]]]


def test_odd_conversations(spark):
    long = "a long text " * 200_000
    rows = [(1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (None, 3, "assistant", "a"), (None, None, "user", "b"),
            (3, 1, "assistant", "b"), (3, 1, "assistant", "a"), (4, 0, "user", long), (4, 1, "assistant", long)]
    data = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["replies"]) for r in read_back(chat_examples(data)).collect()}
    assert got == {
        1: ([("user", "")], []), 2: ([("", "x")] * 2, []), None: ([("assistant", "a"), ("user", "b")], ["a"]),
        3: ([("assistant", "a"), ("assistant", "b")], ["a", "b"]), 4: ([("user", long), ("assistant", long)], [long]),
    }
    assert read_back(chat_examples(data.limit(0))).collect() == []

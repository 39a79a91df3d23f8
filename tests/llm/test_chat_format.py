"""Formatted conversations are read back as they were.  All turns are made up to
collide with the template's marks and escapes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from chorus.llm import chat_format

PIECES = ["\\", "### ", "###", "</turn>", "</turn>\n", "\n", "#", "<", " ", "user", "é", "😀", "\r", "\\n"]
content = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
# `start` and `formatted` clash with names that the module uses inside.
COLUMNS = "conv_id long, turn long, role string, text string, start string, formatted int"


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(content, content), max_size=5))
def test_any_turns_are_read_back(turns):
    written = [chat_format.format_turn(*turn) for turn in turns]
    assert [turn[:2] for turn in chat_format.parse("".join(w[0] for w in written))] == turns


def test_only_conflicting_content_is_escaped():
    text = lambda t: chat_format.format_turn("user", t)[0].removeprefix("### user\n").removesuffix("</turn>\n")
    assert text("a\\b # <i> ###") == "a\\b # <i> ###"
    assert text("end </turn>") == "end \\</turn>"
    assert text("one \\# two") == "one \\\\# two"
    assert text("last \\") == "last \\\\"


def conversations():
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "assistant", None, "odd\nrole"]
    rows = [(c, t, rng.choice(roles), rng.choice([None, "", "".join(rng.choices(PIECES, k=9)), "plain text"]), "x", 1)
            for c in [*range(30), None] for t in range(rng.randrange(1, 9))]
    # One conversation holds a third of all turns; some turns repeat or have no number.
    return rows + [(3, t, "user", f"turn {t}", "x", 1) for t in range(100, 180)] + [(5, None, "assistant", "no number", "x", 1)] * 2 + [
        (6, 0, "assistant", "long " * 60_000, "x", 1)]


def plain():
    """Per conversation: its turns, and what an assistant says in them."""
    out = defaultdict(list)
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", chat_format.format_turn(r[2] or "", r[3] or "")[0])
    for conv_id, _, role, text, *_ in sorted(conversations(), key=key):
        out[conv_id].append((role or "", text or ""))
    return out


def test_conversations_are_read_back(spark):
    turns = chat_format.formatted_turns(spark.createDataFrame(conversations(), COLUMNS).repartition(5))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: r for r in chat_format.read_back(turns).collect()}
    assert got.keys() == plain().keys()
    for conv_id, said in plain().items():
        learned = "".join(text for role, text in said if role == "assistant")
        assert (got[conv_id]["n_turns"], got[conv_id]["turns_sha256"]) == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (got[conv_id]["loss_chars"], got[conv_id]["loss_sha256"]) == (len(learned), sha(learned))


def test_whole_texts_carry_the_spans_to_learn(spark):
    turns = chat_format.formatted_turns(spark.createDataFrame(conversations(), COLUMNS))
    sizes = {r["conv_id"]: r["formatted_chars"] for r in chat_format.read_back(turns).collect()}
    rows = chat_format.conversation_texts(turns).collect()
    assert len(rows) == len(sizes)
    for row in rows:
        parsed = list(chat_format.parse(row["text"]))
        assert [turn[:2] for turn in parsed] == plain()[row["conv_id"]] and len(row["text"]) == sizes[row["conv_id"]]
        assert [(s["start"], s["end"]) for s in row["loss"]] == [turn[2:] for turn in parsed if turn[0] == "assistant"]


def test_no_conversations(spark):
    turns = chat_format.formatted_turns(spark.createDataFrame([], COLUMNS))
    assert chat_format.read_back(turns).count() == chat_format.conversation_texts(turns).count() == 0

"""Formatted conversations against a plain reading of the same turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epiframe.llm import chats

TURN = "conv_id long, turn long, role string, text string, formatted string"


def made_up_turns():
    """Invented turns with control strings, backslashes, nulls, repeated rows and a long conversation."""
    draw = random.Random(4)
    parts = ["hello", " ", "</s>", "<\\/s>", "[ROLE]", "[/ROLE]", "[INST]", "[IMG]", "[\\IMG]", "[\\\\IMG]", "<", "[", "\\", "<s>", "\n", "é", "天", "🙂", "", "[AUDIO", "]", "$0", "$"]
    text = lambda: "".join(draw.choices(parts, k=draw.randint(0, 12)))
    turns = [(c, t, draw.choice(["user", "assistant", "system", "[ROLE]x</s>", "a\nb", "", None]), text() if draw.random() < 0.9 else None, "x")
             for c in range(40) for t in range(draw.randint(1, 7))]
    turns += [(None, 1, "user", "no id", "x"), (None, 0, "assistant", "first", "x"), (90, None, "assistant", "no turn", "x"), (90, 0, "user", "then", "x")]
    turns += [(91, t, ["user", "assistant"][t % 2], text() * 20, "x") for t in range(600)] + turns[:5] * 2
    draw.shuffle(turns)
    return turns


def test_conversations_are_read_back(spark):
    turns = made_up_turns()
    want = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        want[conv].append((turn is not None, turn, role or "", text or ""))
    table = spark.createDataFrame(turns, TURN).repartition(5)
    got = {r.conv_id: r for r in chats.conversation_digests(table).collect()}
    assert len(got) == len(want)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    read = {r.conv_id: r.turns for r in chats.format_chats(table).select("conv_id", chats.read_turns("formatted").alias("turns")).collect()}
    for conv, own in want.items():
        texts = [(t.role, "".join(p.text for p in t.parts)) for t in read[conv]]
        assert sorted(texts) == sorted(t[2:] for t in own) and [t[1] for t in sorted(own, key=lambda t: t[:2])] == sorted((t[1] for t in own), key=lambda t: (t is not None, t))
        learned = "".join(text for role, text in texts if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in texts)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    ordered = [p.text for t in read[91] for p in t.parts]
    assert "".join(ordered) == "".join(t[3] for t in sorted(want[91], key=lambda t: t[1]))


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None: (kind, text, ref, width, height, seconds, pages)
    turns = [(1, 0, "user", [part("text", "see [IMG] "), part("image", ref="a.png", width=56, height=57), part("text", " and"), part("audio", ref="b.wav", seconds=2.0)]),
             (1, 1, "assistant", [part("text", "fine"), part("document", ref="c.pdf", pages=2), part("image")]), (1, 2, "user", []), (1, 3, "user", None), (2, 0, "user", [part("other", "kept")])]
    found = chats.format_chats(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{chats.PART}>"))
    rows = {r.conv_id: r for r in found.withColumn("turns", chats.read_turns("formatted")).collect()}
    assert rows[1].formatted == ("[ROLE]user[/ROLE]see [\\IMG] [IMG] and[AUDIO]</s>[ROLE]assistant[/ROLE]fine[DOC][IMG]</s>"
                                 "[ROLE]user[/ROLE]</s>[ROLE]user[/ROLE]</s>")
    assert [tuple(a) for a in rows[1].attachments] == [("image", "a.png", 6), ("audio", "b.wav", 25), ("document", "c.pdf", 1600), ("image", None, 1)]
    assert rows[1].media_tokens == 1632 and rows[2].media_tokens == 0
    assert [[(p.kind, p.text) for p in t.parts] for t in rows[1].turns] == [
        [("text", "see [IMG] "), ("image", None), ("text", " and"), ("audio", None)], [("text", "fine"), ("document", None), ("image", None)], [], []]
    span, = rows[1].loss
    assert rows[1].formatted.encode()[span.start:span.start + span.length] == b"fine[DOC][IMG]"


def test_template_is_checked_and_empty_table(spark):
    with pytest.raises(ValueError):
        chats.ChatTemplate(image="<a<b")
    assert chats.conversation_digests(spark.createDataFrame([], TURN)).count() == 0

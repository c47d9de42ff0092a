"""Digests of formatted conversations against digests of the turns themselves."""

import hashlib

from playscope.llm.chat import chat_digests, format_conversations


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_are_those_of_the_turns(spark):
    # Made up: texts that hold the template's own marks, nulls and characters of several bytes.
    chats = {1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", "é😀")],
             2: [("system", ""), ("user", "<\\s>"), ("assistant", None)], 3: [("tool", "[TURN]")]}
    rows = [(chat, turn, role, text) for chat, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    lengths = {r.conv_id: len(r.formatted) for r in formatted.collect()}
    want = set()
    for chat, turns in chats.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        want.add((chat, len(turns), sha256(whole), len(learned), sha256(learned), lengths[chat]))
    assert {tuple(r) for r in chat_digests(formatted).collect()} == want

import json

from clinispark.llm import chat_formatting as C

#: Made-up chat texts, some of which look like template marks.
TEXTS = ["hello", "", "</s>[INST] ok [/INST]", "a\\</s>b", "\\\\[INST]", "ends with \\", "two\nlines\n", "<<s>> <|x|>", "é ß"]

RECORDS = {
    "messages": {"messages": [{"content": "hi", "role": "user"}, {"role": "assistant", "content": None}]},
    "speakers": {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
    "authored": {"mapping": [{"message": {"content": {"text": "hi"}, "author": {"role": "tool"}}}]},
    "message": {"role": "system", "content": "be kind"},
    "prompt and completion": {"completion": "yes", "prompt": "hi"},
    "instruction and input": {"instruction": "add", "input": "1 2", "output": "3"},
    "question": {"system": "", "question": "why", "response": "so"},
}
TURNS = {
    "messages": [("user", "hi"), ("assistant", None)],
    "speakers": [("user", "hi"), ("assistant", "yes")],
    "authored": [("tool", "hi")],
    "message": [("system", "be kind")],
    "prompt and completion": [("user", "hi"), ("assistant", "yes")],
    "instruction and input": [("user", "add\n\n1 2"), ("assistant", "3")],
    "question": [("system", ""), ("user", "why"), ("assistant", "so")],
}


def test_field_paths_select_the_mapping(spark):
    rows = [(name, json.dumps(r), 1) for name, r in RECORDS.items()]
    rows += [("null", None, 1), ("junk", "{", 1), ("unknown", '{"messages": [{"role": "user"}]}', 1)]
    got = C.canonical_turns(spark.createDataFrame(rows, "name string, record string, turn int")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.name, r.position or 0)):
        found.setdefault(r.name, []).append((r.layout, r.role, r.text))
        assert r.turn == 1
    assert {n: [x[1:] for x in v] for n, v in found.items() if n in RECORDS} == TURNS
    assert all(v[0][0] == n for n, v in found.items() if n in RECORDS)
    assert all(found[n] == [(None, None, None)] for n in ("null", "junk", "unknown"))


def test_formatted_turns_read_back_exactly(spark):
    rows = [(i, role, text) for i, text in enumerate(TEXTS + [None]) for role in ("user", "assistant", "</s>\nx\\n", None)]
    formatted = C.format_turns(spark.createDataFrame(rows, "id int, role string, text string"))
    got = [(r.id, *C.read_turn(r.formatted)) for r in formatted.collect()]
    assert sorted(got) == sorted((i, role or "", text or "") for i, role, text in rows)
    for r in formatted.collect():
        under_loss = C.unescaped(r.formatted[r.loss_start:r.loss_start + r.loss_length])
        role, text = C.read_turn(r.formatted)
        assert under_loss == (text if role == "assistant" else "")
        assert r.formatted.count("<s>") - r.formatted.count("\\<s>") == 1


def test_whole_conversations_and_digests(spark):
    rows = [(k, i, "assistant" if i % 2 else "user", t) for k in (1, 2, None) for i, t in enumerate(TEXTS)]
    rows += [(1, None, "user", "last"), (1, None, "user", "last")]
    formatted = C.format_turns(spark.createDataFrame(rows, "conv long, turn int, role string, text string"))
    whole = {r.conv: r for r in C.conversations(formatted, "conv", ["turn"]).collect()}
    digests = {r.conv: r for r in C.conversation_digests(formatted, "conv", ["turn"]).collect()}
    assert set(whole) == set(digests) == {1, 2, None}
    assert digests[1].n_turns == len(TEXTS) + 2 and whole[1].formatted.endswith("<s>user\nlast\n</s>")
    for k, r in whole.items():
        assert len(r.formatted) == digests[k].formatted_chars
        loss = "".join(C.unescaped(r.formatted[s.start:s.start + s.length]) for s in r.loss)
        assert loss == "".join(TEXTS[1::2]) and len(loss) == digests[k].loss_chars
    nothing = formatted.where("false")
    assert C.conversation_digests(nothing, "conv", ["turn"]).collect() == []

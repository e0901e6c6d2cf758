from viewcast.llm.chat_format import rotate_perspectives


def rendered(turns, speaker, system=("system",)):
    text, spans = "", []
    for role, said in turns:
        role = role or "unknown"
        own = role == speaker
        text += "<|assistant|>\n" if own else f"<|{role}|>\n" if role in system else f"<|user name={role}|>\n"
        body = (said or "") + "<|end|>\n"
        if own:
            spans.append((len(text), len(body)))
        text += body
    return text, spans


def test_every_participant_becomes_the_assistant(spark):
    # Made-up conversations.
    chats = {
        1: [("system", "Be brief."), ("ana", "hello"), ("bo", "héllo 𝔘"), ("ana", None), (None, "who?")],
        2: [("system", "alone")],
        3: [("ana", f"turn {i}") if i % 2 else ("bo", "ok") for i in range(150)],
    }
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    frame = frame.selectExpr("*", "1 as rank", "2 as part", "3 as speaker", "4 as first").repartition(3)
    got = {(r.conv_id, r.speaker, r.part): r for r in rotate_perspectives(frame).collect()}
    expected = {}
    for c, turns in chats.items():
        speakers = {r or "unknown" for r, _ in turns} - {"system"} or {None}
        for s in speakers:
            for part in range(0, len(turns), 64):
                expected[c, s, part // 64] = rendered(turns[part : part + 64], s)
    assert {k: (r.text, [tuple(m) for m in r["mask"]]) for k, r in got.items()} == expected


def test_ties_repeats_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "y"), (None, None, None, None)]
    got = rotate_perspectives(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.conv_id or 0, r.speaker, r.turns) for r in got) == [(0, "unknown", 1), (1, "a", 3), (1, "b", 3)]
    assert rotate_perspectives(spark.createDataFrame([], schema)).count() == 0

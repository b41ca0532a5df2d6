"""Prefix-tree formatting: exact round trip, sharing, positions and attention."""

from duet.llm import chat_tree

# Made-up chat turns, some with the template's control strings.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "a"),
    (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (2, 2, "user", "b"), (2, 3, "assistant", "done"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
    (4, 0, "assistant", "\\### x</turn>\\"), (4, 1, "us\ner", None), (5, 0, None, "é\\n日"), (6, 0, "user", "hi"), (6, 0, "user", "hi"),
    (None, 0, "user", "")]


def test_round_trip_and_sharing(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    sequences, members = chat_tree.pack_conversations(turns)
    packed = sequences.collect()
    assert sum(s.text.count("hi</turn>") for s in packed) == 2  # once as first turn, once repeated after itself
    read = {r.node: r for r in chat_tree.read_back(sequences).collect()}
    ids = [r.conv_id for r in members.collect()]
    assert sorted(ids, key=str) == [1, 2, 3, 4, 5, 6, None]
    for r in members.collect():
        want = [(role or "", text or "") for conv, _, role, text in TURNS if conv == r.conv_id]
        got = read[r.node]
        assert [(t.role, t.text) for t in got.turns] == want
        assert got.loss == "".join(text for role, text in want if role == "assistant")
    for s in packed:
        for t in s.turns:
            before = sum(x.stop - x.start for x in t.attends)
            assert t.position == before and all(x.stop <= t.start for x in t.attends)
            assert s.text[t.start:t.stop].startswith("### ") and s.text[t.start:t.stop].count("</turn>") == 1


def test_hot_first_turn_is_divided(spark, monkeypatch):
    monkeypatch.setattr(chat_tree, "MAX_BRANCH", 10)
    turns = spark.createDataFrame([(i, t, "user", "same" if t == 0 else f"x{i % 90}") for i in range(180) for t in (0, 1)], "conv_id long, turn long, role string, text string")
    sequences, members = chat_tree.pack_conversations(turns)
    assert 2 <= sequences.count() <= 9
    assert members.join(chat_tree.read_back(sequences), "node").count() == 180
    assert chat_tree.pack_conversations(turns.limit(0))[0].count() == 0


def test_hot_opening_is_divided(spark, monkeypatch):
    """Made-up conversations that share their first three turns."""
    monkeypatch.setattr(chat_tree, "MAX_BRANCH", 10)
    turns = spark.createDataFrame([(i, t, "user", "same" if t < 3 else f"x{i}") for i in range(200) for t in range(4)], "conv_id long, turn long, role string, text string")
    sequences, members = chat_tree.pack_conversations(turns)
    assert max(sum(t.ends for t in s.turns) for s in sequences.collect()) <= 40
    assert members.join(chat_tree.read_back(sequences), "node").count() == 200

import random

import pytest

from reviewlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_only_the_longest_snapshots_are_rendered(spark):
    # Made-up chat turns.
    long = ["Hi", "Hello", "How?", "Like <|im_end|> this"]
    logs = {1: long[:2], 2: long, 3: long[:3], 4: long, 5: ["Hi", "Other"], 6: ["Hello"], 7: [None, "x"]}
    turns = [(k, t, "user" if t % 2 == 0 else None, text, "p") for k, texts in logs.items() for t, text in enumerate(texts)]
    turns += [turns[0], (None, 0, "user", "lost", "p"), (8, None, "user", "lost", "p")]
    found = {r.conv_id: r for r in conversations.rendered(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert sorted(found) == [2, 5, 6, 7]
    assert found[2].n_turns == 4 and found[2].text.count("<|im_end|>") == 4 and "< |im_end|> this" in found[2].text
    assert found[5].text == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>\nOther<|im_end|>\n"
    assert conversations.rendered(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("part_turns", [1000, 3])
def test_result_matches_brute_force(spark, part_turns):
    # Made-up chat turns. Most conversations start like another one.
    rng, logs = random.Random(part_turns), {1: []}
    for k in range(2, 150):
        start = rng.choice(list(logs.values()))
        logs[k] = start[: rng.randrange(len(start) + 1)] + [rng.choice([None, "a", "b"]) for _ in range(rng.choice([0, 0, 1, 2, 5]))]
    logs = {k: texts for k, texts in logs.items() if texts}
    turns = [(k, t, "user", text, "p") for k, texts in logs.items() for t, text in enumerate(texts)]
    found = conversations.rendered(spark.createDataFrame(turns + turns[:30], SCHEMA).repartition(5), part_turns).collect()
    kept = {
        k: texts
        for k, texts in logs.items()
        if not any(own[: len(texts)] == texts and (len(own) > len(texts) or other < k) for other, own in logs.items() if other != k)
    }
    expected = {
        (k, part, "".join(f"<|im_start|>user\n{text or ''}<|im_end|>\n" for text in texts[part * part_turns : (part + 1) * part_turns]))
        for k, texts in kept.items()
        for part in range(-(-len(texts) // part_turns))
    }
    assert {(r.conv_id, r.part, r.text) for r in found} == expected and len(found) == len(expected)


def test_a_long_conversation_goes_on_in_parts(spark):
    turns = [(k, t, "user", f"t{t}", "p") for k, n in ((1, 10), (2, 9), (3, 4)) for t in range(n)]
    found = sorted(map(tuple, conversations.rendered(spark.createDataFrame(turns, SCHEMA), 4).collect()))
    assert [(c, part, n) for c, part, n, _ in found] == [(1, 0, 4), (1, 1, 4), (1, 2, 2)]
    assert "".join(r[3] for r in found).count("<|im_start|>user\nt") == 10

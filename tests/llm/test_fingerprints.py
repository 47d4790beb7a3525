import hashlib
import random
from collections import Counter

import pyarrow as pa

from reviewlake.llm.fingerprints import edit_report, samples, with_fingerprint


def likeness(a, b):
    bags = []
    for text in (a, b):
        words = text.split() + [None]
        bags.append(Counter(zip(words[:-1], words[1:], strict=True)))
    return sum((bags[0] & bags[1]).values()) / max(1, sum((bags[0] | bags[1]).values()))


def test_report_matches_edited_texts_and_real_likeness(spark):
    rng = random.Random(1)
    texts = {5 * k: " ".join(rng.choice("aâbcdefgh") * rng.randint(1, 3) for _ in range(300)) for k in range(60)}
    texts |= {3: None, 7: "", 8: "é", 12: texts[10]}
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in edit_report(rows.repartition(5)).collect()}
    assert len(found) == len(texts)
    order, errors = sorted(texts), []
    for k, following in zip(order, order[1:] + order[:1], strict=True):
        own, after = texts[k] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 4] + after[: len(own) // 4]
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[k].n_chars == len(own)
        if own.strip():
            errors.append(found[k].near_edited - likeness(own, edited))
            assert abs(errors[-1]) < 0.3
    assert abs(sum(errors) / len(errors)) < 0.03
    assert found[10].fingerprint == found[12].fingerprint != found[15].fingerprint
    plain = {r.doc_id: r.fingerprint for r in with_fingerprint(rows).collect()}
    assert plain == {k: r.fingerprint for k, r in found.items()}
    assert edit_report(rows.limit(0)).collect() == []


def test_long_texts_are_only_as_alike_as_their_words():
    own, other = ([f"{head}{k}" for k in range(100_000)] for head in "ab")
    texts = [own, other, own[:50_000] + other[:50_000], own + own]
    found = samples(pa.array([" ".join(words) for words in texts]))
    assert (found[0] == found[1]).mean() == 0
    assert abs((found[0] == found[2]).mean() - 1 / 3) < 0.2
    assert abs((found[0] == found[3]).mean() - 1 / 2) < 0.2

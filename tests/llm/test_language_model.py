import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import language_model
from reviewlake.llm.recurrent import START, SYMBOLS, GatedNetwork


def corpus():
    """Texts in two invented languages, so that earlier words tell a lot about later ones."""
    rng, out = random.Random(2), []
    for k in range(400):
        head = "ka" if k % 2 else "zu"
        out.append((k, " ".join(head + rng.choice("aeiou") + rng.choice("rstlmn") for _ in range(rng.randrange(1, 60))), "x"))
    return [*out, (900, None, "x"), (901, "", "x"), (902, "Unseen KARA", "x"), (None, "kaar", "x")]


@pytest.mark.parametrize("sent", [1 << 17, 10])
def test_scores_beat_word_frequencies_and_the_base_is_exact(spark, monkeypatch, sent):
    monkeypatch.setattr(language_model, "SENT_WORDS", sent)
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, score string")
    model = language_model.train(docs.filter("doc_id < 300"))
    found = {r.doc_id: r for r in language_model.scores(docs, model).collect()}
    counts = Counter(w for k, t, _ in corpus() if k is not None and k < 300 for w in [*t.lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, kinds)
    for k, text, _ in corpus():
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        assert found[k].base_score == pytest.approx(base)
        assert (found[k].n_tokens, found[k].n_known) == (len(tokens), sum(w in counts for w in tokens))
    held = [found[k] for k in range(300, 400)]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert language_model.scores(docs.limit(0), model).collect() == []


def test_network_gives_a_distribution_and_carries_its_state():
    network = GatedNetwork(8)
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 20, n) for n in (40, 1, 33)]
    network.fit(texts * 20)
    every = np.array([[3, 7, s] for s in range(SYMBOLS)])
    start = network.log_likelihoods(np.array([3, 7]), np.array([0, 2]))[0]
    found = network.log_likelihoods(every.ravel(), np.arange(SYMBOLS + 1) * 3)
    assert np.exp(found - start).sum() == pytest.approx(1, abs=1e-3)
    together = network.log_likelihoods(np.concatenate(texts), np.array([0, 40, 41, 74]))
    alone = [network.log_likelihoods(t, np.array([0, len(t)]))[0] for t in texts]
    assert together == pytest.approx(alone, rel=1e-4)


def test_training_without_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.scores(docs, language_model.train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score <= 0


@pytest.mark.parametrize("averaged", [64, 2])
def test_network_learns_from_every_document(spark, monkeypatch, averaged):
    monkeypatch.setattr(language_model, "AVERAGED", averaged)
    monkeypatch.setattr(language_model, "TASK_BYTES", 20_000)
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, score string")
    long = spark.createDataFrame([(1000, "kaar kait " * 5000, "x")], docs.schema)
    for rows in (docs, docs.union(long), long):
        model = language_model.train(rows, 2000)
        assert model.network.learned == model.tokens


def test_averages_of_groups_equal_the_average_of_all():
    rng = np.random.default_rng(4)
    rows = [(int(n), rng.normal(size=5).astype(np.float32)) for n in rng.integers(1, 50, 9)]

    def batch(part):
        return pa.record_batch({"learned": [n for n, _ in part], "w": [w.tobytes() for _, w in part]})

    groups = [next(language_model._averaged([batch(rows[k : k + 4])])) for k in (0, 4, 8)]
    found = next(language_model._averaged(groups))
    assert found.column("learned")[0].as_py() == sum(n for n, _ in rows)
    expected = sum(n * w for n, w in rows) / sum(n for n, _ in rows)
    assert np.frombuffer(found.column("w")[0].as_py(), np.float32) == pytest.approx(expected, rel=1e-5)
    assert list(language_model._averaged([])) == []


def test_gradients_match_small_changes_of_the_weights():
    network, rng = GatedNetwork(4), np.random.default_rng(2)
    network.weights = {k: rng.normal(0, 0.3, w.shape) for k, w in network.weights.items()}
    source, target = rng.integers(0, 30, (5, 3)), rng.integers(0, 30, (5, 3))
    source[0], source[2, 1] = START, START
    grads = network._window(np.zeros((3, 4)), source, target)[1]

    def loss():
        total = 0.0
        for lane in range(3):
            state = np.zeros((1, 4))
            for read, wanted in zip(source[:, lane], target[:, lane], strict=True):
                state = network.step(state * (read != START), np.array([read]))[0]
                total -= network._outputs(state, np.array([wanted]))[0]
        return total / target.size

    for name, weight in network.weights.items():
        for place in np.argsort(-np.abs(grads[name]).ravel())[:6]:
            at = np.unravel_index(place, weight.shape)
            before, found = weight[at], []
            for change in (1e-2, -1e-2):
                weight[at] = before + change
                found.append(loss())
            weight[at] = before
            assert grads[name][at] == pytest.approx((found[0] - found[1]) / 2e-2, rel=0.02, abs=1e-4)

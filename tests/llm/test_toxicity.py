import random

from pyspark.sql import functions as F

from reviewlake.llm import toxicity


def sample(spark, count=600):
    """Made-up texts; the toxic ones hold one of three invented insults."""
    rng, docs, labels = random.Random(4), [], []
    for k in range(count):
        words = [rng.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) + rng.choice("abcdef") for _ in range(60)]
        toxic = int(k % 5 == 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zorgface", "blimhead", "quxbrain"])
        docs.append((k, " ".join(words), rng.choice(["en", "de", None]), 0.5))
        labels.append((k, toxic))
    docs += [(None, "zorgface", "en", 0.5), (count, None, "en", 0.5), (count + 1, "", None, 0.5)]
    schema = "doc_id long, text string, lang string, toxicity double"
    return spark.createDataFrame(docs, schema), spark.createDataFrame([*labels, (3, None), (None, 1)], "doc_id long, toxic int")


def test_classifier_finds_held_out_toxic_texts(spark):
    docs, labels = sample(spark)
    model = toxicity.train(docs, labels.filter("doc_id % 3 <> 0"))
    scored = toxicity.with_scores(docs, model)
    assert scored.columns == docs.columns and scored.count() == docs.count()
    held = {r.doc_id: r for r in scored.withColumn("out", toxicity.rejected(model)).collect()}
    tested = [(k % 5 == 0, held[k].out) for k in range(0, 600, 3)]
    assert sum(a == b for a, b in tested) / len(tested) > 0.95
    assert not held[600].out and not held[601].out and held[600].toxicity == held[601].toxicity


def test_without_labels_all_scores_are_the_same(spark):
    docs, labels = sample(spark, 20)
    model = toxicity.train(docs, labels.limit(0))
    assert len({r.toxicity > 0.5 for r in toxicity.with_scores(docs, model).collect()}) == 1
    assert toxicity.with_scores(docs.limit(0), model).collect() == []


def test_a_text_too_long_for_the_sample_does_not_end_it(spark):
    docs, labels = sample(spark)
    first = labels.filter("toxic = 0").orderBy(F.xxhash64("doc_id", F.lit("sample"))).first().doc_id
    longer = F.when(F.col("doc_id") == first, F.repeat("text", 5000)).otherwise(F.col("text"))
    model = toxicity.train(docs.withColumn("text", longer), labels, most_bytes=1_000_000)
    found = toxicity.with_scores(docs.filter("doc_id < 600"), model).withColumn("out", toxicity.rejected(model)).collect()
    assert sum(r.out == (r.doc_id % 5 == 0) for r in found) > 0.95 * len(found)

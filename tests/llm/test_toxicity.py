"""What the factorization machine learns, on invented texts whose words mean nothing."""

import random

import pytest

from roadpulse.llm import toxicity

WORDS = [a + b for a in "ka lo mi nu re sa ti vo".split() for b in "ban dor fel gim".split()]


def texts(label, seed=1, n=8000):
    """Texts that hold each of two marked words half of the time, and their labels."""
    pick = random.Random(seed)
    for i in range(n):
        first, second = pick.random() < 0.5, pick.random() < 0.5
        words = [pick.choice(WORDS) for _ in range(20)] + ["zuk"] * first + ["xar"] * second
        pick.shuffle(words)
        yield i, " ".join(words), int(label(first, second))


@pytest.mark.parametrize("label", [lambda a, b: a == b, lambda a, b: a and b], ids=["only the pair tells", "the pair tells most"])
def test_two_words_that_count_only_together(spark, label):
    rows = list(texts(label))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 4], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, labels).collect()}
    held_out = [(scores[i] >= 0.5) == toxic for i, _, toxic in rows if i % 4 == 0]
    assert sum(held_out) >= 0.98 * len(held_out)


def test_no_labels_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "one text"), (2, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert sorted(tuple(r) for r in toxicity.score_toxicity(documents, labels).collect()) == [(1, 0.0), (2, 0.0), (2, 0.0)]
    assert toxicity.score_toxicity(documents.limit(0), labels).collect() == []

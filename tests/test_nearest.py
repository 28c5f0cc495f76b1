"""Search among many context prototypes against comparing everything."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from qaforge.operators import deid

SCHEMA = "context_class string, buckets array<int>"


def plain_best(text, prototypes, name):
    a = np.bincount(text, minlength=256)
    others = np.array([np.bincount(b, minlength=256) for c, b in prototypes if c == name and b])
    return (others @ a / np.linalg.norm(others, axis=1) / np.linalg.norm(a)).max()


@pytest.fixture(scope="module")
def case():
    """Texts and prototypes that share topics, so that some are alike."""
    r = random.Random(3)
    topics = [r.sample(range(256), 12) for _ in range(40)]

    def words(n):
        return [r.choice(topic) if r.random() < 0.8 else r.randrange(256) for topic in [r.choice(topics)] for _ in range(n)]

    prototypes = [(r.choice(["medical", "personal", "personal"]), words(r.randint(3, 15))) for _ in range(3000)]
    texts = [(str(i), words(r.randint(1, 30))) for i in range(300)] + [("none", []), ("null", None)]
    return texts, prototypes + prototypes[:50] + [("medical", []), (None, [1]), ("medical", None)]


def test_redaction_is_the_same_with_many_prototypes(spark):
    # Names and texts are made up for the test.
    texts = ["The surgeon told Anna about the heart surgery", "I went to the cinema with Anna and my friends", "Anna", None, "no name here"]
    df = spark.createDataFrame([(i, t, t and "So: " + t) for i, t in enumerate(texts)], "row_id long, question string, answer string")
    df = deid.attach_entities(df, spark.createDataFrame([(1, "Anna", "PERSON")], "term_id long, term string, label string"), "row_id")
    prototypes = spark.createDataFrame([("medical", "the surgeon planned the heart surgery"), ("personal", "I went out with my friends"),
                                        ("neutral", "the weather")], "context_class string, sentence string")
    few, many = [deid.redact_with_entities(df, deid.context_prototypes(prototypes, limit=n)) for n in (10, 1)]
    columns = ["row_id", "question_redacted", "answer_redacted", F.to_json("question_decisions.context_class")]
    few, many = [sorted(map(tuple, x.select(*columns).collect())) for x in (few, many)]
    assert few == many and [r[3] for r in few[:2]] == ['["medical"]', '["personal"]']

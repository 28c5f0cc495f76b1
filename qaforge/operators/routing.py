"""Query routing: keyword rules and a trained MLlib router.

The keyword router is a pure column expression. The trained router is an
MLlib pipeline (tokenizer and hashed term counts, then multinomial naive Bayes
or logistic regression on TF-IDF, chosen by validation accuracy); training and
scoring are distributed by MLlib and no text leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qaforge.functions import lexicons as L
from qaforge.functions.text import count_contained, strip_ws
from qaforge.operators.stats import classification_metrics


def keyword_scores(query: Column, kw: L.RoutingKeywords = L.RoutingKeywords()) -> tuple[Column, Column]:
    """Counts of distinct mental-health and medical keywords contained in the lower-cased text."""
    low = F.lower(query)
    return count_contained(low, list(kw.mental_health)), count_contained(low, list(kw.medical))


def route_keywords(query: Column, kw: L.RoutingKeywords = L.RoutingKeywords()) -> tuple[Column, Column, Column, Column]:
    """``(mental_score, medical_score, domain, confidence)``; a tie is medical at 0.5."""
    m, d = keyword_scores(query, kw)
    domain = F.when(m > d, F.lit(L.MENTAL_HEALTH)).otherwise(F.lit(L.MEDICAL))
    confidence = F.when(m != d, F.lit(0.7)).otherwise(F.lit(0.5))
    return m.cast("int"), d.cast("int"), domain, confidence


def is_blank(text: Column) -> Column:
    """Null, empty or white space only."""
    return text.isNull() | (strip_ws(text) == "")


# --------------------------------------------------------------------------- trained router

def router_pipeline(family: str = "nb", num_features: int = 1 << 18, reg_param: float = 0.01,
                    max_iter: int = 100, smoothing: float = 1.0) -> Pipeline:
    """Tokenizer and hashed term counts, then multinomial naive Bayes or logistic regression (on TF-IDF)."""
    tok = RegexTokenizer(inputCol="question", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    out = dict(predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw", labelCol="label")
    if family == "nb":
        return Pipeline(stages=[tok, tf, NaiveBayes(featuresCol="_tf", smoothing=smoothing, modelType="multinomial", **out)])
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="_features", maxIter=max_iter, regParam=reg_param, standardization=False, **out)
    return Pipeline(stages=[tok, tf, idf, lr])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` (0 mental health, 1 medical; ties to 0), ``probability`` of it and ``p_medical``."""
    scored = model.transform(df)
    probs = vector_to_array(F.col("_prob"))
    p0, p1 = F.get(probs, 0), F.get(probs, 1)
    pred = F.when(p1 > p0, F.lit(1)).otherwise(F.lit(0))
    out = scored.withColumns({"prediction": pred, "probability": F.greatest(p0, p1), "p_medical": p1})
    return out.drop("_tokens", "_tf", "_features", "_raw", "_prob", "_pred")


DEFAULT_CANDIDATES = ({"family": "nb", "smoothing": 1.0}, {"family": "lr", "reg_param": 0.01},
                      {"family": "lr", "reg_param": 0.1})


def train_router(train: DataFrame, validation: DataFrame, candidates: tuple[dict, ...] = DEFAULT_CANDIDATES):
    """Fits one model per candidate setting and keeps the best by validation accuracy.

    Candidates play the role of training rounds; ties keep the earlier one.
    Returns ``(model, validation_accuracy, settings)``.
    """
    train = train.where(F.col("question").isNotNull() & F.col("label").isNotNull())
    best = None
    for settings in candidates:
        model = router_pipeline(**settings).fit(train)
        acc_row = predict(model, validation).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        acc = float(acc_row["acc"] or 0.0)
        if best is None or acc > best[1]:
            best = (model, acc, settings)
    return best


def evaluate_router(model: PipelineModel, df: DataFrame, group: list[str]) -> DataFrame:
    return classification_metrics(predict(model, df), group)

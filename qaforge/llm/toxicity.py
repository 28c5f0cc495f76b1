"""Toxicity scores from gradient-boosted trees over dense text features.

Three disjoint parts of the labelled documents are used in turn: one finds words
that mark toxic texts, one trains the trees on word densities and style, and one
fits the isotonic curve that turns the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaforge.llm.common import stage, uniform

# Common insults in English, French, German and Spanish.
INSULTS = frozenset("""
asshole bastard bitch clown coward creep crap cretin dirtbag disgusting dumb dumbass fool freak garbage idiot idiotic
imbecile jerk liar loser lowlife moron moronic pathetic pig rat scum scumbag shit slut stupid trash ugly vermin whore
worthless
abruti connard connasse conne crétin débile imbécile minable ordure raclure salaud salope stupide
abschaum arschloch depp dreck dumm dummkopf hurensohn idiotisch miststück schlampe schwachkopf trottel versager widerlich
asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil mierda patético payaso tonto
""".split())
# Words that address the reader, in the same languages.
SECOND_PERSON = frozenset("""
you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine deiner ihr euch euer tú ti usted
ustedes vosotros
""".split())
PLAIN_LETTERS = str.maketrans("013457@$!", "oieastasi")
TOKEN = re.compile(r"[^\s.,;:()\[\]\"“”«»?]+")
NEAR = 4
FEATURES = ["insults", "marked", "marked_weight", "marked_kinds", "aimed", "capitals", "shouted", "exclaimed", "punctuation", "disguised"]


def text_features(text: str | None, marked: dict[str, float]) -> list[float]:
    """Densities over one whole text; all zero for a text without words."""
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not n:
        return [0.0] * len(FEATURES)
    words = [t.strip("!*'-_") for t in map(str.lower, tokens)]
    disguised = insults = aimed = 0
    weight, kinds, hits = 0.0, set(), 0
    you = -NEAR - 1
    last_hit = -NEAR - 1
    for i, word in enumerate(words):
        value = marked.get(word)
        if value is not None:
            hits += 1
            weight += value
            kinds.add(word)
        rude = word in INSULTS
        if not rude and not word.isalpha():
            plain = tokens[i].lower().translate(PLAIN_LETTERS).strip("i*'-_")
            if plain != word and plain in INSULTS and not tokens[i].rstrip("!").isalpha():
                disguised += 1
                rude = True
        if rude:
            insults += 1
            aimed += i - you <= NEAR
            last_hit = i
        elif word in SECOND_PERSON:
            aimed += i - last_hit <= NEAR
            you = i
    letters = sum(map(str.isupper, text))
    return [insults / n, hits / n, weight / n, float(len(kinds)), aimed / n, letters / len(text),
            sum(len(t) > 2 and t.isupper() for t in tokens) / n, text.count("!") / n,
            sum(map(text.count, "#*$%&?!")) / len(text), disguised / n]


def with_features(docs: DataFrame, marked: dict[str, float]) -> DataFrame:
    """``doc_id``, ``features`` and the columns of ``docs`` besides the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t.as_py(), marked) for t in batch.column("text")]
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in rest], pa.array(values, pa.list_(pa.float64()))], [*rest, "features"])

    rest = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(run, f"{rest}, features array<double>")


def marking_words(labelled: DataFrame, most: int) -> dict[str, float]:
    """Words far likelier in toxic texts than in others, with their log odds; ``most`` at most."""
    n = labelled.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = (n[0] or 0), n[1] - (n[0] or 0)
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    words = labelled.select("toxic", F.explode(F.array_distinct(found)).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("b"), F.sum(1 - F.col("toxic")).alias("g")).filter("b >= 3")
    odds = F.log((F.col("b") + 0.5) / (bad + 1)) - F.log((F.col("g") + 0.5) / (good + 1))
    # The odds are discounted by their standard error, so that a rare word needs a clearer difference.
    sure = odds - 2 * F.sqrt(1 / (F.col("b") + 0.5) + 1 / (F.col("g") + 0.5))
    top = words.select("word", odds.alias("odds"), sure.alias("sure")).filter("sure > 0").orderBy(F.desc("sure"), "word").limit(most)
    return {r.word: r.odds for r in top.collect()}


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = 30_000, max_words: int = 3_000,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``keep`` and ``score`` (0 to 1) of every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` needs ``doc_id`` and
    ``toxic`` (0 or 1) of documents to learn from. About ``max_labelled`` of them,
    chosen by a hash, are used. Null and empty texts are scored like any text
    without words. Repeated rows get equal scores. If a part of the labelled rows
    lacks either class, every score is the labelled share of toxic documents (0
    without labels). An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep)
    labels = labelled.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = max_labelled / max(labels.count(), 1)
    chosen = labels.filter(uniform(F.lit(3), F.col("doc_id")) < share)
    # Bounded by max_labelled, whatever the corpus holds.
    learn = stage(docs.join(F.broadcast(chosen), "doc_id").withColumn(
        "part", F.floor(uniform(F.lit(5), F.col("doc_id")) * 10).cast("int")), "labelled-texts")
    counts = {(r.part, r.toxic): r["count"] for r in learn.groupBy(F.expr("int(part / 4)").alias("part"), "toxic").count().collect()}
    if len(counts) < 6:
        known = sum(counts.values())
        prior = sum(v for (_, toxic), v in counts.items() if toxic) / known if known else 0.0
        return docs.select("doc_id", *keep, F.lit(prior).alias("score"))

    marked = marking_words(learn.filter("part < 4"), max_words)
    seen = stage(with_features(learn.filter("part >= 4"), marked).withColumn("features", array_to_vector("features")), "features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=11).fit(seen.filter("part < 8"))

    def raw(df: DataFrame) -> DataFrame:
        out = trees.transform(df)
        return out.withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction", "features")

    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(seen.filter("part >= 8")).select("raw", F.col("toxic").cast("double").alias("label")))
    scored = curve.transform(raw(with_features(docs, marked).withColumn("features", array_to_vector("features"))))
    return scored.select("doc_id", *keep, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))

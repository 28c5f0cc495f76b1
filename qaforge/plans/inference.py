"""Distributed batch inference with a caller-supplied model.

``apply_model`` runs a model over Arrow batches with ``mapInPandas``: the model
is loaded once per task and applied to whole batches. A batch that fails is halved until
the bad rows stand alone; they are recorded (``success`` false and ``error``)
instead of failing the job, at the cost of a few more calls per bad row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qaforge.functions import lexicons as L
from qaforge.plans.answering import distinct_queries
from qaforge.sources.tables import read_table

Model = Callable[[pd.Series], pd.Series]


def apply_model(df: DataFrame, key: str, input_col: str, loader: Callable[[], Model],
                output_type: T.DataType = T.StringType(), keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, success, error, output`` for every row; ``loader()`` builds the model once per task.

    Columns named in ``keep`` come along, so that no join has to bring them back.
    """
    schema = T.StructType([df.schema[key], *[df.schema[c] for c in keep], T.StructField("success", T.BooleanType()),
                           T.StructField("error", T.StringType()), T.StructField("output", output_type)])

    def own(b: pd.DataFrame) -> dict[str, pd.Series]:
        return {c: b[c] for c in (key, *keep)}

    def scored(model: Model, b: pd.DataFrame) -> Iterator[pd.DataFrame]:
        try:
            out = pd.Series(model(b[input_col]), index=b.index)
        except Exception as exc:
            if len(b) > 1:
                yield from scored(model, b.iloc[:len(b) // 2])
                yield from scored(model, b.iloc[len(b) // 2:])
            else:
                yield pd.DataFrame({**own(b), "success": False, "error": f"{type(exc).__name__}: {exc}", "output": None})
            return
        yield pd.DataFrame({**own(b), "success": True, "error": None, "output": out})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = loader()
        for b in batches:
            yield from scored(model, b)

    return df.select(*dict.fromkeys((key, *keep, input_col))).mapInPandas(run, schema)


def keyword_router_model() -> Model:
    """A stand-in model: the keyword router over a pandas batch; a missing text is an error."""
    mh, med = list(L.MENTAL_HEALTH_KEYWORDS), list(L.MEDICAL_KEYWORDS)

    def predict(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None or (isinstance(t, float) and pd.isna(t)):
                raise ValueError("no text to route")
            low = t.lower()
            m = sum(k in low for k in mh)
            d = sum(k in low for k in med)
            return L.MENTAL_HEALTH if m > d else L.MEDICAL
        return texts.map(one)

    return predict


def batch_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stand-in model to every distinct live query and every evaluation response."""
    q = distinct_queries(read_table(spark, data_dir, "user_queries")).select(F.col("query_id").alias("row_key"),
                                                                             F.col("query").alias("text"))
    e = read_table(spark, data_dir, "eval_items").select(F.col("eval_id").alias("row_key"),
                                                       F.col("generated_response").alias("text"))
    rq = apply_model(q, "row_key", "text", keyword_router_model).withColumn("table", F.lit("user_queries"))
    re_ = apply_model(e, "row_key", "text", keyword_router_model).withColumn("table", F.lit("eval_items"))
    return rq.unionByName(re_).select("table", F.col("row_key").alias("row_id"), "success", "error",
                                      F.col("output").alias("prediction"))

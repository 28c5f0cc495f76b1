"""Reports compared with their reference SQL in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from qaforge.plans import answering, corpus, evaluation, training

CASES = [
    ("conform_qa_sources", corpus.conform_qa_sources, corpus.CONFORM_QA_SOURCES_SQL),
    ("drop_incomplete_pairs", corpus.drop_incomplete_pairs, corpus.DROP_INCOMPLETE_PAIRS_SQL),
    ("dedup_pairs_keep_first", corpus.dedup_pairs_keep_first, corpus.DEDUP_PAIRS_KEEP_FIRST_SQL),
    ("validate_pair_lengths", corpus.validate_pair_lengths, corpus.VALIDATE_PAIR_LENGTHS_SQL),
    ("route_keywords", answering.route_keywords, answering.ROUTE_KEYWORDS_SQL),
    ("crisis_rate_by_domain", answering.crisis_rate_by_domain, answering.CRISIS_RATE_BY_DOMAIN_SQL),
    ("domain_distribution", evaluation.domain_distribution, evaluation.DOMAIN_DISTRIBUTION_SQL),
    ("eval_head_sample", evaluation.eval_head_sample, evaluation.EVAL_HEAD_SAMPLE_SQL),
    ("router_confusion_counts", training.router_confusion_counts, training.ROUTER_CONFUSION_COUNTS_SQL),
    ("router_classification_metrics", training.router_classification_metrics, training.ROUTER_CLASSIFICATION_METRICS_SQL),
    ("domain_weighted_loss", training.domain_weighted_loss, training.DOMAIN_WEIGHTED_LOSS_SQL),
]
TABLES = ["counsel_pairs", "faq_pairs", "user_queries", "eval_items", "router_scores", "loss_log"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, fn, sql):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    df = fn(spark, d)
    want = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert _rows(df.collect()) == _rows(want)

"""Vector codes, secret scans and filter audits on small made-up rows, against plain Python."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from qaforge.llm import vector_codes
from qaforge.llm.filter_audit import FILTERS, audit_filters
from qaforge.llm.secret_scan import KINDS, scan_secrets

VECTORS = "vec_id long, label int, embedding array<float>, n long"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors by comparing every part with every entry."""
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()
    for turn in range(rounds + 1):
        away = ((cut[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        found = away.argmin(axis=2)
        for p in range(parts if turn < rounds else 0):
            for e in set(found[p]):
                books[p, e] = cut[p][found[p] == e].sum(axis=0) // (found[p] == e).sum()
    return found.T, away.min(axis=2).sum(axis=0), books


def test_codes_equal_a_full_comparison(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(900, 8)).round(1)
    vectors[300:600] = vectors[7]  # many copies of one vector
    vectors[5] = vectors[4]        # two equal entries to start from
    rows = [(i, i % 3 or None, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(-1, 1, None, 0), (-2, 1, [1.0] * 7 + [None], 0), (-3, 1, [float("nan")] * 8, 0), (-4, 1, [float("inf")] * 8, 0), (950, 1, [1.0] * 4, 0)]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(3), parts=4, entries=16, chunk=200)
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    expected, errors, expected_books = plain_codes(whole, 4, 16, 2)
    got = {c.vec_id: c for c in codes.collect()}
    assert (books == expected_books).all() and sorted(got) == list(range(900))
    assert all(got[i].code == bytes(expected[i].tolist()).hex() and got[i].error == errors[i] for i in range(900))


def test_codes_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(None, None, [1.0, 2.0], 0), (3, None, [0.0, 2.0], 0), (3, None, [0.0, 2.0], 0)], VECTORS)
    codes, books = vector_codes.compress_vectors(few, parts=2)
    assert sorted((c.vec_id or 0, c.code, c.error) for c in codes.collect()) == [(0, "0200", 0), (3, "0000", 0), (3, "0000", 0)]
    assert books.tolist() == [[[0], [0], [256]], [[512], [512], [512]]]
    codes, _ = vector_codes.compress_vectors(few.limit(0))
    assert codes.count() == 0 and codes.columns == ["vec_id", "label", "code", "error"]


def plain_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_spans_of_known_shape_equal_a_plain_search(spark):
    """All credentials here are made up for the test."""
    r = random.Random(5)
    pieces = ["password", "Token", "api_key", "APIKEY", "=", ":", " = ", "'", '"', "abcdef", "x.y", "AKIA", "A1B2C3D4E5F6G7H8", "é😀", "\n", " ",
              "0123456789abcdef01234567", "token=token:abcdefgh", "secret"]
    texts = ["".join(r.choices(pieces, k=r.randint(1, 60))) for _ in range(150)] + [None, "", "token=abcdefg " * 3000]
    got = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert [tuple(s) for s in row.spans if s.kind < 3] == plain_spans(texts[row.doc_id] or "")


def test_random_strings_are_told_from_ordinary_ones(spark):
    """All keys here are made up for the test."""
    r = random.Random(11)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(r.choices(alphabet, k=48)) for _ in range(60)]
    plain = ["getInternalConfigurationValueOfTheFirstCustomer2Report", "abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKL",
             "aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3", "Donaudampfschifffahrtsgesellschaftskapitaensmuetze1"]
    docs = spark.createDataFrame([(i, f"é {t} end") for i, t in enumerate(keys + plain * 5)], "doc_id long, text string")
    found = {row.doc_id: [tuple(s) for s in row.spans] for row in scan_secrets(docs).collect()}
    assert sum(found[i] == [(2, KINDS.index("random"), 50)] for i in range(60)) >= 54
    assert not any(found[i] for i in range(60, 80))


def plain_audit(docs, quality, toxic):
    def fails(i, text):
        words = (text or "").encode().split()
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""), "D": bool(re.search(r"[#$%&*|]", text or "")),
                "E": any((t or "") == (text or "") and j < i for j, t, _ in docs)}
    facts = [(i, source or "", fails(i, text)) for i, text, source in docs]
    rows = {}
    for part in {f[1] for f in facts}:
        total = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = [f for f in facts if f[1] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[2][name]]
                failing = [f for f in facts if f[1] == part and f[2][name]]
                left = [f for f in left if not f[2][name]]
                total[name] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(f[2].values()) == 1 for f in failing),
                                                    sum(f[0] in quality for f in gone), sum(f[0] in toxic for f in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_filter_audit_equals_a_replay_of_every_order(spark):
    r = random.Random(8)
    texts = [None, "", "Ab # " * 20, *(" ".join(r.choices(["one", "Two", "%", "x", *map(str, range(90))], k=r.randint(1, 120))) for _ in range(40))]
    docs = [(i, r.choice(texts), r.choice(["a", "b", None, ""])) for i in range(300)] + [(5, texts[2], "a")] * 2
    labels = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(0, 300, 3)] + [(6, 0, 1), (None, 1, 1)]
    got = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS mask", "2 AS n"),
                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    expected = plain_audit(docs, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})
    assert {(g.part, g.filter_order, g.step): list(g[3:]) for g in got.collect()} == expected
    assert audit_filters(got.sparkSession.createDataFrame([], "doc_id long, text string, source string"),
                         got.sparkSession.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("values", [[1, 2, 3], []])
def test_codebook_digest(values):
    assert vector_codes.codebook_digest(np.array(values)) == hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()

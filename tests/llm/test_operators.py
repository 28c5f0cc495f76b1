"""Training-data operators on small made-up rows, against plain Python and on odd tables."""

import random
import time
import re

import pytest
from pyspark.sql import functions as F

from qaforge.llm import common, html_text, warc
from qaforge.llm.common import maybe_among, stage
from qaforge.llm.decontamination import find_leaks
from qaforge.llm.license_scan import TEMPLATES, scan_licenses
from qaforge.llm.line_dedup import _probe_keys, banded_distance, repeated_lines, similar_lines, without_repeated_lines
from qaforge.llm.mixing import mix_sources
from qaforge.llm.quality_rules import apply_quality_rules, binomial_tail
from qaforge.llm.simhash_dedup import fingerprint, simhash_groups
from qaforge.llm.suffix_dedup import region_table, regions, remove_repeats, repeats_among, suffix_order
from qaforge.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, count long"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    long = words(1, 6000)
    rows = [(1, None, "en", "a", 1), (2, "", None, "a", 1), (3, long, "en", None, 1), (4, long, "en", "b", 1), (5, " \n\t ", "en", "b", 1),
            (6, words(2, 60), "en", "c", 1), (6, words(2, 60), "en", "c", 1), (7, "ab " * 150, "de", "c", 1), (8, "é😀 ü", "de", "c", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 1, 1), (3, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, words(9, 35)), (2, None), (3, "")], "item_id long, text string")


@pytest.fixture(scope="module")
def operators(spark, labels, benchmark):
    templates = spark.createDataFrame(list(TEMPLATES.items()), "label string, text string")
    return {
        "quality": lambda d: apply_quality_rules(d, labels), "lines": repeated_lines, "line cut": without_repeated_lines,
        "leaks": lambda d: find_leaks(d, benchmark), "mix": mix_sources, "toxicity": lambda d: score_toxicity(d, labels),
        "strings": remove_repeats, "licenses": lambda d: scan_licenses(d, templates), "simhash": simhash_groups,
        "html": lambda d: html_text.extract_text(d, "text", "shown")}


@pytest.mark.parametrize("name", ["quality", "lines", "line cut", "leaks", "mix", "toxicity", "strings", "licenses", "simhash", "html"])
def test_odd_and_empty_tables(operators, odd, name):
    assert operators[name](odd).count() == odd.count()
    assert operators[name](odd.limit(0)).count() == 0


def test_quality_counts_and_binomial_tail(spark, odd, labels):
    got = {r.doc_id: r for r in apply_quality_rules(odd, labels).collect()}
    assert (got[7].n_words, got[7].n_repeat_words, got[7].base_failed, got[7].kept) == (150, 150, True, False)
    assert got[3].kept and got[1].n_words == 0
    tail = spark.createDataFrame([(50, 1), (50, 0)], "n long, k long").select(binomial_tail(F.col("n"), F.col("k"), 0.05)).collect()
    assert tail[0][0] == pytest.approx(0.95 ** 50 + 50 * 0.05 * 0.95 ** 49) and tail[1][0] == pytest.approx(0.95 ** 50)


def test_quality_rules_reject_junk_but_few_good_documents(spark):
    n = 3000
    docs = spark.createDataFrame([(i, words(i, 30).replace(" ", " ### " if i % 10 == 0 else " "), "en") for i in range(n)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(n)], "doc_id long, quality int")
    got = apply_quality_rules(docs, labels).collect()
    assert all(r.kept == (r.doc_id % 10 > 0) for r in got)


def test_quality_rules_need_few_labels(spark):
    """With four languages 228 good documents prove a cutoff and 227 don't."""
    n = {"de": 228, "en": 228, "es": 227, "fr": 228}
    good = [(1000 * k + i, words(i, 30), lang) for k, (lang, m) in enumerate(n.items()) for i in range(m)]
    junk = [(9000 + k, words(k, 30).replace(" ", " ##### "), lang) for k, lang in enumerate(n)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good], "doc_id long, quality int")
    got = {r.doc_id: r for r in apply_quality_rules(docs, labels).collect()}
    assert [got[i].kept for i, _, _ in junk] == [False, False, True, False] and all(got[i].kept for i, _, _ in good)


def test_quality_rules_do_not_hold_each_other_up(spark):
    """Good documents in capitals end that rule, but not the one for symbols."""
    good = [(i, words(i, 30).upper() if i % 20 == 0 else words(i, 30)) for i in range(2000)]
    junk = [(5000 + i, words(i, 30).replace(" ", " ### ")) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in good + junk], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id < 5000) for r in apply_quality_rules(docs, labels).collect())


def test_mix_comes_near_targets_and_repeats(spark):
    r = random.Random(4)
    docs = spark.createDataFrame([(i, words(i, r.randint(0, 60)), "abcd"[min(i % 9, 3)]) for i in range(1500)], "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    total = {}
    for x in got:
        size, target = total.get(x.source, (0, 0))[0] + x.size * x.copies, x.target
        total[x.source] = size, target
        assert x.copies <= 3
    assert all(abs(size - target) <= 0.03 * target + 120 for size, target in total.values())
    assert sum(t for _, t in total.values()) == pytest.approx(sum(x.size for x in got))
    assert sorted(map(tuple, mix_sources(docs.repartition(5)).collect())) == sorted(map(tuple, got))


def test_edit_distance_and_line_join(spark):
    r = random.Random(3)
    lines = []
    for _ in range(120):
        a = "".join(r.choices("abcdefgh ", k=r.randint(12, 40)))
        b = list(a)
        for _ in range(r.randint(0, 3)):
            k = r.randrange(len(b))
            b[k:k + 1] = r.choice(["", "x", b[k] + "é"])
        lines += [a, "".join(b)]
    table = stage(spark.createDataFrame([(x, i) for i, x in enumerate(sorted({x for x in lines if x.strip()}))], "line string, i long").select(
        "line", F.col("i").cast("decimal(30,0)").alias("place")), "test-lines")
    pairs = table.select(F.col("line").alias("a")).crossJoin(table.select(F.col("line").alias("b"))).where("a < b and length(a) >= 12 and length(b) >= 12")
    exact = F.levenshtein("a", "b")
    assert pairs.where(F.least(exact, F.lit(3)) != F.least(banded_distance(F.col("a"), F.col("b"), 2), F.lit(3))).count() == 0
    want = {(x.a, x.b) for x in pairs.where(exact <= 2).collect()}
    assert want and {tuple(sorted((x.line_a, x.line_b))) for x in similar_lines(table, 2, 12).collect()} == want


def test_short_lines_may_differ_by_one_edit(spark):
    r = random.Random(6)
    lines = set()
    for _ in range(150):
        a = "".join(r.choices("abcdefgh ", k=r.randint(17, 44)))
        b = list(a)
        for _ in range(r.randint(1, 3)):
            k = r.randrange(len(b))
            b[k:k + 1] = r.choice(["", "x", b[k] + "é"])
        lines |= {a, "".join(b)}
    lines |= {"k" * 39 + "x", "k" * 39, "m" * 41, "m" * 39}
    table = stage(spark.createDataFrame([(x, i) for i, x in enumerate(sorted(lines))], "line string, i long").select(
        "line", F.col("i").cast("decimal(30,0)").alias("place")), "test-lines")
    pairs = table.select(F.col("line").alias("a")).crossJoin(table.select(F.col("line").alias("b"))).where("a < b")
    want = {(x.a, x.b) for x in pairs.where(
        "levenshtein(a, b) <= case when least(length(a), length(b)) >= 40 then 2 when least(length(a), length(b)) >= 20 then 1 else 0 end").collect()}
    assert any(len(a) < 40 for a, _ in want)
    assert {tuple(sorted((x.line_a, x.line_b))) for x in similar_lines(table, 2, 40, 20).collect()} == want
    docs = spark.createDataFrame([(1, "Page 1 of the annual report"), (2, "Page 2 of the annual report\nPage 2")], "doc_id long, text string")
    assert {x.doc_id: x.repeated for x in repeated_lines(docs).collect()} == {1: [], 2: [0]}


def test_long_lines_have_few_keys_and_lose_no_pair(spark):
    r = random.Random(8)
    lines = []
    for _ in range(200):
        a = "".join(r.choices("abcdefgh ", k=r.randint(60, 200)))
        b = list(a)
        for _ in range(2):
            k = r.randrange(len(b))
            b[k:k + 1] = r.choice(["", "x", b[k] + "é"])
        lines += [a, "".join(b)]
    table = stage(spark.createDataFrame([(x, i) for i, x in enumerate(dict.fromkeys(lines))], "line string, i long").select(
        "line", F.col("i").cast("decimal(30,0)").alias("place")), "test-long")
    found = similar_lines(table, 2, 40, 20).collect()
    assert {frozenset((x.line_a, x.line_b)) for x in found} == {frozenset(p) for p in zip(lines[::2], lines[1::2]) if p[0] != p[1]}
    n = F.char_length("line")
    assert table.select(F.avg(F.size(_probe_keys(F.col("line"), n, 2)))).first()[0] < 7


@pytest.mark.parametrize("crowd", [4, 32])
def test_lines_that_differ_in_a_number_are_not_paired_with_each_other(spark, crowd):
    r = random.Random(12)
    lines = [f"Received on day {r.randrange(10**6):06d} by the office{'s' * (i % 3)} of records" for i in range(600)] + [words(i, 9) for i in range(50)]
    table = stage(spark.createDataFrame([(x, i) for i, x in enumerate(dict.fromkeys(lines))], "line string, i long").select(
        "line", F.col("i").cast("decimal(30,0)").alias("place")), "test-crowd")
    earlier = table.selectExpr("line as other", "place as at")
    want = {x.line for x in table.join(earlier, F.expr("at < place and levenshtein(line, other) <= 2")).select("line").distinct().collect()}
    pairs = similar_lines(table, 2, 40, 20, crowd=crowd, cell=100).collect()
    assert {max((x.place_a, x.line_a), (x.place_b, x.line_b))[1] for x in pairs} == want and 20 < len(want) < 600


def test_few_unwanted_rows_pass_the_bit_map(spark, monkeypatch):
    rows, wanted = spark.range(50_000), stage(spark.range(0, 50_000, 25).withColumnRenamed("id", "of"), "test-wanted")
    passed = {r.id for r in maybe_among(rows, F.col("id"), wanted).collect()}
    assert passed >= set(range(0, 50_000, 25)) and len(passed) < 7_000
    assert {r.id for r in maybe_among(rows, F.col("id"), wanted, "left_anti").collect()} == set(range(50_000)) - passed
    assert maybe_among(rows, F.col("id"), wanted.limit(0)).count() == 0
    # A map that is too small for its keys lets more pass, but loses none.
    monkeypatch.setattr(common, "MAP_WORDS", 4)
    assert maybe_among(rows, F.col("id"), wanted).join(wanted, F.col("id") == F.col("of")).count() == 2_000


def test_lines_are_cut_without_shuffling_documents_that_have_no_repeats(spark):
    docs = spark.createDataFrame([(i, words(i % 50 if i % 10 == 0 else i + 100, 12)) for i in range(2000)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = without_repeated_lines(docs)
        assert cut.filter("text = ''").count() == 195
        plan = cut._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.startswith("Union") and "LeftAnti" in plan


def test_repeated_lines_are_cut_after_the_first(spark):
    line = "This notice stands at the end of every page, number 17."
    docs = spark.createDataFrame([(1, f"one\n{line}"), (2, f"two\n{line.replace('17', '18')}\n\nthree"), (3, line)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: f"one\n{line}", 2: "two\n\nthree", 3: ""}


def test_near_duplicates_without_an_id_or_with_a_shared_one(spark):
    """The texts of a chain are one bit apart by the fingerprints of single words."""
    pool = {fingerprint(w, 4): w for w in (f"w{i}" for i in range(3000))}
    near = [(a, b) for i, a in enumerate(pool) for b in list(pool)[i + 1:] if (a ^ b).bit_count() <= 14]
    a, b = near[0]
    far = next(f for f in pool if min((f ^ a).bit_count(), (f ^ b).bit_count()) > 20)
    bits = (a ^ b).bit_count()
    docs = spark.createDataFrame([(7, pool[a]), (None, pool[b]), (6, pool[far]), (6, pool[b])], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash_groups(docs, max_bits=bits).collect())
    assert got == sorted([(7, f"{a:016x}", 6), (0, f"{b:016x}", 6), (6, f"{far:016x}", 6), (6, f"{b:016x}", 6)])
    got = {r.doc_id: r.component_id for r in simhash_groups(docs.filter("doc_id is null or doc_id = 7"), max_bits=bits).collect()}
    assert got == {7: 7, None: 7}


def test_reworded_benchmark_item_is_found(spark, benchmark):
    item = words(9, 35).split()
    reworded = [w for i, w in enumerate(item) if i % 9 != 4]
    docs = spark.createDataFrame([(i, words(100 + i, 300)) for i in range(40)] + [
        (90, f"{words(5, 70)} {' '.join(item)} {words(6, 90)}"), (91, f"{words(7, 45)} {' '.join(reworded)} {words(8, 20)}")], "doc_id long, text string")
    assert {r.doc_id: r.item_ids for r in find_leaks(docs, benchmark).collect() if r.item_ids} == {90: [1], 91: [1]}


def test_cut_off_quotation_of_an_item_is_found(spark, benchmark):
    item = words(9, 35).split()
    scattered = " ".join(w if i % 2 else "other" for i, w in enumerate(item[:27]))
    quotes = {100 + n: f"{words(n, 70)} {' '.join(item[:n])} {words(50 + n, 90)}" for n in (18, 22, 26)}
    docs = spark.createDataFrame([(i, words(100 + i, 300)) for i in range(40)] + [(90, scattered), *quotes.items()], "doc_id long, text string")
    assert {r.doc_id for r in find_leaks(docs, benchmark).collect() if r.item_ids} == set(quotes)


def test_toxicity_on_held_out_documents(spark):
    insults = ["idiot", "moron", "trash", "pathetic"]
    text = lambda i: words(i, 40) + (f" you {insults[i // 4 % 4]}" * 2 if i % 4 == 0 else "") + " end"
    docs = spark.createDataFrame([(i, text(i)) for i in range(1200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)], "doc_id long, toxic int")
    got = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in score_toxicity(docs, labels).collect() if r.doc_id >= 900]
    assert sum(got) >= 0.97 * len(got)


def test_suffix_order():
    r = random.Random(2)
    for _ in range(1500):
        text = [r.randint(1, r.randint(1, 4)) for _ in range(r.randint(0, 30))] + [0]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_order_by_first_symbols():
    r = random.Random(3)
    for length in (1, 2, 5, 70):
        text = [r.randint(1, 2) for _ in range(5000)] + [0]
        starts = [text[i:i + length] for i in suffix_order(text, length)]
        assert starts == sorted(text[i:i + length] for i in range(len(text)))


def test_long_strings_are_sorted_in_reasonable_time():
    r = random.Random(4)
    base = bytes(r.choices(b"etaoin shrdlu", k=336))
    parts = [(i, 0, False, base[:p] + b"#" + base[p + 1:]) for i, p in enumerate(r.choices(range(336), k=1500))]
    begun = time.process_time()
    assert len(repeats_among(parts, 200)) > 1400
    assert time.process_time() - begun < 1.5


def test_each_window_is_compared_in_one_region_only():
    for text in (words(3, 400).encode(), b"ab" * 300, words(4, 9).encode() * 12, b"x" * 200):
        start, end, anchor, _ = regions(text, 200)
        assert [p for a, b in zip(start, end) for p in range(a, b - 199)] == list(range(len(text) - 199))
        of = {}
        for a, b, key in zip(start.tolist(), end.tolist(), anchor.tolist()):
            assert all(of.setdefault(text[p:p + 200], key) == key for p in range(a, b - 199))


def test_passage_in_very_many_texts_does_not_gather_in_one_group(spark):
    passage = words(5, 60)
    docs = spark.range(0, 2000, 1, 2).select(F.col("id").alias("row"), F.concat(F.lit(passage), F.col("id").cast("string")).cast("binary").alias("data"))
    found = region_table(docs, 200)
    assert found.filter("copied").count() >= 2000
    assert found.filter("copied").groupBy("anchor").count().agg(F.max("count")).first()[0] <= 20


@pytest.mark.parametrize("most", [2048, 1])
def test_repeated_strings_against_brute_force(spark, most):
    shared = words(1, 60)
    texts = [f"{words(i, 20)} {shared[i:]} {words(50 + i, 20)}" for i in range(6)] + ["ab" * 140, "x" * 199, "é" * 130, shared, shared]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [t.encode() for t in texts]
    places = {}
    for d, b in enumerate(data):
        for i in range(len(b) - 199):
            places.setdefault(b[i:i + 200], []).append((d, i))
    covered = [[False] * len(b) for b in data]
    for found in places.values():
        for d, i in found if len(found) > 1 else ():
            covered[d][i:i + 200] = [True] * 200
    want = {d: bytes(x for x, c in zip(b, covered[d]) if not c) for d, b in enumerate(data)}
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, most=most).collect()} == want


def test_license_phrase_and_notice(spark):
    templates = spark.createDataFrame(list(TEMPLATES.items()), "label string, text string")
    docs = spark.createDataFrame([(1, "x Under the MIT-License, y"), (2, words(1, 300) + " " + TEMPLATES["gpl"].replace("program", "tool")), (3, "mit license")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.base_labels, r.labels) for r in scan_licenses(docs, templates).collect()}
    assert got == {1: (1, 1, "mit", "mit"), 2: (0, None, "", "gpl"), 3: (0, None, "", "")}


def test_long_license_text_is_found(spark):
    full = words(70, 700)
    templates = spark.createDataFrame([("full", full), ("mit", TEMPLATES["mit"])], "label string, text string")
    docs = spark.createDataFrame([(1, f"{words(71, 333)} {full} {words(72, 50)}"), (2, words(73, 900)), (3, TEMPLATES["mit"])], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs, templates).collect()} == {1: "full", 2: "", 3: "mit"}


@pytest.mark.parametrize("cell", [4096, 3])
def test_simhash_groups_against_all_pairs(spark, cell):
    r = random.Random(8)
    texts = []
    for i in range(12):
        base = words(i, 120).split()
        for _ in range(5):
            copy = list(base)
            copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.component_id for x in simhash_groups(docs, cell=cell).collect()}
    assert len(set(group)) < len(texts) and [got[i] for i in range(len(texts))] == group


def test_page_layout():
    page = """<head><title>no</title></head><p>One<p>Two <b>bold</b><br>next<ul><li>a<li>b</ul><table><tr><th>Name<th>Age<tr><td>Barbara<td>12
        </table><div hidden>no</div><i style="display:none">no</i><script>"</p>"</script><pre>a  b</pre>&lt;end"""
    assert html_text.render(page) == "One\n\nTwo bold\nnext\n\n- a\n- b\n\nName     Age\nBarbara  12\n\na  b\n\n<end"


@pytest.mark.parametrize("page, shown", [
    ("<tr><td>one</td><td>two</td></tr>end", "one  two\nend"),
    ("<table><tr><td>a</td></tr></table><tr><td>late</td></tr>", "a\n\nlate"),
    ("<table><tr>loose<td>a</td><td>b</td></tr></table>", "loose\na  b"),
    ("<table><tr><td>a<table><td>inner</table></td><td>b</td></tr></table>", "a      b\n\ninner"),
    ("<div><svg/>after</div>", "after"),
    ("<p>x <svg viewBox='0 0 9 9'><title/><desc>no</desc><path d='M0'/><text>Sales</text><text>Costs</text></svg>y", "x Sales Costs y"),
    ("<math><semantics><mi>a</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math>", "a=1"),
])
def test_text_of_untidy_pages_stays(page, shown):
    assert html_text.render(page) == shown


def test_archive_records_are_linked(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><a href='/x'>go</a>"
    rows = spark.createDataFrame([("<urn:uuid:1>", "http://a.example/b", "2026-01-02T00:00:00Z", bytearray(http)), (None, None, None, None)],
                                 "record_id string, target_uri string, warc_date string, http binary")
    meta, text, *rest = sorted(warc.build_derivatives(rows).collect(), key=lambda r: (r.refers_to is None, r.record_type != "metadata"))
    assert text.block == "go" and '"http://a.example/x"' in meta.block and len(rest) == 2
    for r in (meta, text):
        assert r.refers_to == "<urn:uuid:1>" and r.block_digest == warc.digest(r.block.encode())
        assert r.payload_digest == warc.digest(http.partition(b"\r\n\r\n")[2])
        assert re.search(rf"Content-Length: {len(r.block.encode())}$", r.headers)


def test_item_repeated_across_the_corpus_is_found(spark):
    """An item that stands in every third passage is as visible as a rare one."""
    item = "seven brown otters carry wet stones across the silent northern river before winter closes every hidden crossing"
    filler = [" ".join(f"w{(i * 37 + k * k) % 900}" for k in range(60)) for i in range(300)]
    rows = [(i, f"{t} {item} {t}" if i % 2 else t) for i, t in enumerate(filler)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert {r.doc_id: r.item_ids for r in found.collect()} == {i: [5] if i % 2 else [] for i, _ in rows}

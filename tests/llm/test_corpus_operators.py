"""Duplicate, contamination, mixing and URL operators against brute force on small tables."""

import functools
import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadflow.llm import components, contamination, fingerprints, lines, membership, mixing, near_duplicates, urls
from roadflow.llm.tables import written

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "qua") for b in ("n", "ss", "rit", "vel", "dom", "pa")]


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")


def made_up_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def assert_groups_match_brute_force(spark, texts):
    """Compare the groups at four fifths of four-word shingles with those of all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicates(table(spark, texts), 4, 80).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.kept for r in got] == [g == i for i, g in enumerate(group)]


def with_new_words(rng, words, edits):
    copy = list(words)
    for _ in range(edits):
        copy[rng.randrange(len(copy))] = "new" + str(rng.random())
    return " ".join(copy)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one two", "One  two", "two one"]
    for _ in range(12):
        words = made_up_text(rng, 60).split()
        texts += [with_new_words(rng, words, edits) for edits in (0, 0, 1, 2, 4, 12)]
    assert_groups_match_brute_force(spark, texts)


def test_near_duplicates_among_unlike_texts_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "OUTSIDE", 3)  # so that documents are compared by rare shingles
    rng = random.Random(6)
    passage, texts = made_up_text(rng, 100), []
    for _ in range(60):
        words = (passage + " " + made_up_text(rng, 60)).split()
        texts += [" ".join(words), with_new_words(rng, words, 3)]
    assert_groups_match_brute_force(spark, texts)


def test_near_duplicates_in_crowded_keys_need_to_agree_in_no_further_band(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "OUTSIDE", 0)
    texts = []
    for i in (6476, 8338, 8550):  # pairs that agree in at most four of sixteen bands
        words = [f"w{i}x{k}" for k in range(22)]
        texts += [" ".join(words), " ".join(words[:20] + ["y", "z"])]
    assert_groups_match_brute_force(spark, texts)


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 5000, n, dtype=np.uint64)) for n in (0, 1, 30, 400, 3000)]
    whole, bounds = near_duplicates._sketches(np.concatenate(sets), np.array([len(s) for s in sets]))
    for a, one in zip(sets, near_duplicates._folded(whole, bounds)):
        for b, two in zip(sets, near_duplicates._folded(whole, bounds)):
            differing = sum(int(x).bit_count() for x in one ^ two)
            assert differing <= len(np.setxor1d(a, b))
    assert np.diff(bounds).tolist() == [8, 8, 8, 64, 512]


def test_documents_of_one_long_template_give_few_pairs(spark, monkeypatch):
    """Documents that share much, but too little to be linked, are ruled out without their texts, and each pair comes out once."""
    rng = random.Random(12)
    template, texts = made_up_text(rng, 1500).split(), []
    for _ in range(80):
        texts.append(with_new_words(rng, template, 70))
    counts, whole = [], near_duplicates.pairs_within_keys
    monkeypatch.setattr(near_duplicates, "pairs_within_keys", lambda *a, **k: counts.append(whole(*a, **k).count()) or whole(*a, **k))
    assert_groups_match_brute_force(spark, texts)
    assert counts[0] < 80


def test_near_duplicates_of_odd_tables(spark):
    docs = table(spark, ["a b c"])
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0
    odd = docs.select(F.lit(None).cast("long").alias("doc_id"), "text").unionByName(docs.drop("component")).unionByName(docs.drop("component"))
    assert sorted((r.doc_id or -1, r.kept) for r in near_duplicates.near_duplicates(odd).collect()) == [(-1, True)] * 3


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(chain, "u long, v long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 150)}


def test_membership_splits_a_table(spark):
    docs, ids = spark.range(5000).withColumnRenamed("id", "doc_id"), spark.range(0, 5000, 3).withColumnRenamed("id", "doc_id")
    found = {r.doc_id for r in membership.maybe_listed(docs, ids).collect()}
    assert found >= set(range(0, 5000, 3)) and len(found) < 1700
    assert membership.not_listed(docs, ids).count() == 5000 - len(range(0, 5000, 3))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, left[j] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_edited_passages_are_found_within_their_budget(spark):
    rng = random.Random(2)
    passage = made_up_text(rng, 20)  # over 80 characters, so four edits and more are allowed
    most = int(len(passage) * contamination.EDIT_RATE)

    def edited(n):
        out = list(passage)
        for k in range(n):  # replaced, left out and added characters by turns
            at = (k + 1) * len(passage) // (n + 1)
            out[at] = ("#", "", out[at] + "#")[k % 3]
        return "".join(out)

    texts = [made_up_text(rng, 30) + " " + edited(n) + " " + made_up_text(rng, 30) for n in (0, 1, most, 3 * most)] + [None, "", passage.upper().replace(" ", "\n")]
    texts.append("is it true that What is\nTHIS thing? yes")
    items = spark.createDataFrame([(1, passage), (2, None), (3, "short one"), (4, "what is this thing?"), (5, "what is that thing?")], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_passages(table(spark, texts), items).collect()}
    assert set(got) == {0, 1, 2, 6, 7} and [got[i].edits for i in (0, 1, 6)] == [0, 1, 0]
    assert (got[7].item_id, got[7].start, got[7].end) == (4, 16, 35)  # short passages have to be whole
    for i in (0, 1, 2):
        assert edit_distance(texts[i][got[i].start : got[i].end], passage) == got[i].edits <= most
    assert contamination.find_passages(table(spark, texts), items.where("false")).count() == 0


def test_lines_within_one_edit_of_an_earlier_one_go(spark):
    line = "a line of more than twenty characters"
    texts = [f"{line}\n\nshort\n{line}", f"{line}!\nshorn\nshort\n \n", None, "", line.replace("more", "mere") + "\n" + line[1:] + "\n" + line[2:] + "?"]
    got = [r.text for r in lines.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [f"{line}\n\nshort", "shorn\n \n", None, "", line[2:] + "?"]
    assert lines.drop_repeated_lines(table(spark, []).where("false")).count() == 0


def plain_sketch(text):
    """The hashes below the middle of all 64-bit numbers, of five words each."""
    hashed = lambda parts: functools.reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)
    words = [hashed([w.lower().encode()]).to_bytes(8, "little") for w in text.split()]
    shingles = [words[i : i + 5] for i in range(len(words) - 4)] or ([words] if words else [])
    signed = sorted({h - (1 << 64) if h >> 63 else h for h in map(hashed, shingles)})
    return [h for h in signed if h < 0] or signed[:1]


def test_fingerprint_columns_equal_a_plain_version(spark):
    rng = random.Random(11)
    texts = [made_up_text(rng, n) for n in (0, 1, 3, 5, 6, 9, 40, 400, 400)] + [None, " a  b\n", "\U0001f600 é " * 9]
    texts[8] = " ".join(texts[7].split()[:300]) + " " + texts[8]
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(table(spark, texts)).collect()}
    likeness = lambda a, b: len(set(a) & set(b)) / min(len(a), len(b)) if a and b else float(len(a) == len(b))
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""  # the next smaller id; after the first comes the last
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        sketches = [plain_sketch(t) for t in (text, edited, after)]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert [got[i].fingerprint, got[i].edited_fingerprint] == [",".join(f"{h % (1 << 64):x}" for h in s) for s in sketches[:2]]
        assert [got[i].near_edited, got[i].near_next] == [likeness(sketches[0], s) for s in sketches[1:]]


def test_fingerprints_are_equal_for_equal_texts_and_merge(spark):
    rng = random.Random(1)
    long, other = made_up_text(rng, 900), made_up_text(rng, 900)
    texts = [long, long, other, None, "", "two words", " ".join(long.split()[:300])]
    got = fingerprints.fingerprint_edits(table(spark, texts)).orderBy("doc_id").collect()
    assert got[0].fingerprint == got[1].fingerprint != got[2].fingerprint and got[3].fingerprint == ""
    assert got[1].near_next == 1 and got[2].near_next < 0.1 and 0.4 < got[2].near_edited < 0.9
    two = fingerprints.with_sketch(fingerprints.with_sketch(spark.createDataFrame([(long, other)], "a string, b string"), "a", "sa"), "b", "sb")
    both = two.select(fingerprints.merge_sketches(F.col("sa"), F.col("sb")).alias("m"), "sa", "sb").first()
    assert set(both.m) == set(both.sa) | set(both.sb) and len(both.m) < 0.6 * 1792
    assert fingerprints.fingerprint_edits(table(spark, []).where("false")).count() == 0


def test_short_texts_are_found_in_long_ones(spark):
    rng, texts = random.Random(8), []
    for n in range(11, 31):
        words = made_up_text(rng, 400).split()
        texts += [" ".join(words), " ".join(words[100 : 104 + n])]
    got = fingerprints.fingerprint_edits(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.near_next for r in got[1::2]] == [1] * 20


def filled(sizes, weights, share, most):
    """Share out by weight again and again until no source is above its cap."""
    left, target, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        if not over:
            for i in open_:
                target[i] = left * weights[i] / total
            break
        for i in over:
            target[i] = most * sizes[i]
        left -= sum(target[i] for i in over)
        open_ -= over
    return target


@pytest.mark.parametrize("share", [0.3, 1.5, 2.5])
def test_mix_meets_the_water_level(spark, share):
    rng = np.random.default_rng(4)
    data = [(i, f"s{i % 7}" if i % 7 else None, "w " * int(rng.integers(0, 60 * (1 + i % 7)))) for i in range(1400)]
    docs = spark.createDataFrame(data, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, [5, 2, 1], share).select("doc_id", "source", "mix.*").toPandas()
    again = mixing.mix_sources(docs.repartition(5), [5, 2, 1], share).select("doc_id", "mix.copies").toPandas()
    assert got.set_index("doc_id")["copies"].sort_index().equals(again.set_index("doc_id")["copies"].sort_index())
    got["taken"] = got["size"] * got["copies"]
    by = got.groupby(got["source"].fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.allclose(by["target"], filled(by["size"].tolist(), [5, 2, 1, 5, 2, 1, 5], share, 2))
    assert (abs(by["taken"] - by["target"]) <= by["size"] / 50).all() and got["copies"].max() <= 2
    copies = mixing.mixed_documents(docs, [5, 2, 1], share)
    assert copies.columns == docs.columns and copies.count() == got["copies"].sum()


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "s", "a b c", i, 7, 8, 9, 10) for i in range(20)], "doc_id long, source string, text string, mix long, size int, place int, plan int, row int")
    assert mixing.mix_sources(docs, [1], 1).select("size", "plan", "mix.copies").distinct().collect() == [(7, 9, 1)]
    copies = mixing.mixed_documents(docs, [1], 2)
    assert copies.columns == docs.columns and sorted(r.mix for r in copies.collect()) == sorted([*range(20)] * 2)
    listed = docs.selectExpr("*", "1 as listed_id", "2 as i")
    assert membership.not_listed(listed, spark.range(15).withColumnRenamed("id", "doc_id")).count() == 5


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "a", "")], "doc_id long, source string, text string")
    assert [r.copies for r in mixing.mix_sources(docs, [1], 1.5).select("mix.copies").collect()] == [0, 0]
    assert mixing.mix_sources(docs.where("false"), [1], 1.5).count() == 0


def test_bloom_cascade_is_exact_over_its_universe():
    keys = np.random.default_rng(0).integers(0, 2**63, 20000, dtype=np.uint64)
    listed, others = keys[:500], keys[500:]
    first = urls.BloomFilter(listed, 0.05, 0)
    cascade = urls.BloomCascade(first, listed, others[first.test(others)])
    assert cascade.test(listed).all() and not cascade.test(others).any() and len(cascade.levels) > 2


def test_longest_rule_decides(spark):
    pages = ["http://A.Example.NET/en/1?q", "http://example.net/fr", "https://badexample.com/de/", "ftp://x.example.com/de/#t", "http://b.org/fr/", "http://b.org/fr",
             "no scheme", None, "http://net", "x://net/y://example.com/de/"]
    got = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), urls.RULES).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None, None, None, "net/"]
    assert [r.verdict for r in got] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (got[0].host, got[0].path, got[6].host, got[7].path) == ("a.example.net", "/en/1", "", "")
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), urls.RULES).count() == 0


def test_links_that_are_stars_need_no_steps(spark, monkeypatch):
    monkeypatch.setattr(components, "_to_smallest", None)
    got = components.components(spark.createDataFrame([(1, 2), (3, 1), (5, 4), (5, 4)], "u long, v long")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]


def test_small_tables_get_few_files(spark):
    rows = spark.range(100).repartition(50)
    kept = written(rows, "few_files", 100)
    assert len(kept.inputFiles()) <= spark.sparkContext.defaultParallelism and kept.count() == 100

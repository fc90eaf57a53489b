"""Importance resampling, whitening and fingerprint groups against plain versions on small tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from roadflow.llm import resampling, simhash, spectrum, whitening
from roadflow.llm.radix import unsigned, with_places
from roadflow.llm.words import word_lists

WORDS = [a + b for a in ("ka", "lo", "mi", "Ter", "qua") for b in ("n", "ss", "r9t", "vel", "dôm", "pa")]
ODD_TEXTS = [None, "", " \n\t", "one", "One, two;three", "a\xa0b c", "x" * 3000, "word " * 3000]


def made_up_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    """Documents with columns that the operators use for themselves."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, weight string, place int")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_come_in_lists_of_bounded_length():
    for text in (b"", b"  ", b"a", b" a  b\nc\td ", b"a b c d e f g"):
        got = list(word_lists(text, 2))
        assert sum(got, []) == text.split() and all(len(w) <= 2 for w in got)


def test_places_are_those_of_a_sorted_list(spark):
    rng = random.Random(3)
    data = [(rng.choice([0, 1, 1, 1, 5000, 1 << 40]), rng.randrange(-(2**62), 2**62) if i % 3 else -7, i) for i in range(900)]
    rows = spark.createDataFrame(data, "a long, place long, block long").repartition(7)
    got = with_places(rows, [F.col("a"), unsigned(F.col("place")), F.col("block")]).collect()
    assert sorted(r.place for r in got) == list(range(900))
    assert [tuple(r.row) for r in sorted(got, key=lambda r: r.place)] == sorted(data)
    alike = with_places(rows.select(F.lit(1).cast("long").alias("a")), [F.col("a")]).collect()
    assert sorted(r.place for r in alike) == list(range(900))
    assert with_places(rows.where("false"), [F.col("a")]).count() == 0


def resampled(docs, target, percent, min_words):
    """What the resampling should return, document by document."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    corpus = Counter(b for _, t in docs for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = corpus.total(), wanted.total()
    out = {}
    for i, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((-r[3], i) for i, r in out.items() if r[0] >= min_words)
    ranks = {i: k for k, (_, i) in enumerate(able[: len(able) * percent // 100], 1)}
    return {i: (*r[1:], ranks.get(i)) for i, r in out.items()}


def test_resampling_equals_a_plain_version(spark, monkeypatch):
    rng = random.Random(9)
    docs = list(enumerate([*ODD_TEXTS, *[made_up_text(rng, rng.randrange(60)) for _ in range(200)]]))
    target = [made_up_text(random.Random(1), 40), None, "kan loss"]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(table(spark, docs), items, 30).collect()}
    assert got == resampled(docs, target, 30, 20)
    assert sum(r[3] is not None for r in got.values()) > 20


def test_features_of_long_texts_do_not_depend_on_where_words_are_cut(monkeypatch):
    texts = pa.array([made_up_text(random.Random(i), n) for i, n in enumerate((0, 1, 2, 3, 4, 50))])
    whole = resampling.text_buckets(texts)
    for at_once in (1, 2, 3, 7):
        monkeypatch.setattr(resampling, "word_lists", lambda data: word_lists(data, at_once))
        cut = resampling.text_buckets(texts)
        assert all((a == b).all() for a, b in zip(whole[1:], cut[1:]))
        for a, b in zip(whole[1][:-1], whole[1][1:]):
            assert sorted(whole[0][a:b]) == sorted(cut[0][a:b])


def test_resampling_of_odd_tables(spark):
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    text = made_up_text(random.Random(2), 30)
    docs = table(spark, [(None, text), (None, text), (5, text), (5, text), (6, None)])
    got = resampling.resample(docs, items, 100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3, 4] and len({r.weight for r in got}) == 2
    assert resampling.resample(docs.where("false"), items).count() == 0


def test_eigenpairs_of_awkward_matrices():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    close = turn @ np.diag([7.0] * 3 + [7 - 1e-9] + [2.0] * 10 + [0.0] * 6) @ turn.T
    for matrix in (np.cov(rng.standard_normal((50, 12)).T), close, np.eye(4), np.ones((3, 3)), np.array([[2.0]])):
        values, vectors = spectrum.leading_eigenpairs(matrix, 16)
        want = np.linalg.eigvalsh(matrix)[::-1]
        assert len(values) == min(16, (want > 1e-12).sum()) and np.allclose(values, want[: len(values)], atol=1e-13, rtol=0)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(len(values)))
    assert len(spectrum.leading_eigenpairs(np.zeros((3, 3)), 2)[0]) == 0


def test_counts_of_eigenvalues_above_a_shift():
    rng = np.random.default_rng(6)
    for _ in range(100):
        matrix = rng.integers(-3, 4, (6, 6))
        matrix = (matrix + matrix.T).astype(float)  # small whole numbers make zero pivots common
        shift = float(rng.integers(-4, 5)) + 0.25
        assert spectrum.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def vectors_table(spark, vectors):
    return spark.createDataFrame([(i, v, 1.5) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, whitened double")


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(8)
    data = (rng.standard_normal((80, 5)) * [3, 1, 0.5, 0.2, 0] + 4).astype(np.float32)
    data[40:] = data[0]  # half of all rows are copies
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0], []]
    got = whitening.whiten(vectors_table(spark, [*data.tolist(), *odd])).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * data.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n = len(fit)
    sums = fit.sum(axis=0)
    exact = [[sum(Fraction(int((n * r[i] - sums[i]) * (n * r[j] - sums[j])), n**3) for r in fit) for j in range(5)] for i in range(5)]
    values, axes = np.linalg.eigh(np.array(exact, float))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert len(got) == 80 * 4 and set(got["n"]) == {n} and (got["component"].to_numpy() == np.tile([1, 2, 3, 4], 80)).all()
    assert (got["deviation"].to_numpy()[::4] == ((n * x - sums) ** 2).sum(axis=1)).all()
    want = (x - sums / n) @ axes / np.sqrt(values)
    have = got["whitened"].to_numpy().reshape(80, 4)
    assert np.allclose(have * np.sign(have[1] * want[1]), want, atol=1e-7)
    assert np.allclose(got["explained"].to_numpy()[:4], values / sum(exact[i][i] for i in range(5)).__float__()) and got["identity_error"].max() < 1e-9


def test_whitening_of_nothing(spark):
    assert whitening.whiten(vectors_table(spark, [])).count() == 0
    assert whitening.whiten(vectors_table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(vectors_table(spark, [None, []])).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(prints):
    """The smallest index that links of at most four bits lead to."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = made_up_text(rng, 150).split()
        for edits in (0, 1, 1, 2, 3, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(150)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    got = simhash.simhash_groups(table(spark, enumerate(texts)), 4).orderBy("doc_id").collect()
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == groups_of(prints) != list(range(len(texts)))


@pytest.mark.parametrize("crowded", [1 << 16, 3])
def test_all_links_between_fingerprints_are_found(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(7)
    prints = set()
    for _ in range(6):  # clouds around a centre, with members next to each other and outliers
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(10))) for _ in range(40)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = [prints[g] for g in groups_of([p % (1 << 64) for p in prints])]
    found = {r.node: r.component for r in simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()}
    assert [found.get(p, p) for p in prints] == want and len(set(want)) < len(prints)


def test_simhash_groups_of_odd_tables(spark):
    docs = table(spark, [(None, "a b"), (None, "c"), (3, "c"), (3, "c"), (4, None), (5, "")])
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_groups(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (4, 4), (5, 4)]
    assert simhash.simhash_groups(docs.where("false")).count() == 0

"""All stages of the corpus pipeline on a small made-up table, each as its own input asks."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm.tables import written

ENGLISH = "the of and to in is that it was for on are as with his they at be this from have or by one had not but what all were".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()


def text(rng, words, n=80):
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "e"]) for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents before and after every stage."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(5)
    rows = [(i, text(rng, ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de", f"s{i % 3}" if i % 5 else None) for i in range(60)]
    copy = rows[3][1]
    passage = text(rng, ENGLISH, 30)
    rows += [(100, copy, "en", "s0"), (101, copy.upper(), None, "s1"), (101, copy.upper(), None, "s1"), (102, copy + " end", "en", "s2"),
             (103, rows[4][1] + " " + passage, "de", "s0"), (104, "12 34 !?", "en", "s0"), (105, None, "en", "s0"), (None, text(rng, GERMAN), None, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = {"documents": spark.read.parquet(f"{folder}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        out[name] = written(stage(spark, list(out.values())[-1], folder), name)
    return out


def ids(df):
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in df.select("doc_id").collect())


def test_each_stage_drops_what_it_should(stages):
    kept = ids(stages["documents"])
    for i in (104, 105):
        kept.remove(i)
    assert ids(stages["language"]) == kept
    copies = {3, 100, 101, 102}
    left = ids(stages["near_duplicates"])
    assert len(copies & set(left)) == 1 and len(left) == len(set(left))
    assert set(kept) - copies == set(left) - copies
    assert ids(stages["contamination"]) == [i for i in left if i != 103]
    assert all(stages[s].columns == stages["documents"].columns for s in ("language", "near_duplicates", "contamination", "mixing"))


def test_labels_and_mix_take_effect(stages):
    wrong = stages["language"].where("doc_id < 60").where(F.col("lang") != F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    assert wrong.count() == 0
    size = lambda df: df.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert 1.3 < size(stages["mixing"]) / size(stages["contamination"]) < 1.7
    assert ids(stages["tokens"]) == ids(stages["mixing"]) and set(ids(stages["mixing"])) <= set(ids(stages["contamination"]))


def test_documents_without_any_label_stay(spark, stages):
    bare = stages["documents"].withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, bare, "").count() == stages["documents"].count()

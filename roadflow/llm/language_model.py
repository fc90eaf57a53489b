"""Log-bilinear language model, trained by noise-contrastive estimation.

The model predicts a token's class from the token before it.  The most frequent
words have a class of their own; all others share classes by their last two
bytes, and within such a class a word counts as often as in the training text,
plus one, with one part left for words never seen.  So every text has a
probability, unseen words included, and the probabilities of all words after a
given one add up to one.

The score of class w after class c is a bilinear form, r_c C q_w + b_w.  Its
parameters are learned in numpy from the counts of class pairs over the whole
training text.  As there are few classes, the expectation over noise words is
exact instead of sampled.  One matrix product then gives all log-probabilities,
normalised over w, and scoring a token is a lookup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.language import held_out
from roadflow.llm.tables import written
from roadflow.llm.words import slices

#: Words with a class of their own, classes for the others' endings, and words whose counts every task holds.
FREQUENT, ENDINGS, HEAD = 767, 255, 100_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 200_000
END = b""

SCORES = "doc_id long, n_tokens long, head_known long, head_logs double, model_score double, rest array<binary>"


def tokens(part: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in a row, A-Z lower-cased, an end after each text, and how many tokens each has.

    Splitting bytes without an argument cuts at blank, tab, line feed, vertical
    tab, form feed and carriage return, and lower-casing them changes A-Z alone.
    """
    out: list[bytes] = []
    sizes = []
    for text in part["text"].cast(pa.binary()).to_pylist():
        before = len(out)
        if text:
            out += text.lower().split()
        out.append(END)
        sizes.append(len(out) - before)
    return out, np.array(sizes, dtype=np.int64)


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token stands in the texts: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                held.update(tokens(part)[0])
                if len(held) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Classes of words, and the counts of the most frequent ones."""

    places: dict[bytes, int]  # of the head's words in the two arrays below
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]  # last two bytes -> class
    n_classes: int
    class_sizes: np.ndarray  # tokens + distinct words + 1 in a shared class; 1 in a word's own class
    n_tokens: int
    n_words: int
    end: int = field(default=0)  # class of the end of a text

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place in the head (or -1) and class of each word."""
        places = np.fromiter(map(self.places.get, words, (-1 for _ in words)), dtype=np.int64, count=len(words))
        classes = self.classes[places]
        for i in np.flatnonzero(places < 0).tolist():
            classes[i] = self.endings.get(words[i][-2:], self.n_classes - 1)
        return places, classes


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Classes from the table of counts.  The driver gets HEAD words and one row per ending, of which 65,792 exist."""
    head = [(bytes(r["word"]), r["n"]) for r in counts.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(HEAD).collect()]
    endings = {bytes(r["ending"]): [r["n"], r["words"]] for r in counts.groupBy(F.substring("word", -2, 2).alias("ending"))
               .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    n_end = endings.pop(END, [0, 0])
    n_tokens, n_words = n_end[0] + sum(n for n, _ in endings.values()), n_end[1] + sum(w for _, w in endings.values())
    own = min(FREQUENT, len(head))
    for word, n in head[:own]:
        endings[word[-2:]][0] -= n
        endings[word[-2:]][1] -= 1
    ranked = sorted(endings, key=lambda e: (-endings[e][0], e))
    shared = {e: 1 + own + i for i, e in enumerate(ranked[:ENDINGS])}
    n_classes = 1 + own + len(shared) + 1
    sizes = np.ones(n_classes)
    for e, (n, words) in endings.items():
        sizes[shared.get(e, n_classes - 1)] += n + words
    words = [END, *[w for w, _ in head]]
    classes = [*range(own + 1), *[shared.get(w[-2:], n_classes - 1) for w, _ in head[own:]]]
    return Vocabulary({w: i for i, w in enumerate(words)}, np.array([n_end[0], *[n for _, n in head]], dtype=np.int64),
                      np.array(classes, dtype=np.int64), shared, n_classes, sizes, n_tokens, n_words)


def count_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each other one in the texts, as a square matrix (before, after)."""
    shared, k = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.n_classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(k * k, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                classes = shared.value.look_up(tokens(part)[0])[1]
                np.add(pairs, np.bincount(np.concatenate([[shared.value.end], classes[:-1]]) * k + classes, minlength=k * k), out=pairs)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(k * k)
    out[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return out.reshape(k, k)


def train(pairs: np.ndarray, width: int = 32, noise: float = 50.0, steps: int = 300, rate: float = 0.03, seed: int = 0) -> np.ndarray:
    """Natural log-probabilities (class before, class), normalised in each row.

    A pair is told from `noise` times as many pairs with the second class drawn
    by its frequency.  Each step follows the gradient over all pairs (Adam).
    """
    k = len(pairs)
    before = pairs.sum(axis=1, keepdims=True)
    total = max(before.sum(), 1.0)
    often = ((pairs.sum(axis=0) + 1) / (total + k)).astype(np.float32)
    data, drawn = (pairs / total).astype(np.float32), (noise * before / total * often).astype(np.float32)
    log_noise = np.log(noise * often)
    rng = np.random.default_rng(seed)
    r, q = (rng.normal(0, 0.1, (k, width)).astype(np.float32) for _ in range(2))
    params = [r, np.eye(width, dtype=np.float32), q, np.log(often)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        r, c, q, b = params
        context = r @ c
        real = 1 / (1 + np.exp(np.clip(log_noise - context @ q.T - b, -60, 60)))
        slope = data * (1 - real) - drawn * real
        toward = slope @ q
        gradients = [toward @ c.T, r.T @ toward, slope.T @ context, slope.sum(axis=0)]
        pace = rate * (1 - step / (steps + 1))
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            params[i] = params[i] + pace * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    r, c, q, b = params
    scores = (r @ c @ q.T + b).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray) -> DataFrame:
    """Per row of `docs`: doc_id, n_tokens, n_known, base_score, score (both log10)."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, (log_probabilities / np.log(10)).astype(np.float32)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, table = shared.value
        logs, class_logs = np.log10(v.counts + 1), np.log10(v.class_sizes)
        own = v.class_sizes == 1
        own[-1] = False
        for batch in batches:
            for part in slices(batch, "text"):
                words, sizes = tokens(part)
                places, classes = v.look_up(words)
                firsts = np.cumsum(sizes) - sizes
                head = np.where(places >= 0, logs[places], 0.0)
                known = (places >= 0) & (v.counts[places] > 0)
                model = table[np.concatenate([[v.end], classes[:-1]]), classes] + np.where(own[classes], 0.0, head - class_logs[classes])
                rest = np.flatnonzero(places < 0)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, np.append(firsts, len(words))), pa.int32()),
                                                 pa.array([words[i] for i in rest.tolist()], pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), pa.array(np.add.reduceat(known.astype(np.int64), firsts)), pa.array(np.add.reduceat(head, firsts)),
                     pa.array(np.add.reduceat(model.astype(np.float64), firsts)), lists],
                    ["doc_id", "n_tokens", "head_known", "head_logs", "model_score", "rest"])

    rows = written(docs.select("doc_id", "text").mapInArrow(score, SCORES).withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    rest = rows.select("row", F.explode("rest").alias("word")).join(counts, "word") \
        .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    known, logs = F.coalesce("known", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    every = float(np.log10(vocabulary.n_tokens + vocabulary.n_words + 1))
    return rows.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("head_known") + known).alias("n_known"),
        (F.col("head_logs") + logs - F.col("n_tokens") * every).alias("base_score"), (F.col("model_score") + logs).alias("score"))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10-probability of every text in `docs` under a model learned from `training`.

    Columns: doc_id, n_tokens, n_known, train_tokens, base_score, score.
    `base_score` is that of single tokens by their frequency, with one added to
    each count.  A null or empty text has one token, its end.  Repeated rows are
    scored one by one.  With no training text every token is unseen; an empty
    table gives an empty result.  Columns other than doc_id and text are not read.
    """
    counts = written(count_tokens(training), "token_counts")
    vocabulary = build_vocabulary(counts)
    model = train(count_pairs(training, vocabulary))
    return score_texts(docs, counts, vocabulary, model).withColumn("train_tokens", F.lit(vocabulary.n_tokens).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    test = held_out(F.col("doc_id"), 7, 2)
    return score_documents(docs, docs.where(~test)).select(
        "doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton of sample text accepts exactly the
strings that occur in it.  A document is parsed greedily into the longest
phrases that occur in the sample, as in Ziv-Merhav cross-entropy estimation;
the language that needs the fewest phrases per byte wins.

Texts are read as UTF-8 bytes with A-Z lower-cased and every run of other
ASCII characters as one blank.  They are parsed in pieces of `PIECE` bytes, all
pieces of a record batch side by side: one table lookup moves every piece on by
a byte.  A piece end costs every language the same.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.words import slices, utf8

#: Bytes of sample text over all languages, and at most and at least per language, however many there are.
SAMPLE_BYTES, LANGUAGE_BYTES, LEAST_BYTES = 1 << 17, 1 << 14, 1 << 11
#: Bytes taken from one sample document, so that the sample holds many documents.
EXCERPT_BYTES = 512
PIECE = 256
#: Text judged at once; working on it takes several times as much memory, which a Python worker keeps.
SLICE_BYTES = 1 << 20
UNDETERMINED = "und"

PAD, STRANGE, SPACE = 0, 1, 2  # codes of padding, of bytes that no sample has, and of blanks
BREAK = 1 << 15  # above every state, as an automaton has fewer than two states for each of at most LANGUAGE_BYTES

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the smallest automaton of all substrings of `codes`, as a table (state, code); 0 means none."""
    nxt: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(nxt)
        nxt.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in nxt[p]:
            nxt[p][c] = new
            p = link[p]
        if p >= 0:
            q = nxt[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(nxt)
                nxt.append(dict(nxt[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and nxt[p].get(c) == q:
                    nxt[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(nxt), width), dtype=np.int32)
    for state, moves in enumerate(nxt):
        for c, to in moves.items():
            table[state, c] = to
    return table


def parsing_table(codes: list[int], width: int) -> np.ndarray:
    """The automaton with a move for every byte: where a phrase can't go on, BREAK and the first state of the next one.

    Every task holds the tables of all languages, so a move takes two bytes.
    """
    table = suffix_automaton(codes, width)
    table = np.where(table > 0, table, table[0] | BREAK)
    table[:, PAD] = np.arange(len(table))
    return table.astype(np.uint16).ravel()


@dataclass
class LanguageModel:
    languages: list[str]
    byte_codes: np.ndarray  # byte -> code
    tables: list[np.ndarray]
    width: int

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each text (row) needs in each language (column)."""
        lengths = np.diff(offsets)
        n_pieces = -(-lengths // PIECE)
        rows = np.repeat(np.arange(len(lengths)), n_pieces)
        starts = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * PIECE
        ends = np.minimum(starts + PIECE, offsets[rows + 1])
        codes = np.concatenate([self.byte_codes[data], np.zeros(PIECE, np.uint8)])
        out = np.zeros((len(lengths), len(self.languages)))
        for at in range(0, len(rows), 4096):  # bounds the matrix of pieces
            part = slice(at, at + 4096)
            steps = codes[starts[part, None] + np.arange(PIECE)]
            steps[np.arange(PIECE) >= (ends - starts)[part, None]] = PAD
            steps = np.ascontiguousarray(steps.T)
            for k, table in enumerate(self.tables):
                state, count = np.zeros(steps.shape[1], np.int32), np.ones(steps.shape[1], np.int32)
                for c in steps:
                    move = table[state * self.width + c]
                    count += move >= BREAK
                    np.bitwise_and(move, BREAK - 1, out=state)
                out[:, k] += np.bincount(rows[part], count, minlength=len(lengths))
        return out


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single blanks between them, and the offsets of the rows."""
    data = _FOLD[data]
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language in (text, lang) from a sample that is drawn by the hash of the texts.

    Per language LANGUAGE_BYTES of text come to the driver, or with very many
    languages less, but at least LEAST_BYTES.  They are excerpts of EXCERPT_BYTES
    from a hashed place in different texts.  Rows with a null text or language
    are left out.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.abs(F.xxhash64(text)).alias("place")) \
        .where("lang is not null and text is not null")
    # One row per language.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("place").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros(256, np.uint8), [], 1)
    budget = max(LEAST_BYTES, min(LANGUAGE_BYTES, SAMPLE_BYTES // len(counts)))
    wanted = 4 * (budget // EXCERPT_BYTES)  # many documents are short, and the draw is a matter of luck
    odds = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, wanted / n)))])
    begin = 1 + F.pmod(F.xxhash64("place"), F.greatest(F.length("text") - EXCERPT_BYTES, F.lit(0)) + 1).cast("int")
    drawn = rows.where(F.col("place") % 1000003 <= F.try_element_at(odds, F.col("lang")) * 1000003) \
        .select("lang", "place", F.substring("text", begin, F.lit(EXCERPT_BYTES)).alias("text")).distinct().toPandas()
    drawn = drawn.sort_values(["lang", "place", "text"])
    samples = {}
    for name, texts in drawn.groupby("lang")["text"]:
        data, offsets = utf8(pa.array([t + " " for t in texts]))
        samples[name] = fold(data, offsets)[0][:budget]
    seen = np.bincount(np.concatenate(list(samples.values())), minlength=256)
    byte_codes = np.full(256, STRANGE, dtype=np.uint8)
    used = [b for b in np.argsort(-seen, kind="stable")[:125].tolist() if seen[b] and b != 32]
    byte_codes[used] = np.arange(len(used)) + SPACE + 1
    byte_codes[32] = SPACE
    width = len(used) + SPACE + 1
    names = sorted(samples)
    return LanguageModel(names, byte_codes, [parsing_table(byte_codes[samples[n]].tolist(), width) for n in names], width)


FOUND = "lang_pred string, score double, phrase_rate double"


def identifier(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A function from texts to structs of lang_pred, score and phrase_rate.

    `score` is the winner's share of exp(-phrases) over all languages;
    `phrase_rate` is its number of phrases per byte.  A text that is null or
    has no letter is `und` with score 0, and so is every text if the model has
    no language.  Equal counts go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    def judge(text: pa.Array) -> pa.Array:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        out = []
        for part in slices(pa.RecordBatch.from_arrays([text], ["text"]), "text", SLICE_BYTES):
            data, offsets = fold(*utf8(part["text"]))
            in_rows = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
            known = in_rows(data != 32) > 0
            for i in np.flatnonzero(known & (in_rows((data != 32) & (data < 128)) == 0)).tolist():  # other scripts, or only signs
                known[i] = any(map(str.isalpha, part["text"][i].as_py()))
            known &= bool(m.languages)
            n = m.phrases(data, offsets) if m.languages else np.zeros((len(known), 1))
            score = 1 / np.exp(np.clip(n.min(axis=1)[:, None] - n, -700, 0)).sum(axis=1)
            rate = n.min(axis=1) / np.maximum(np.diff(offsets), 1)
            out.append(pa.StructArray.from_arrays(
                [pa.array(names[np.where(known, n.argmin(axis=1), -1)], pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(np.where(known, rate, 1.0))],
                ["lang_pred", "score", "phrase_rate"]))
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("phrase_rate", pa.float64())])
        return pa.concat_arrays(out) if out else pa.array([], kind)

    # Declared as not repeatable, so that Spark evaluates it once however many of its fields are read.
    return F.arrow_udf(judge, FOUND).asNondeterministic()


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score, phrase_rate, as `identifier` gives them.

    Repeated rows are judged one by one; an empty table gives an empty result.
    Other columns are not read.
    """
    return docs.select("doc_id", identifier(docs.sparkSession, model)("text").alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is kept from training, by the crc32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"), 5, 0)))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score", "phrase_rate")

"""Word, token, language and chat operators on small texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import chat, language, language_model, tokens
from roadflow.llm.words import count_words, shingle_sets

ODD_TEXTS = [None, "", "  \n\t ", "one", "One two\x0bTHREE\x0cfour  five\r\n", "a\xa0b c\u2003d", "Ünï cödé \U0001f600 x² 3", "word " * 3000,
             "don't stop.\n\nNow!! <|endoftext|> a  b   c", "x" * 5000]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "junk") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_words_are_cut_at_six_characters_only():
    want = [len((t or "").encode().split()) for t in ODD_TEXTS]
    assert count_words(pa.array(ODD_TEXTS)).tolist() == want


def test_shingle_sets_are_equal_only_for_equal_sets_of_words():
    sets, at = shingle_sets(pa.array(["a b c d e", "A B c d e", "b a c d e", "a b", "a b a b a b a", "", None]), 4)
    sets = [sets[i:j].tolist() for i, j in zip(at[:-1], at[1:])]
    assert sets[0] == sets[1] and not set(sets[0]) & set(sets[2])
    assert [len(s) for s in sets] == [2, 2, 2, 1, 2, 0, 0]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_give_back_every_id(spark, scratch, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    texts = [*ODD_TEXTS, "many words here " * 30000]  # the last one crosses blocks
    want, start = {}, 0
    for i, t in enumerate(texts):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    tokens.write_tokens(rows(spark, texts), f"{scratch}/t", tokenizer_file, 2)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokens.token_digests(spark, f"{scratch}/t").collect()}
    assert got == {i: w[:3] for i, w in want.items()}
    parts = tokens.read_tokens(spark, f"{scratch}/t").orderBy("doc_id", "block").collect()
    assert len(parts) > len(texts)
    for i, w in want.items():
        assert [x for p in parts if p.doc_id == i for x in p.ids] == w[3]


def test_token_files_of_an_empty_table(spark, tokenizer_file):
    assert tokens.write_and_digest(rows(spark, []), tokenizer_file).collect() == []


def test_language_is_found_in_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_texts_without_letters_is_undetermined(spark):
    train = spark.createDataFrame([("the cat sat on the mat", "en"), ("der hund und die katze", "de"), (None, "fr"), ("xyz", None)], "text string, lang string")
    model = language.fit(train)
    got = [r.lang_pred for r in language.identify(rows(spark, [None, "", "12 %", "the mat", "und die", "\u6f22"]), model).orderBy("doc_id").collect()]
    assert model.languages == ["de", "en"]
    assert got[:5] == ["und", "und", "und", "en", "de"] and got[5] != "und"
    nothing = language.fit(train.where("false"))
    assert [r.lang_pred for r in language.identify(rows(spark, ["the mat"]), nothing).collect()] == ["und"]


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    table = language.suffix_automaton(text, 4)
    inside = {tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    for n in range(1, 5):
        for word in np.ndindex(*[3] * n):
            state, word = 0, tuple(c + 1 for c in word)
            for c in word:
                state = table[state, c]
                if not state:
                    break
            assert bool(state) == (word in inside)


def test_language_tables_take_two_bytes_a_move():
    # No text of this length has an automaton with more states.
    table = language.parsing_table([3] + [4] * (language.LANGUAGE_BYTES - 2) + [5], 6)
    assert table.itemsize == 2
    assert (table & (language.BREAK - 1)).max() < len(table) // 6 <= language.BREAK


def test_language_model_beats_word_frequencies_on_unseen_documents(spark, sf001):
    r = language_model.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > r[1] + 0.05 * abs(r[1])


def test_language_model_probabilities_add_up_to_one(spark):
    docs = rows(spark, ["a b a c", "b a b", None, "c c xa ya"])
    got = language_model.score_documents(rows(spark, ["a", "b", "c", "xa", "ya", "", "new", "zz"]), docs).orderBy("doc_id").collect()
    assert got[5].n_tokens == 1 and got[6].n_known == 1 and got[0].train_tokens == 15
    probabilities = language_model.train(np.array([[5.0, 1, 0], [2, 7, 1], [0, 3, 3]]))
    assert np.allclose(np.exp(probabilities).sum(axis=1), 1)
    assert language_model.score_documents(docs, docs.where("false")).count() == 4


# The chats below are made up for the tests.
def chats(spark, turns):
    data = [(c, i, r, t, "x") for c, roles in enumerate(turns) for i, (r, t) in enumerate(roles)]
    return chat.format_chats(spark.createDataFrame(data, "conv_id long, turn long, role string, text string, part string")).orderBy("conv_id", "part").collect()


def test_legal_chats_stay_and_others_are_repaired(spark):
    u, a, s = ("user", "hi"), ("assistant", "yo"), ("system", "be nice")
    got = chats(spark, [[s, u, a], [u, ("user", "there"), a], [u], [a], [(None, "q"), a]])
    assert [(r.merged, r.relabelled, r.inserted, r.cost) for r in got] == [(0, 0, 0, 0), (1, 0, 0, 1), (0, 0, 1, 3), (0, 0, 1, 3), (0, 1, 0, 0.5)]
    assert got[1].text == "<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"


def test_repair_costs_no_more_than_any_other_and_parts_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(3)
    turns = [[(str(rng.choice(chat.ROLES)), f"t{i}") for i in range(n)] for n in (1, 2, 5, 9, 9, 9)]
    whole = chats(spark, turns)
    for r, roles in zip(whole, turns):
        table = chat.costs([x for x, _ in roles])
        assert r.cost == min(table[0, e] + chat.INSERT * len(chat.INSERTIONS[e, chat.LAST]) for e in (1, 2, 3))
    monkeypatch.setattr(chat, "PART_TURNS", 2)
    parts = chats(spark, turns)
    assert len(parts) > len(whole)
    for c, r in enumerate(whole):
        assert sum(p.cost for p in parts if p.conv_id == c) == r.cost


def test_chats_with_null_columns_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    odd = spark.createDataFrame([(None, None, None, None), (1, None, "user", None), (1, 0, "tool", "x"), (1, 0, "tool", "x")], schema)
    assert sorted(r.n_turns for r in chat.format_chats(odd).collect()) == [1, 1, 1]
    assert chat.format_chats(odd.where("false")).count() == 0

"""Held-out accuracy of the language and toxicity models, and exact token counts of prefixes."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from encore.llm import language, tokens, toxicity


def test_languages_of_held_out_documents(spark, sf001):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in language.identify_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.98 * len(held) > 0


def test_texts_without_letters_are_undetermined(spark):
    texts = [None, "", "12 !", "½ ²", "Ⅷ", "①", "the", "① the", "ª"]
    found = language.predict_language(spark.createDataFrame([(t,) for t in texts], "text string"), {"en": " the and ", "fr": " le la "}).collect()
    assert [r.lang_pred == "und" for r in found] == [True] * 6 + [False] * 3 and found[6].lang_pred == "en"
    assert language.predict_language(spark.createDataFrame([("the",)], "text string"), {}).first().lang_pred == "und"


def test_prediction_equals_a_plain_parse(spark, sf001):
    learned = {"a": " the cat sat on the mat and the hat ", "b": " le chat est sur la table et le mur "}
    docs = spark.read.parquet(f"{sf001}/documents.parquet")

    def phrases(text, known):
        count, start = 0, 0
        while start < len(text):
            end = start + 1
            while end <= len(text) and text[start:end] in known:
                end += 1
            start, count = max(end - 1, start + 1), count + 1
        return count

    for r in language.predict_language(docs, learned).collect():
        text = "".join(c if c.isalpha() else " " for c in (r.text or "").lower())
        text = f" {' '.join(text.split())} "
        parts = [text[i:i + language.STRETCH] for i in range(0, len(text), language.STRETCH)]
        costs = {k: sum(phrases(part, v) for part in parts) * math.log2(len(v) + 2) for k, v in learned.items()}
        assert r.lang_pred == (min(sorted(costs), key=costs.get) if text.strip() else "und")


def test_missing_languages_are_filled(spark):
    rows = [(1, None, None, 7), (2, "", "en", 7), (3, "12 !", None, 7), (4, "le chat", None, 7), (5, "the cat", None, 7), (5, "the cat", None, 7)]
    labelled = [(6, "the cat sat on the mat", "en", 7), (7, "le chat est sur la table", "fr", 7), (8, "the end", "xx", 7)]
    schema = "doc_id long, text string, lang string, lang_pred int"
    found = language.fill_language(spark.createDataFrame(rows + labelled[:2], schema))
    assert sorted(map(tuple, found.collect())) == [(4, "le chat", "fr", 7), *[(5, "the cat", "en", 7)] * 2, *labelled[:2]]
    assert sorted(map(tuple, language.fill_language(spark.createDataFrame(rows, schema).filter("doc_id != 2")).collect())) == [rows[3], *rows[4:]]
    assert language.fill_language(spark.createDataFrame([], schema)).isEmpty()


def test_languages_with_few_different_texts_are_learned(spark):
    rows = [(f"l{i}", f"word {chr(97 + i)}") for i in range(12)] * 50
    learned = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"), chars=5)
    assert learned == dict(rows)


def test_automaton_takes_longest_known_strings():
    known = language.Models({"en": "banana bread"})
    texts = ["anana", "banana bread", "Bread!  banana", "xbanx", "½", ""]
    assert known.phrases(texts).ravel().tolist() == [2, 1, 2, 5, 0, 0]


def test_models_take_few_bytes_for_each_learned_character():
    pick = random.Random(1)
    text = "".join(pick.choice("aeiou nrst") for _ in range(20_000))
    known = language.Models({"aa": text, "bb": text[::-1]})
    arrays = [v for k, v in vars(known).items() if isinstance(v, np.ndarray) and k != "codes"]
    assert sum(a.nbytes for a in arrays) < 40 * 2 * len(text)


def test_toxicity_of_unseen_labels(spark):
    root = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "1 - quality as low_quality", "toxic")
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id").filter("doc_id % 4 != 0"))
    toxic = {r.doc_id: r.toxic for r in labels.filter("doc_id % 4 = 0").collect()}
    found = {r.doc_id: r.toxic for r in toxicity.predict_toxicity(docs, model).collect()}
    assert sum(found[i] == bool(t) for i, t in toxic.items()) >= 0.98 * len(toxic)


def test_toxicity_of_odd_rows(spark):
    schema = "doc_id long, text string, low_quality int, toxic int"
    # made-up labels; one text stands for many rows
    rows = [(i, f"kind words {chr(97 + i % 26)}", 0, 0) for i in range(60)] + [(i, f"vile slur {chr(97 + i % 26)}", 0, 1) for i in range(60)]
    labelled = spark.createDataFrame(rows + [(3, None, 1, 1), (4, "", None, 1)] + [(9, "kind words only", 0, 0)] * 200, schema)
    docs = spark.createDataFrame([(1, "kind", 0, 0), (1, "kind", 0, 0), (2, "vile", 0, 0), (3, None, 0, 0), (None, "vile " * 9000, 0, 0)], schema)
    model, again = toxicity.fit_toxicity(labelled), toxicity.fit_toxicity(labelled.repartition(3))
    found = toxicity.predict_toxicity(docs.withColumn("p_toxic", F.lit(1)), model).collect()
    assert Counter((r.doc_id, r.toxic) for r in found if r.doc_id != 3) == {(1, False): 2, (2, True): 1, (None, True): 1} and len(found) == 5
    assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(model["models"], again["models"]))
    assert toxicity.predict_toxicity(docs, toxicity.fit_toxicity(labelled.limit(0))).filter("toxic").isEmpty()


def test_token_counts_of_documents_equal_the_tokenizer(spark, sf001):
    library = tokens.coder(tokens.default_tokenizer()).library
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    found = tokens.count_corpus_tokens(spark, sf001).collect()
    for r, encoded in zip(found, library.encode_batch([texts[r.doc_id] for r in found], add_special_tokens=False)):
        n = len(encoded.ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 512)
    assert len(found) == len(texts)


def test_prefix_counts_equal_the_tokenizer():
    bpe, pick = tokens.coder(tokens.default_tokenizer()), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'re", "'ll", "é", "1", "***", "word", " Foo", "\xa0", "<|endoftext|>", "tion", "’", "\U0001f600",
             "слово", "λό", "漢字", "。", "\u3000", "\u2003", "\x1f", "\u0558", "\u0301", "\ua7ce", "<|endof", "٣", "a" * 3]
    for _ in range(400):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))
        want = [len(bpe.library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert bpe.prefix_counts(text) == want
        for budget in (1, 3, 6):
            assert bpe.measure(text, budget) == (want[-1], max(n for n, count in enumerate(want) if count <= budget))

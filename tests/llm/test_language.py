import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm.language import identify_languages, train, with_language


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang")
    got = identify_languages(spark, folder).join(docs, "doc_id")
    assert got.count() == docs.count()
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.95 and 0 <= right[1] and right[2] <= 1


def test_words_then_letters_then_undetermined(spark):
    # Made-up sentences in two languages.
    rows = [(1, "the cat sat on the mat with the hat", "en"), (2, "der hund und die katze über straße", "de"), (3, "the dog", None)] * 3
    model = train(spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, text string, lang string"))
    texts = [None, "", "123 ?!", "THE HAT", "straßen", "the " * 50_000, "漢字"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in with_language(docs, model).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in (3, 4, 5)] == ["en", "de", "en"]
    assert got[6][0] in ("en", "de") and got[5][1] > 0.99


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(empty)
    assert with_language(empty, model).count() == 0
    assert with_language(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_same_answers_as_word_by_word(spark):
    """Made-up texts in languages with awkward names; frequencies and back-off are worked out again from the rule."""
    texts = {"word": "the cat sat on the mat and the hat", "a`b": "der hund und die katze und der hut", "_all": "le chat et le chien et la porte"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate([*texts.items()] * 2 + [("word", "the end")])]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    grams = lambda w, n: [w[i:i + n] for i in range(len(w) - n + 1)] if n == 1 else [f"<{w}>"[i:i + n] for i in range(len(w) + 3 - n)]
    langs = sorted(texts)
    words = {lang: Counter(w for _, t, x in rows if x == lang for w in t.split()) for lang in langs}
    pieces = {lang: Counter({}) for lang in langs}
    for lang in langs:
        for w, n in words[lang].items():
            for size in range(1, 5):
                for g in grams(w, size):
                    pieces[lang][g] += n
    frequency = lambda counts, x, lang: math.log((counts[lang][x] + 0.5) / (sum(counts[lang].values()) + 0.5 * len(set().union(*counts.values()))))

    def score(text):
        total = {lang: math.log(sum(x == lang for _, _, x in rows) / len(rows)) for lang in langs}
        for w in re.findall(r"[^\W\d_]+", text.lower()):
            for lang in langs:
                if any(w in words[x] for x in langs):
                    total[lang] += frequency(words, w, lang)
                    continue
                known = next(([g for g in grams(w, n) if any(g in pieces[x] for x in langs)] for n in (4, 3, 2, 1)
                              if any(g in pieces[x] for x in langs for g in grams(w, n))), [])
                total[lang] += sum(frequency(pieces, g, lang) for g in known) / max(len(known), 1)
        best = max(total, key=total.get)
        return best, 1 / sum(math.exp(v - total[best]) for v in total.values())

    probes = ["the cat", "hunde katzen", "chats et portes", "xyz the", "Hut, hat; hot!", "q", "le the der", "mat-katze"]
    got = with_language(spark.createDataFrame([(p,) for p in probes], "text string"), model).collect()
    for row in got:
        lang, sure = score(row.text)
        assert row.lang_pred == lang and math.isclose(row.score, sure, rel_tol=1e-6), row


def test_rare_languages_are_learned(spark):
    rows = [(i, "common words here" if i % 500 else "selten wort", "en" if i % 500 else "de") for i in range(5000)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), training_docs=50)
    assert model.languages == ["de", "en"] and "selten" in model.words and math.isclose(math.exp(model.prior[0]), 0.002)

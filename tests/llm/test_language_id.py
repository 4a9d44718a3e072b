import numpy as np

from metrolake.llm import language_id
from metrolake.llm.draws import uniform

WORDS = {"en": "the house with many windows stands near that river and which they would have thought",
         "de": "das schöne Haus steht nicht weit vom Fluß und zwischen den Bäumen möchte ich schlafen",
         "fr": "la maison près de la rivière était très belle où nous avons déjà mangé quelques pommes"}


def texts(n, seed):
    """Made-up sentences of random words in three languages."""
    random, rows = np.random.default_rng(seed), []
    for i in range(n):
        lang = list(WORDS)[i % 3]
        rows.append((i, " ".join(random.choice(WORDS[lang].split(), 12)), lang))
    return rows


def test_learns_languages_and_scores_unseen_texts(spark):
    model = language_id.train(spark.createDataFrame(texts(240, 0) + [(999, None, "en"), (998, "??", None)], "id long, text string, lang string"))
    unseen = spark.createDataFrame(texts(90, 1), "id long, text string, lang string")
    rows = unseen.select("lang", language_id.predicted_language(model, "text").alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in rows) >= 88
    assert all(0 <= r.found.score <= 1 for r in rows)
    assert np.count_nonzero(model.weights.any(axis=1)) < 5000  # the penalty leaves few weights


def test_texts_without_letters_are_unknown(spark):
    model = language_id.train(spark.createDataFrame(texts(60, 0), "id long, text string, lang string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 !? %%",), ("x" * 300_000,)], "text string")
    found = [r[0] for r in odd.select(language_id.predicted_language(model, "text")).collect()]
    assert [f.lang for f in found[:3]] == ["und"] * 3 and [f.score for f in found[:3]] == [0.0] * 3
    assert found[3].lang in WORDS


def test_no_labelled_rows_or_one_language(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language_id.train(empty).predict("hello") == ("und", 0.0)
    one = language_id.train(spark.createDataFrame([("some words", "en")] * 5, "text string, lang string"))
    assert one.predict("other words")[0] == "en"


def test_all_letters_count_and_case_does_not():
    buckets, counts = language_id.char_ngrams("Ab-aB")
    # " ab ab " without the first blank: 6 single letters, 5 pairs, 4 triples.
    assert counts.sum() == 6 + 5 + 4
    assert np.array_equal(buckets, language_id.char_ngrams("aB...AB")[0])


def test_copies_of_one_text_do_not_crowd_out_the_others(spark):
    # A text that the sample draws, so that its copies could fill the sample.
    copied = spark.sql("""select text from (select 'the house ' || id as text from range(2000))
                          where pmod(xxhash64(text, 'language sample'), 1000000) < 30000""").first()[0]
    rows = [(-1, copied, "en")] * 3000 + texts(240, 0)
    docs = spark.createDataFrame(rows, "id long, text string, lang string").coalesce(1)
    model = language_id.train(docs, rows_per_language=100)
    assert all(model.predict(text)[0] == lang for _, text, lang in texts(30, 1) if lang != "en")


def test_shares_are_fine_enough_for_any_corpus(spark):
    rows = spark.range(40_000_000)
    assert 10 < rows.where(uniform("id", salt="x") < 1e-6).count() < 90  # 40 are expected
    assert 0 < rows.where(uniform("id", salt="x") < 1.5e-7).count() < 20


def test_texts_without_letters_teach_nothing(spark):
    rows = spark.createDataFrame([("123", "en"), ("456", "de"), ("?!", "de")], "text string, lang string")
    model = language_id.train(rows)
    assert model.languages == [] and model.predict("some words") == ("und", 0.0)

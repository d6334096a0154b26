"""Hand-computed cases for the operators: thresholds, nulls, ties, Unicode,
empty input. All review texts and names here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import cleaning as cl
from reviewlens.operators import insights as ins
from reviewlens.operators import sentiment as se
from reviewlens.operators import summary as sm
from reviewlens.operators import terms as tm
from reviewlens.operators import warehouse as wh

RAW = ("reviewId string, content string, score double, at timestamp_ntz, app_name string, "
       "app_id string, ingest_seq long")


def lexicon(spark):
    return spark.createDataFrame(
        [("good", 0.5, None, "sentiment"), ("bad", -0.4, None, "sentiment"),
         ("very", None, 1.3, "intensifier"), ("not", None, None, "negation"),
         ("like", 0.2, None, "sentiment")],
        "word string, polarity double, intensity double, kind string")


def test_dedupe_keeps_lowest_seq_per_app(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([
        ("r1", "late copy", 1.0, t, "A", "a", 5),
        ("r1", "first", 2.0, t, "A", "a", 2),
        ("r1", "other app", 3.0, t, "B", "b", 9),
        (None, "null id 1", 4.0, t, "A", "a", 7),
        (None, "null id 2", 4.0, t, "A", "a", 3),
    ], RAW)
    got = {(r.app_id, r.reviewId): r.content for r in cl.dedupe_reviews(df).collect()}
    assert got == {("a", "r1"): "first", ("b", "r1"): "other app", ("a", None): "null id 2"}


def test_fill_and_strip(spark):
    df = spark.createDataFrame([(None, None), ("\t a  b \n", 4.7), ("　 x ", -1.5)],
                               "content string, score double")
    rows = cl.strip_text(cl.fill_missing(df)).collect()
    assert [(r.content, r.score) for r in rows] == [("", 0), ("a  b", 4), ("x", -1)]


def test_normalize_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 12, 23, 59, 59),), (None,)], "at timestamp_ntz")
    assert [r.at for r in cl.normalize_dates(df).collect()] == [dt.date(2025, 6, 12), None]


def test_coerce_rating(spark):
    df = spark.createDataFrame([("5",), ("4.7",), ("x",), (None,), (" 3",), ("",), ("4.0",), ("-2.9",)],
                               "rating string")
    assert [r.rating for r in cl.coerce_rating(df).collect()] == [5, 4, 0, 0, 3, 0, 4, -2]


def test_two_tokenizers_differ(spark):
    df = spark.createDataFrame([("Don't log-in",)], "t string")
    row = df.select(tx.normalize_text("t").alias("n"), tx.keyword_tokens("t").alias("k")).first()
    assert row.n == "don t log in"
    assert row.k == ["dont", "login"]


def test_ethiopic_text(spark):
    # Made-up Ethiopic words: three letters, two letters.
    df = spark.createDataFrame([("ሰላም ስለ",)], "t string")
    row = df.select(tx.normalize_text("t").alias("n"), tx.keyword_tokens("t").alias("k")).first()
    assert row.n.strip() == ""
    assert row.k == ["ሰላም"]


def test_lexicon_examples(spark):
    df = spark.createDataFrame([("not good",), ("Very good!",), ("don't like",), ("nothing here",),
                                (None,), ("not very bad",), ("good bad",)], "content string")
    got = [round(r.polarity, 6) for r in se.lexicon_polarity(df, lexicon(spark)).collect()]
    assert got == [-0.25, 0.65, 0.2, 0.0, 0.0, 0.26, 0.05]


def test_polarity_cohort_bounds(spark):
    df = spark.createDataFrame([(0.2,), (-0.2,), (0.21,), (-0.21,)], "polarity double")
    assert [r.cohort for r in se.polarity_cohorts(df).collect()] == [
        "neutral", "neutral", "positive", "negative"]


def test_signed_sentiment(spark):
    df = spark.createDataFrame([("POSITIVE", 0.9), ("NEGATIVE", 0.7)], "sentiment_label string, confidence double")
    assert [r.sentiment_score for r in se.signed_sentiment(df).collect()] == [0.9, -0.7]


def test_sentiment_summary_example(spark):
    df = spark.createDataFrame(
        [("B", 5, 0.9, "POSITIVE"), ("B", 5, -0.7, "NEGATIVE"), ("C", 1, 0.6, "POSITIVE"),
         (None, 1, 0.6, "POSITIVE"), ("C", 2, None, None)],
        "bank string, rating int, sentiment_score double, sentiment_label string")
    rows = {(r.bank, r.rating): r for r in sm.sentiment_summary(df).collect()}
    b = rows[("B", 5)]
    assert (b.review_count, round(b.mean_sentiment, 6), round(b.std_sentiment, 6),
            b.min_sentiment, b.max_sentiment, b.percent_positive) == (2, 0.1, 1.131371, -0.7, 0.9, 50.0)
    assert rows[("C", 1)].std_sentiment is None
    assert rows[("C", 2)].review_count == 0 and rows[("C", 2)].percent_positive == 0.0
    assert all(k[0] is not None for k in rows)


def test_box_stats_example(spark):
    df = spark.createDataFrame([("B", float(x)) for x in (1, 2, 4, 8)], "bank string, sentiment_score double")
    r = sm.sentiment_box_stats(df).first()
    assert (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (
        4, 1.75, 3.0, 5.0, 1.0, 8.0, 0)


def test_box_stats_outliers_and_many_partitions(spark):
    values = [float(x) for x in range(1, 21)] + [100.0, -50.0]
    df = spark.createDataFrame([("B", v) for v in values] + [("C", 1.0)], "bank string, sentiment_score double")
    rows = {r.bank: r for r in sm.sentiment_box_stats(df, range_partitions=5).collect()}
    b = rows["B"]
    assert (b.n, b.q1, b.median, b.q3) == (22, 5.25, 10.5, 15.75)
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (1.0, 20.0, 2)
    c = rows["C"]
    assert (c.n, c.q1, c.median, c.q3, c.outliers) == (1, 1.0, 1.0, 1.0, 0)


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, ["aaa", "bbb"]), (2, ["aaa"])], "k long, terms array<string>")
    vocab = tm.vocabulary(docs, 100)
    got = {(r.k, r.term): round(r.weight, 6) for r in tm.tfidf_weights(docs, vocab, ["k"]).collect()}
    assert got == {(1, "aaa"): 0.579739, (1, "bbb"): 0.814802, (2, "aaa"): 1.0}


def test_ngram_terms_and_ties(spark):
    docs = spark.createDataFrame([(1, ["bbb", "aaa", "bbb"])], "k long, tokens array<string>")
    terms = tm.with_terms(docs)
    assert terms.first().terms == ["bbb", "aaa", "bbb", "bbb aaa", "aaa bbb"]
    vocab = [(r.rank, r.term) for r in tm.vocabulary(terms, 3).orderBy("rank").collect()]
    assert vocab == [(1, "bbb"), (2, "aaa"), (3, "aaa bbb")]


def test_drop_empty_text_fails_when_nothing_left(spark):
    df = spark.createDataFrame([("",), ("",)], "cleaned_text string")
    with pytest.raises(ValueError):
        tm.drop_empty_text(df)


def test_recommendation_rules(spark):
    rules = spark.createDataFrame(
        [(1, "pain_point", "slow", "Speed it up."), (1, "pain_point", "lag", "Speed it up."),
         (4, "driver", "easy", "Keep it simple.")],
        "rule_id long, cohort string, word string, message string")
    best = spark.createDataFrame([("Bank A", 0.5)], "bank string, mean_sentiment double")
    top = spark.createDataFrame([("pain_point", 1, "slow", 9), ("pain_point", 2, "lag", 8)],
                                "cohort string, rank int, word string, mentions long")
    lines = [(r.line, r.rule_id, r.bank) for r in ins.recommendations(top, rules, best).orderBy("line").collect()]
    assert lines == [(1, 1, None), (2, None, "Bank A")]
    # "easy" at rank 11 is not among the top ten, so rule 4 does not fire.
    top11 = spark.createDataFrame([("driver", 11, "easy", 1)], "cohort string, rank int, word string, mentions long")
    top10 = top11.filter("rank <= 10")
    assert ins.recommendations(top10, rules, best).count() == 1


def test_bias_flags_exact_thresholds_and_missing_rows(spark):
    # Four reviews: one-star share exactly 0.4 is impossible with 4, so use 5.
    rows = [(1, "NEGATIVE", "x" * 50), (1, "NEGATIVE", "x" * 50), (5, "NEGATIVE", "x" * 50),
            (5, "POSITIVE", "x" * 50), (4, "POSITIVE", "x" * 50)]
    df = spark.createDataFrame(rows, "rating int, sentiment_label string, review_text string")
    flags = {r.check: (r.metric, r.flagged) for r in sm.bias_flags(df).collect()}
    assert flags == {"one_star_share": (0.4, False), "negative_share": (0.6, False),
                     "mean_review_length": (50.0, False)}
    none = spark.createDataFrame([(5, "POSITIVE", "fine")], "rating int, sentiment_label string, review_text string")
    flags = {r.check: (r.metric, r.flagged) for r in sm.bias_flags(none).collect()}
    assert flags["one_star_share"] == (0.0, False) and flags["negative_share"] == (0.0, False)
    assert flags["mean_review_length"] == (4.0, True)


def test_upsert_banks_is_stable(spark):
    t = dt.datetime(2024, 1, 1)
    banks = spark.createDataFrame([(3, "Old Bank", None, None, t, None), (7, "AMBER BANK", None, None, t, t)],
                                  "id long, name string, country string, website string, "
                                  "created_at timestamp_ntz, updated_at timestamp_ntz")
    reviews = spark.createDataFrame([("Zeta Bank",), ("Amber Bank",), ("Old Bank",), (None,)], "bank string")
    load = dt.datetime(2026, 1, 1)
    once = wh.upsert_banks(banks, reviews, load)
    got = {r.name: r.id for r in once.collect()}
    assert got == {"Old Bank": 3, "AMBER BANK": 7, "Amber Bank": 8, "Zeta Bank": 9}
    twice = wh.upsert_banks(once, reviews, load)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_load_units_reject_whole_files(spark):
    df = spark.createDataFrame(
        [("f1", "B", "ok", "POSITIVE", "s"), ("f1", None, "ok", "POSITIVE", "s"),
         ("f2", "B", "ok", "NEGATIVE", "s"), ("f3", "B", "ok", "X" * 21, "s")],
        "file_name string, bank string, review_text string, sentiment_label string, source string")
    accepted, rejected = wh.split_load_units(df)
    assert {r.file_name for r in accepted.collect()} == {"f2"}
    assert {r.file_name for r in rejected.collect()} == {"f1", "f3"}


def test_latest_reviews_ranks_copies_separately(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("r1", "x", 1.0, t, "A", "a", 1), ("r1", "x", 1.0, t, "A", "a", 1),
                                ("r2", "y", 1.0, t + dt.timedelta(days=1), "A", "a", 2)], RAW)
    got = [(r.rank, r.reviewId) for r in cl.latest_reviews(df, 2).orderBy("rank").collect()]
    assert got == [(1, "r2"), (2, "r1")]


def test_file_slug_and_bank_from_filename(spark):
    df = spark.createDataFrame([(None, "Marlowe_Finch_Bank_reviews_20250101_000000.csv"),
                                (None, "Añil_Bank_reviews.csv"), (None, "odd.csv"),
                                ("Kept", "x_reviews.csv")], "bank string, file_name string")
    assert [r.bank for r in cl.bank_from_filename(df).collect()] == [
        "Marlowe_Finch_Bank", "Añil_Bank", "odd.csv", "Kept"]
    names = spark.createDataFrame([("Marlowe & Finch  Bank",), ("Añil S.C.",)], "n string")
    assert [r.s for r in names.select(tx.file_slug("n").alias("s")).collect()] == [
        "Marlowe___Finch__Bank", "Añil_S_C_"]


def test_same_result_after_repartition(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(f"r{i % 7}", f"text {i}", float(i % 5), t, "A", f"a{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, RAW)
    a = sorted(map(tuple, cl.dedupe_reviews(df).collect()))
    b = sorted(map(tuple, cl.dedupe_reviews(df.repartition(13)).collect()))
    assert a == b


def test_default_plans_use_no_python_udf(spark):
    df = spark.createDataFrame([("good app",)], "review_text string")
    plan = se.score_reviews(df, lexicon(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_word_weights(spark):
    top = spark.createDataFrame([("driver", 1, "easy", 10), ("driver", 2, "fast", 5), ("pain_point", 1, "lag", 4)],
                                "cohort string, rank int, word string, mentions long")
    got = {(r.cohort, r.word): r.weight for r in ins.word_weights(top).collect()}
    assert got == {("driver", "easy"): 1.0, ("driver", "fast"): 0.5, ("pain_point", "lag"): 1.0}


def test_review_counts_total_row(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",)], "app_name string")
    got = {r.app_name: r.reviews for r in sm.review_counts(df).collect()}
    assert got == {"A": 2, "B": 1, None: 3}


def test_combine_reviews_aligns_by_name(spark):
    a = spark.createDataFrame([("B", "5")], "bank string, rating string")
    b = spark.createDataFrame([(4, "B", 0.5)], "rating int, bank string, sentiment_score double")
    rows = cl.combine_reviews(a, b).select("bank", "rating", "sentiment_score").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("B", "5", None), ("B", "4", 0.5)], key=str)


def test_keyword_counts_repeat_within_review(spark):
    df = spark.createDataFrame([("login login fails",), (None,)], "review_text string")
    got = {r.word: r.mentions for r in sm.word_counts(df).collect()}
    assert got == {"login": 2, "fails": 1}


def test_best_bank_tie_goes_to_smallest_name(spark):
    df = spark.createDataFrame([("Beta", 0.5), ("Alpha", 0.5), ("Gamma", None)], "bank string, sentiment_score double")
    assert sm.best_bank(df).first().bank == "Alpha"


def test_empty_stop_word_table_keeps_tokens(spark):
    stops = spark.createDataFrame([], "word string")
    df = spark.createDataFrame([("the cat sat",)], "content string")
    assert tm.content_tokens(df, stops).first().tokens == ["the", "cat", "sat"]


def test_strip_keeps_inner_runs(spark):
    df = spark.createDataFrame([("  a \t b  ",)], "c string")
    assert df.select(tx.strip_ws("c").alias("s")).first().s == "a \t b"


def test_approx_top_words_small(spark):
    df = spark.createDataFrame([("alpha alpha beta",), ("alpha gamma",)], "review_text string")
    got = {r.word: r.mentions_estimate for r in sm.approx_top_words(df, 2).collect()}
    assert got == {"alpha": 3, "beta": 1} or got == {"alpha": 3, "gamma": 1}


def test_split_ws_drops_empty(spark):
    df = spark.createDataFrame([(" a  b\n",)], "c string")
    assert df.select(tx.split_ws("c").alias("t")).first().t == ["a", "b"]


def test_classify_with_model_batches(spark):
    df = spark.createDataFrame([(f"text {i}",) for i in range(70)], "review_text string")

    def load():
        def model(texts):
            assert len(texts) <= 32
            return ["POSITIVE"] * len(texts), [0.75] * len(texts)
        return model

    out = se.classify_with_model(df, load, batch_size=32)
    assert out.filter((F.col("sentiment_label") == "POSITIVE") & (F.col("confidence") == 0.75)).count() == 70


def test_join_scoring_matches_inline_scoring(spark, data_root):
    import os
    base = os.path.join(data_root, "sf0.001")
    lex = spark.read.parquet(os.path.join(base, "lexicon.parquet"))
    texts = spark.read.parquet(os.path.join(base, "store_reviews.parquet")).select("ingest_seq", "content").distinct()
    inline = se.Lexicon(lex).with_polarity(texts, F.col("content"))
    joined = se.Lexicon(lex, by_join=True).with_polarity(texts, F.col("content"))
    a = {r.ingest_seq: round(r.polarity, 9) for r in inline.collect()}
    b = {r.ingest_seq: round(r.polarity, 9) for r in joined.collect()}
    assert a == b


def test_join_lemmas_match_inline_lemmas(spark, data_root):
    import os
    base = os.path.join(data_root, "sf0.001")
    stops = spark.read.parquet(os.path.join(base, "stop_words.parquet"))
    lemmas = spark.read.parquet(os.path.join(base, "lemmas.parquet"))
    texts = spark.read.parquet(os.path.join(base, "store_reviews.parquet")).select("ingest_seq", "content").distinct()
    toks = tm.content_tokens(texts, stops)
    inline = {r.ingest_seq: (r.tokens, r.cleaned_text) for r in tm.lemmatize(toks, lemmas).collect()}
    joined = {r.ingest_seq: (r.tokens, r.cleaned_text)
              for r in tm.lemmatize(toks, lemmas, by_join=True).collect()}
    assert inline == joined


def test_join_stop_words_match_inline_stop_words(spark, data_root):
    import os
    base = os.path.join(data_root, "sf0.001")
    stops = spark.read.parquet(os.path.join(base, "stop_words.parquet"))
    texts = spark.read.parquet(os.path.join(base, "store_reviews.parquet")).select("ingest_seq", "content").distinct()
    inline = {r.ingest_seq: r.tokens for r in tm.content_tokens(texts, stops).collect()}
    joined = {r.ingest_seq: r.tokens for r in tm.content_tokens(texts, stops, by_join=True).collect()}
    assert inline == joined


def test_null_polarity_scores_alike_inline_and_by_join(spark):
    lex = spark.createDataFrame([("good", "sentiment", 0.5, None), ("odd", "sentiment", None, None)],
                                "word string, kind string, polarity double, intensity double")
    texts = spark.createDataFrame([("odd",), ("good odd",)], "content string")
    for by_join in (False, True):
        scored = se.Lexicon(lex, by_join=by_join).with_polarity(texts, F.col("content")).collect()
        assert {r.content: r.polarity for r in scored} == {"odd": 0.0, "good odd": 0.5}


def test_model_scoring_leaves_large_integers_alone(spark):
    df = spark.createDataFrame([(9007199254740993, "fine"), (None, None)], "n long, review_text string")
    out = se.classify_with_model(df, lambda: lambda texts: (["POSITIVE"] * len(texts), [0.5] * len(texts)))
    assert {r.n for r in out.collect()} == {9007199254740993, None}

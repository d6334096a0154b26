"""Theme clustering recovers planted topics and fails softly on tiny input.
The review texts are made up for the test."""

from pyspark.sql import functions as F

from reviewlens.operators import terms as tm
from reviewlens.operators import themes as th


def _docs(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, content string")
    stops = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("loans", "loan")], "word string, lemma string")
    return tm.with_terms(tm.clean_text(df, stops, lemmas))


def test_two_disjoint_vocabularies_give_two_pure_themes(spark):
    a = ["login password otp fails", "password login reset otp", "otp login password locked"] * 6
    b = ["loan interest rate high", "interest loan rate monthly", "loans rate interest approval"] * 6
    docs = _docs(spark, a + b)
    model, feats = th.fit_themes(docs, k=2, max_features=500, seed=42)
    themed = th.assign_themes(model, feats).select("doc_id", "theme").collect()
    first = {r.theme for r in themed if r.doc_id < len(a)}
    second = {r.theme for r in themed if r.doc_id >= len(a)}
    assert len(first) == 1 and len(second) == 1 and first != second
    terms = th.theme_terms(spark, model, 3).collect()
    by_theme = {}
    for r in terms:
        by_theme.setdefault(r.theme, set()).add(r.term)
    assert any({"login", "password", "otp"} & s for s in by_theme.values())
    assert any({"loan", "interest", "rate"} & s for s in by_theme.values())


def test_fewer_documents_than_k_gives_no_theme(spark):
    docs = _docs(spark, ["login password fails", "loan interest rate"])
    model, feats = th.fit_themes(docs, k=5)
    out = th.assign_themes(model, feats)
    assert out.filter(F.col("theme").isNotNull()).count() == 0
    assert out.count() == 2
    assert th.theme_terms(spark, model).count() == 0


def test_every_document_gets_its_nearest_centroid(spark):
    import numpy as np
    a = ["card blocked atm", "atm card stuck", "card atm cash"] * 4
    b = ["transfer failed money", "money transfer slow", "transfer money fee"] * 4
    c = ["app update crash", "update crash screen", "crash app update"] * 4
    docs = _docs(spark, a + b + c)
    model, feats = th.fit_themes(docs, k=3, max_features=50, seed=7)
    centers = model.kmeans.clusterCenters()
    for r in model.kmeans.transform(feats).collect():
        v = r.features.toArray()
        nearest = int(np.argmin([np.linalg.norm(v - c) for c in centers]))
        assert nearest == r._cluster


def test_new_documents_join_the_nearest_existing_theme(spark):
    docs = _docs(spark, ["login password", "password login reset", "loan interest", "loan rate interest", "reset password", "interest rate loans",
                         "unknown words"]).withColumn("review_id", F.concat(F.lit("r"), "doc_id"))
    themes = spark.createDataFrame([("r0", 7), ("r1", 7), ("r2", 3), ("r3", 3), ("gone", 9)], "review_id string, theme int")
    found = {r.doc_id: (r.theme, r.distance) for r in th.nearest_themes(docs, themes).collect()}
    assert {doc: theme for doc, (theme, _) in found.items() if doc < 6} == {4: 7, 5: 3}
    assert found.keys() == {4, 5, 6} and all(0 < distance <= 2 for _, distance in found.values())
    alone = {r.doc_id: r.theme for r in th.nearest_themes(docs.filter("doc_id <> 6"), themes).collect()}
    assert alone == {4: 7, 5: 3}
    assert {(r.theme, r.distance) for r in th.nearest_themes(docs, themes.limit(0)).collect()} == {(None, None)}

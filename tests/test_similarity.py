"""Text similarity search against brute-force TF-IDF cosine over every pair."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave.operators import similarity as SIM

# made-up term texts and traits; odd rows: empty after normalisation, accents, repeats, no match
DOCS = ["pancreas disease", "pancreatitis", "chronic pancreatitis", "heart disease", "Ålesund heart morphology",
        "serum ferritin level", "ferritin", "blood pressure", "!!!"]
QUERIES = ["Pancreas  disease ", "chronic pancreatitis (adjusted for BMI)", "FERRITIN level in serum", "ålesund heart",
           "zzz qqq", "", "blood pressure", "blood pressure"]


def norm(t: str) -> str:
    return re.sub(r"[^\w]+|_", " ", t.lower()).strip()


def grams(t: str) -> Counter:
    p = f" {t} "
    return Counter(p[i:i + 3] for i in range(max(len(p) - 2, 1)))


def brute(docs, queries, threshold):
    dn = sorted({norm(d) for d in docs if norm(d)})
    df = Counter(g for d in dn for g in grams(d))
    n = len(dn)

    def vec(t):
        w = {g: c * (math.log((1 + n) / (1 + df.get(g, 0))) + 1) for g, c in grams(t).items()}
        s = math.sqrt(sum(x * x for x in w.values()))
        return {g: x / s for g, x in w.items()}

    dv = {d: vec(d) for d in dn}
    out = {}
    for q in {norm(q) for q in queries if norm(q)}:
        qv = vec(q)
        scored = [(round(sum(qv[g] * w for g, w in dv[d].items() if g in qv), 3), d) for d in dn]
        ok = [(s, d) for s, d in scored if s >= threshold]
        if ok:
            s, d = min(ok, key=lambda x: (-x[0], x[1]))
            out[q] = (d, s)
    return out


def best(spark, docs, queries, threshold):
    docs = spark.createDataFrame([(d,) for d in docs], "raw string").select(SIM.normalised_text(F.col("raw")).alias("d"))
    docs = docs.where(F.length("d") > 0).distinct().select("d", F.col("d").alias("text"), F.col("d").alias("rank"))
    qs = spark.createDataFrame([(q,) for q in queries], "raw string").select(SIM.normalised_text(F.col("raw")).alias("q"))
    qs = qs.where(F.length("q") > 0).distinct().select("q", F.col("q").alias("text"))
    return {r.q: (r.d, r.score) for r in SIM.best_matches(qs, docs, threshold).collect()}


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.7, 0.9])
def test_best_matches_equal_brute_force(spark, threshold):
    assert best(spark, DOCS, QUERIES, threshold) == brute(DOCS, QUERIES, threshold)


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_best_matches_equal_brute_force_on_many_alike_texts(spark, threshold):
    # made-up texts of few words, so that most pairs share some; repeated words give different texts of score 1
    words = ["blood", "bone", "density", "level", "of", "serum", "disease", "chronic"]
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(240)]
    texts += ["ab " * 40 + "ab", "ab " * 41 + "ab"]
    docs, queries = texts[::2], texts[1::2] + texts[:40:2]
    assert best(spark, docs, queries, threshold) == brute(docs, queries, threshold)


def test_pairs_to_score_do_not_grow_with_alike_texts(spark):
    # made-up texts of three words each; every query is one of them
    parts = [[f"{a}{b}{c}{end}" for a in "bdfg" for b in "aeiou" for c in "lmn"][:12] for end in ("ura", "osis", "ite")]
    texts = [" ".join(t) for t in itertools.product(*parts)]
    per_query = []
    for n in (200, 1600):
        some = random.Random(5).sample(texts, n)
        docs = spark.createDataFrame([(t, t) for t in some], "d string, text string")
        queries = spark.createDataFrame([(t, t) for t in some[:60]], "q string, text string")
        tf = SIM.term_frequencies(docs, "d", "text")
        idf, unseen = SIM.idf_table(tf, "d")
        vectors = SIM.unit_vectors(tf, idf, "d", unseen)
        q_vectors = SIM.unit_vectors(SIM.term_frequencies(queries, "q", "text"), idf, "q", unseen)
        per_query.append(SIM.candidate_pairs(queries, docs, q_vectors, vectors, 0.6, "q", "d").count() / 60)
    assert all(1 <= pairs < 2 for pairs in per_query)


def test_each_query_passes_on_only_its_best_documents(spark, monkeypatch):
    # queries of frequent 3-grams are dealt to many parts
    monkeypatch.setattr(SIM, "PART_DOCUMENTS", 10)
    # made-up texts of few words, so that each query shares some with most documents
    words = ["blood", "bone", "density", "level", "of", "serum", "disease", "chronic"]
    rng = random.Random(7)
    texts = list(dict.fromkeys(" ".join(rng.choices(words, k=rng.randint(3, 5))) for _ in range(240)))
    docs, queries = sorted(texts[::2]), sorted(texts[1::2])
    d = spark.createDataFrame([(t, t) for t in docs], "d string, text string")
    q = spark.createDataFrame([(t, t) for t in queries], "q string, text string")
    tf = SIM.term_frequencies(d, "d", "text")
    idf, unseen = SIM.idf_table(tf, "d")
    vectors = SIM.unit_vectors(tf, idf, "d", unseen)
    q_vectors = SIM.unit_vectors(SIM.term_frequencies(q, "q", "text"), idf, "q", unseen)
    found = SIM.candidate_pairs(q, d, q_vectors, vectors, 0.4, "q", "d").collect()
    every = spark.createDataFrame([(a, b) for a in queries for b in docs], "q string, d string")
    scores = {(r.q, r.d): r.score for r in SIM.pair_scores(every, q_vectors, vectors, "q", "d").collect()}
    best = {}
    for (a, _), score in scores.items():
        best[a] = max(score, best.get(a, 0))
    wanted = {pair: score for pair, score in scores.items() if score >= max(best[pair[0]] - 0.001, 0.3995)}
    assert {(r.q, r.d): r.score for r in found} == pytest.approx(wanted)


def test_vectors_are_never_broadcast(spark, tmp_path):
    # Spark takes 3-gram rows for as small as the files that the texts come from
    spark.createDataFrame([("heart disease", 1)], "d string, rank int").write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([("heart disease type 2",)], "q string").write.parquet(f"{tmp_path}/queries")
    docs = spark.read.parquet(f"{tmp_path}/docs").selectExpr("d", "d as text", "rank")
    queries = spark.read.parquet(f"{tmp_path}/queries").selectExpr("q", "q as text")
    plan = SIM.best_matches(queries, docs, 0.5)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "gram#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_texts_are_not_sent_through_the_driver_for_each_join(spark):
    texts = spark.createDataFrame([("heart disease", 1), ("liver disease", 2)], "text string, rank int")
    queries, documents = texts.select(F.col("text").alias("q"), "text"), texts.select(F.col("text").alias("d"), "text", "rank")
    best = SIM.best_matches(queries, documents, 0.6)
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.q, r.d) for r in best.collect()) == [("heart disease",) * 2, ("liver disease",) * 2]

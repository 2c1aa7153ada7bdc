"""Choice among terms of the same name, on made-up records."""

from __future__ import annotations

from termweave.plans.equal_terms import choose_terms


def test_earlier_mappings_decide_from_the_record_to_the_trait(spark):
    names = [("Fever", "t1"), ("fever ", "t2"), ("fever", "t3"), ("fever", None), ("cough", "t9"), ("cough", "t9")]
    records = [
        ("own", " FEVER", "a", "x"), ("alike", "fever", "a", "x"), ("null field", "fever", "b", None), ("other", "fever", "c", "x"),
        ("single", "Cough", "a", "x"), ("unknown", "pain", "a", "x"), ("null", None, "a", "x"),
        ("v1", "fever", "a", "x"), ("v2", "fever", "a", "x"), ("v3", "fever", "b", None), ("v4", "Fever", "d", "y"), ("v5", "fever", "d", "y"),
    ]
    earlier = [("own", "t3"), ("v1", "t2"), ("v2", "t2"), ("v3", "t3"), ("v4", "t1"), ("v5", "t1"), ("alike", "t9"), ("single", "t1")]
    chosen = choose_terms(
        spark.createDataFrame(records, "id string, trait string, category string, subcategory string"),
        spark.createDataFrame(names, "text string, IRI string"),
        spark.createDataFrame(earlier, "id string, IRI string"),
    )
    got = {r.id: (r.candidates, r.IRI) for r in chosen.collect()}
    # 'other' has votes for the trait only: t1, t2 and t3 have two each
    assert got == {
        "own": (3, "t3"), "alike": (3, "t2"), "null field": (3, "t3"), "other": (3, "t1"), "single": (1, "t9"),
        "v1": (3, "t2"), "v2": (3, "t2"), "v3": (3, "t3"), "v4": (3, "t1"), "v5": (3, "t1"),
    }
    assert chosen.count() == len(got)


def test_records_with_a_term_of_their_own_are_not_moved_on(spark):
    records = spark.createDataFrame([("r", "fever", "a", "x")], "id string, trait string, category string, subcategory string")
    names = spark.createDataFrame([("fever", "t1")], "text string, IRI string")
    earlier = spark.createDataFrame([("r", "t1")], "id string, IRI string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = choose_terms(records, names, earlier)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "isnull(own#" in plan

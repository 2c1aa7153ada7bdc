"""Labels found by their words in texts, compared through the rarest pair of words."""

from __future__ import annotations

from termweave.operators.search import texts_with_words


def test_labels_meet_only_texts_with_their_rarest_pair_of_words(spark):
    texts = [(i, sorted(["disease", "of", f"organ{i}", "type", f"n{i % 7}"])) for i in range(70)] + [(70, ["of"]), (71, [])]
    labels = [(f"s{i}", sorted(["disease", f"organ{i}", "type"])) for i in range(70)]
    labels += [("one", ["of"]), ("again", ["of"]), ("none", []), ("unknown", ["disease", "organ99"]), ("apart", ["organ1", "organ2"])]
    found = texts_with_words(
        spark.createDataFrame(labels, "Subject string, wanted array<string>"), spark.createDataFrame(texts, "text long, words array<string>")
    )
    expected = {(s, t) for s, wanted in labels for t, words in texts if wanted and set(wanted) <= set(words)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected

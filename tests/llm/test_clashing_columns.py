"""Input columns that share a name with something the operators use inside or return."""

from sellerlake.llm import exact_dedup, host_rules, quality_model


def test_columns_of_the_input_stay_or_are_replaced(spark):
    text = "some words that make a text of more than ten words in all of it"
    rows = [(1, text, "a", "k1", 7, "s1", 3), (2, text, "a", "k2", 8, "s2", 4), (3, None, None, "k3", 9, "s3", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string, bucket int, s string, n_words int")
    unique = {r.doc_id: r for r in exact_dedup.duplicates(docs).collect()}
    assert [(unique[i].key, unique[i].bucket, unique[i].keep_id) for i in (1, 2, 3)] == [("k1", 7, 2), ("k2", 8, 2), ("k3", 9, 3)]

    model = quality_model.RuleEnsemble(-1.0, {"__s.words > 5.0D": 3.0})
    scored = {r.doc_id: r for r in quality_model.score(docs, model).collect()}
    assert [scored[i].s for i in (1, 2, 3)] == ["s1", "s2", "s3"] and scored[1].score > 0.5 > scored[3].score

    measured = {r.doc_id: r for r in host_rules.apply_rules(docs, ["doc_id", "s", "n_words"]).collect()}
    assert (measured[1].n_words, measured[3].n_words, measured[1].s) == (len(text.split()), 0, "s1")

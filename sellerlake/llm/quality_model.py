"""A quality classifier made of rules: tree paths over text statistics, weighted by a lasso.

Shallow trees are grown on labelled documents, and each path through them becomes a rule such as
"few symbols and many distinct words".  An L1-penalised logistic model keeps the useful rules.  The
result is one Spark column expression, so scoring a corpus runs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.shared import stored

#: Labelled documents that the rules are fitted on; more don't make them better.
SAMPLE = 20_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATISTICS = ["chars", "words", "word_length", "upper", "digits", "symbols", "marks", "distinct_words", "lines", "distinct_lines", "stops", "top_word"]


def statistics(text: Column) -> Column:
    """A struct of :data:`STATISTICS` of a text; shares are per character, word or line."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    share = lambda which: (chars - F.length(F.translate(text, which, ""))) / F.greatest(chars, F.lit(1))
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    n_words, n_lines = F.size(words), F.size(lines)
    values = [chars, n_words, chars / F.greatest(n_words, F.lit(1)), share(UPPER), share("0123456789"), share("#*$%&|<>{}[]=_~^\\@"), share("!?:;"),
              F.size(F.array_distinct(words)) / F.greatest(n_words, F.lit(1)), n_lines, F.size(F.array_distinct(lines)) / F.greatest(n_lines, F.lit(1)),
              share(".,"), F.size(F.filter(words, lambda w: F.length(w) <= 3)) / F.greatest(n_words, F.lit(1))]
    return F.struct(*(v.cast("double").alias(n) for v, n in zip(values, STATISTICS)))


def tree_rules(description: str) -> list[str]:
    """Every path of a tree's printed form as a SQL condition over ``__s``, the statistics."""
    path, rules = [], []
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"__s.{STATISTICS[int(step[2])]} {step[3]} {float(step[4])!r}D")]
            rules.append(" AND ".join(p[1] for p in path))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights.  ``intercept`` holds the log-odds when no rule applies."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """The probability of good quality, from the statistics in column ``__s``."""
        terms = [F.when(F.expr(rule), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> RuleEnsemble:
    """Fit the ensemble on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Rows without a label or id are left out.  With no labels, or one class only, the ensemble has no
    rules and scores everything alike.
    """
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).where("label in (0, 1) and id is not null")
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("label", statistics(F.col("text")).alias("__s"))
    rows = stored(rows, "labelled")
    balance = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(balance) < 2:
        return RuleEnsemble(20.0 if 1.0 in balance else -20.0 if balance else 0.0, {})
    assemble = lambda df, columns: VectorAssembler(inputCols=columns, outputCol="features").transform(df)
    trees = RandomForestClassifier(labelCol="label", numTrees=12, maxDepth=3, maxBins=64, featureSubsetStrategy="0.6", seed=7)
    grown = trees.fit(assemble(rows.select("label", "__s.*"), STATISTICS).select("label", "features")).trees
    rules = [*dict.fromkeys(rule for tree in grown for rule in tree_rules(tree.toDebugString))]
    if not rules:
        return RuleEnsemble(0.0, {})
    applied = rows.select("label", *(F.expr(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    model = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=0.001, maxIter=60).fit(assemble(applied, [f"r{i}" for i in range(len(rules))]))
    return RuleEnsemble(float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if w})


def score(docs: DataFrame, model: RuleEnsemble, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text in column ``into``; null counts as empty.

    A column of ``docs`` with that name is replaced.
    """
    return docs.withColumn("__s", statistics(F.col(text))).withColumn(into, model.score()).drop("__s")

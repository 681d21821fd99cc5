"""Finds personal data by weak supervision, in SQL expressions alone.

Patterns propose spans.  Three labelers vote on each for, against or not at all: the
rule of its kind, a gazetteer of known beginnings or endings, and the words before it.
Expectation-maximisation estimates from all votes how reliable the labelers are and how
likely each span is personal; a logistic classifier over votes and shape learns from that.
What satisfies the rule of a base kind stays in any case; the classifier adds spans.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.storage import stored

#: Common given names of the four languages, in alphabetical order.
GIVEN_NAMES = (
    "Alexander Alejandro Alice Andreas Angela Anna Antoine Antonio Barbara Camille Carlos Carmen Catherine Charles Christine Claire Claudia "
    "Daniel David Diego Dorothy Elena Elizabeth Emily Emma Francisco Frank Gabriel Hans Heinrich Helen Isabel James Javier Jennifer Jessica "
    "Johannes John Jose Joseph Juan Julia Julien Karen Katharina Klaus Laura Linda Louis Lucas Luis Manuel Maria Marie Martin Mary Mathieu "
    "Matthew Michael Miguel Nancy Nathalie Nicolas Pablo Patricia Paul Peter Philippe Pierre Richard Robert Rosa Sabine Sarah Sophie Stefan "
    "Susan Thomas Ursula Veronique William Wolfgang").split()
#: Possessive repeats and look-behinds keep matching linear in the text; they match what the plain forms do.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+(] ?)\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{24,}+(?![A-Za-z0-9_+/=-])",
    "person": rf"(?<!\p{{L}})(?:{'|'.join(GIVEN_NAMES)})(?:\x20\p{{Lu}}\.)?\x20\p{{Lu}}\p{{Ll}}++(?!\p{{L}})",
}
BASE = ("email", "ip", "card", "phone")
#: A text without this can't hold the kind.
NEEDS = {"email": "@", "phone": "+", "local_phone": "("}
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "local_phone": r"^\([2-9]",
    "secret": r"^(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|npm_|pypi-|xox[abps]-|[sr]k_(?:live|test)_|SG\.|ya29|eyJ)",
    "person": r"^(?!(?:Paul|Peter|Martin|Frank|Rosa) (?:The|And|Der|Die|Das|Le|La|El|Los)$)",
}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write|from|to)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client)\b",
    "card": r"(?i)\b(?:card|visa|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile)\b",
    "local_phone": r"(?i)\b(?:phone|tel|call|fax|mobile)\b",
    "secret": r"(?i)\b(?:token|key|secret|password|passwd)\b\W*$",
    "person": r"(?i)\b(?:name|contact|dear|mrs?|ms|dr|from|to|author|patient|herr|frau|monsieur|madame|se\u00f1ora?)\b\W*$",
}
AGAINST = r"(?i)\b(?:version|order|isbn|invoice|page|build)\W*$"
BEFORE = 24
VOTES = ("rule", "gazetteer", "context")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    value = lambda d, k: F.when(k % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: value(d.cast("int"), k))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _rule(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(F.substring(part(p), 1, 3).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & ~match.rlike("^[A-Za-z-]+$")
    return F.lit(True)


def _proposed(place: int, kind: str, text: Column) -> Column:
    """The matches of a kind's pattern, each with what lies between it and the one before."""
    pattern = PATTERNS[kind]
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    spans = F.transform(pieces, lambda p, k: F.struct(
        F.lit(place).alias("kind"), k.alias("turn"), F.length(p["gap"]).alias("skip"), p["match"].alias("match"), F.right(p["gap"], F.lit(BEFORE)).alias("before")))
    has = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
    return F.when(has, F.filter(spans, lambda s: s["match"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,turn:int,skip:int,match:string,before:string>>"))


def candidates(docs: DataFrame) -> DataFrame:
    """One row for each span that a pattern proposes, and one without a span for each text that has none.

    Columns: row (of docs), doc_id, kind (its place in PATTERNS), first and last (code points, last exclusive),
    the votes (-1, 0 or 1) and the shape (in quotes, with separators).
    """
    lists = [_proposed(place, kind, F.col("text")) for place, kind in enumerate(PATTERNS)]
    spans = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .select("row", "doc_id", F.explode_outer(F.concat(*lists)).alias("span")).select("row", "doc_id", "span.*"))

    by_kind = lambda one: F.coalesce(*[F.when(F.col("kind") == k, one(kind)) for k, kind in enumerate(PATTERNS)])
    votes = {"rule": by_kind(lambda kind: F.when(_rule(kind, F.col("match")), 1).otherwise(-1)),
             "gazetteer": by_kind(lambda kind: F.when(F.col("match").rlike(GAZETTEER[kind]), 1).otherwise(0 if kind == "secret" else -1)),
             "context": F.when(F.col("before").rlike(AGAINST), -1).otherwise(by_kind(lambda kind: F.when(F.col("before").rlike(CONTEXT[kind]), 1).otherwise(0)))}
    sofar = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spans.withColumn("size", F.length("match")).withColumn("last", F.sum(F.col("skip") + F.col("size")).over(sofar))
            .select("row", "doc_id", "kind", (F.col("last") - F.col("size")).alias("first"), "last",
                    *[v.alias(k) for k, v in votes.items()], F.col("before").rlike("[\"'=]\\s*$").cast("int").alias("quoted"),
                    F.col("match").rlike(r"[0-9][ ().-]+[0-9]").cast("int").alias("separated")))


def label_model(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each pattern of votes is right, by expectation-maximisation.

    Each labeler has its own chance of every vote for right and for wrong spans, each kind its own
    share of right ones; counts says how many spans have the pattern.
    """
    chance = np.clip(0.5 + 0.3 * votes.sum(1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for kind in np.unique(kinds):
            own = kinds == kind
            share = (1 + (counts * chance)[own].sum()) / (2 + counts[own].sum())
            odds[own] = np.log(share / (1 - share))
        for labeler in votes.T:
            for vote in (-1, 0, 1):
                own = labeler == vote
                right = (1 + (counts * chance)[own].sum()) / (3 + (counts * chance).sum())
                wrong = (1 + (counts * (1 - chance))[own].sum()) / (3 + (counts * (1 - chance)).sum())
                odds[own] += np.log(right / wrong)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def logistic(features: np.ndarray, chance: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    share = np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(steps):
        weights -= 2 * (x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - chance)) + 1e-4 * weights)
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of docs(doc_id, text).

    spans is an array of (first, kind, last, base), ordered by its first code point, then by kind in the order
    of PATTERNS; base marks those of a base kind that satisfy its rule.  Null and empty texts
    have none.  Rows that repeat each get their row.  Other columns are ignored.  Only the counts of vote
    patterns reach the driver, whose number the labelers bound.
    """
    found = stored(candidates(docs), "spans")
    shape = [*VOTES, "quoted", "separated"]
    rows = np.array([tuple(r) for r in found.where("kind IS NOT NULL").groupBy("kind", *shape).count().collect()], float).reshape(-1, len(shape) + 2)
    kinds, votes, counts = rows[:, 0], rows[:, 1:4], rows[:, -1]
    weights = logistic(rows[:, 1:-1], label_model(kinds, votes, counts), counts) if len(rows) else np.zeros(len(shape) + 1)
    score = sum((F.col(c) * float(w) for c, w in zip(shape, weights, strict=False)), F.lit(float(weights[-1])))
    base = (F.col("kind") < len(BASE)) & (F.col("rule") == 1)
    # What breaks the rule of its kind, such as a number without a valid check digit, is never personal.
    added = (score > 0) & (F.col("rule") == 1)
    return (found.withColumn("base", base).withColumn("kept", F.coalesce(base | added, F.lit(False)))
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(F.col("kept"), F.struct("first", "kind", "last", "base")))).alias("spans"))
            .drop("row"))


def digest(spans: Column) -> Column:
    """kind:first:last of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in PATTERNS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["first"], s["last"])), ",")

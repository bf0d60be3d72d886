"""Rules on the shape of texts, with cut-offs that are safe for good texts.

Each rule rejects texts whose share of something (symbols, capitals, repeated
lines or phrases) lies over a cut-off.  The cut-offs are chosen on labelled
good texts, separately for short and long ones: a cut-off may be used only if
an exact binomial test shows that it rejects no more than an agreed share of
good texts.  Everything here is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

_SPACE = r"[\x20\x09-\x0D]+"
#: Cut-offs of each rule in the order in which they are tested, mildest first.
CUTOFFS = {
    "symbols": (2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "capitals": (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeated_phrases": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    "repeated_lines": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
}
#: Least number of words of each stratum.
STRATA = (0, 150, 400, 1200)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def measure(docs: DataFrame, columns: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``columns`` of every row plus counts over its whole text (NULL: no words).

    Words stand between ASCII white space.  ``word_chars`` are their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the
    lines that hold a word, ``n_dup_lines`` those equal to an earlier one,
    ``n_repeat_words`` the words in three-word phrases that the text has more
    than once, ``n_capitals`` the letters A to Z.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(*columns, value.alias("__text"), F.array_remove(F.split(value, _SPACE), "").alias("__words"),
                      F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"))
    phrases = F.transform("__words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)).alias("hash"), i.alias("at")))
    counted = cut.select(
        *columns, F.size("__words").cast("bigint").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        (F.length("__text") - F.length(F.regexp_replace("__text", r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        (F.length("__text") - F.length(F.regexp_replace("__text", r"[A-Z]+", ""))).cast("bigint").alias("n_capitals"),
        F.sort_array(F.slice(phrases, F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0)))).alias("__phrases"))
    same = F.filter("__phrases", lambda x, i: (x["hash"] == F.get("__phrases", i - 1)["hash"])
                    | (x["hash"] == F.get("__phrases", i + 1)["hash"]))
    places = counted.withColumn("__phrases", F.sort_array(F.transform(same, lambda x: x["at"])))
    # each phrase covers three words, or as many as the next one leaves it
    covered = F.transform("__phrases", lambda x, i: F.least(
        F.lit(3), F.coalesce(F.get("__phrases", i + 1) - x, F.lit(3))))
    return places.withColumn("n_repeat_words", _sum(covered).cast("bigint")).drop("__phrases")


def shares(measured: DataFrame) -> DataFrame:
    """``measured`` with the share that each rule looks at (0 where there are no words) and the stratum."""
    words, lines, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines", "word_chars"))
    return measured.withColumns({
        "symbols": F.col("n_symbols") / words, "capitals": F.col("n_capitals") / chars,
        "repeated_phrases": F.col("n_repeat_words") / words, "repeated_lines": F.col("n_dup_lines") / lines,
        "stratum": sum((F.col("n_words") >= least).cast("int") for least in STRATA[1:])})


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Probability of at most ``k`` hits among ``n`` that each hit with probability ``share``."""
    odds = F.log(F.lit(share / (1 - share)))
    start = F.struct((n * F.log(F.lit(1 - share))).alias("log"), F.lit(0.0).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0).cast("bigint"), k), start, lambda a, i: F.struct(
        (a["log"] + F.log((n - i) / (i + 1.0)) + odds).alias("log"), (a["sum"] + F.exp(a["log"])).alias("sum")))
    return F.when(k >= n * share, F.lit(1.0)).otherwise(total["sum"])


def certify_cutoffs(good: DataFrame, max_false_rejections: float = 0.05, error: float = 0.05,
                    tolerated: float = 0.001) -> DataFrame:
    """``stratum, rule, cutoff``: the cut-offs to use, from :func:`shares` of known good texts.

    With probability ``1 - error`` all rules together reject at most
    ``max_false_rejections`` of the good texts of every stratum.  The share is
    split among the rules; the error among rules and strata.  Within a rule,
    cut-offs are tested mildest first until one fails, which needs no further
    correction.  Of those that pass, the strictest is taken whose share of
    false rejections is at most ``tolerated``, so that single odd or mislabelled
    texts don't loosen a rule, however many labels there are; if none is, the
    strictest of the ones with fewest false rejections.  A stratum with too few
    labels gets no cut-off.
    """
    spark, share = good.sparkSession, max_false_rejections / len(CUTOFFS)
    counts = [F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("place"), F.lit(cutoff).alias("cutoff"),
                       F.count_if(F.col(rule) > cutoff).alias("k"))
              for rule, cutoffs in CUTOFFS.items() for i, cutoff in enumerate(cutoffs)]
    tested = (good.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*counts).alias("tests"))
              .select("stratum", "n", F.inline("tests"))
              .withColumn("passed", binomial_tail(F.col("k"), F.col("n"), share) <= error / len(CUTOFFS) / len(STRATA)))
    excess = F.greatest(F.col("k") - tolerated * F.col("n"), F.lit(0.0)).alias("excess")
    ordered = tested.groupBy("stratum", "rule").agg(F.sort_array(F.collect_list(
        F.struct("place", "passed", excess, "cutoff"))).alias("tests"))  # a dozen tests each
    first = F.coalesce(F.array_min(F.transform(F.filter("tests", lambda t: ~t["passed"]), lambda t: t["place"])), F.lit(99))
    usable = F.transform(F.filter("tests", lambda t: t["place"] < first),
                         lambda t: F.struct(t["excess"].alias("excess"), (-t["place"]).alias("order"), t["cutoff"].alias("cutoff")))
    return ordered.select("stratum", "rule", F.array_min(usable)["cutoff"].alias("cutoff")).where("cutoff is not null")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated phrases.
    ``kept`` is false for those and for texts over a cut-off of their stratum.
    """
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("__limits"))
    broken = F.filter(F.array(*[F.when(F.col(rule) > F.try_element_at("__limits", F.lit(rule)), F.lit(rule))
                                for rule in CUTOFFS]), lambda r: r.isNotNull())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = shares(measured).join(F.broadcast(limits), "stratum", "left")  # a row per stratum
    return judged.withColumns({"base_failed": failed, "broken_rules": broken}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("__limits", "stratum", *CUTOFFS)

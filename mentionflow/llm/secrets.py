"""Secrets in texts: known forms, and strings too random to be language.

A candidate string is scored by the Shannon entropy of a window that slides
over it; counts of the characters in the window change by one on each step.
Hexadecimal and mixed strings have limits of their own, and strings that match
the allow list are passed over.  Everything here is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Known forms in order of precedence: pattern, group whose length counts, its least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
#: Texts without a match here have no secret of that form.
_QUICK = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16}",
}
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
#: Windows whose entropy is taken in one go: reaching a character takes longer the further in it stands.
_STRETCH = 1000
#: Bits per character from which a window counts as random.
LIMITS = {"hexadecimal": 2.9, "mixed": 3.8}
#: Strings that look random but are public: identifiers, placeholders, runs of the alphabet.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i).*(example|placeholder|your[_-]?key|x{6}|0{8}).*",
           r"(?i).*(abcdefgh|01234567|12345678).*")
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def find_all(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the matches of ``pattern``, leftmost first, whose ``group`` has ``least`` characters.

    Positions are code points.  They add up from the lengths of the matches
    and of the texts between them.
    """
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
                         F.split(text, pattern, -1).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))

    def add(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["before"])
        end = begin + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        x["all"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.array_append(a["spans"], span))
                        .otherwise(a["spans"]).alias("spans"))

    return F.aggregate(found, start, add)["spans"]


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest entropy, in bits per character, of any ``window`` neighbouring characters of ``value``."""
    first = F.sequence(F.lit(1), F.greatest(F.length(value) - window + 1, F.lit(1)), F.lit(_STRETCH))
    parts = F.transform(first, lambda at: F.transform(
        F.split(F.substring(value, at, F.lit(_STRETCH + window - 1)), ""), lambda c: F.ascii(c)))
    # each character with the one that leaves the window for it
    pairs = F.transform(parts, lambda part: F.arrays_zip(part.alias("new"), F.slice(
        F.concat(F.array_repeat(F.lit(-1), window), part), F.lit(1), F.size(part)).alias("old")))
    return F.array_max(F.transform(pairs, lambda part: _largest_entropy(part, window)))


def _largest_entropy(pairs: Column, window: int) -> Column:
    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(0.0)

    def step(a: Column, x: Column) -> Column:
        gone = F.when(x["old"] >= 0, F.get(a["counts"], x["old"])).otherwise(0)
        here = F.get(a["counts"], x["new"]) - (x["old"] == x["new"]).cast("int")
        total = a["sum"] - term(gone) + term(gone - 1) - term(here) + term(here + 1)
        counts = F.transform(a["counts"], lambda n, c: n + (c == x["new"]).cast("int") - (c == x["old"]).cast("int"))
        entropy = F.when(a["seen"] + 1 >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(a["most"], entropy).alias("most"),
                        (a["seen"] + 1).alias("seen"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"),
                     F.lit(0).alias("seen"))
    return F.aggregate(pairs, start, step)["most"]


def scan(docs: DataFrame, columns: Sequence[str] = ("doc_id",), text: str = "text",
         allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``columns`` of every row plus the secrets of its whole text.

    ``known`` has the spans of the known forms, ``secrets`` those and the
    random strings (kind ``random``) that overlap none of them; both are
    sorted by start.  A NULL or empty text has none.
    """
    none = F.expr(f"cast(array() as {_SPANS})")
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*columns, value.alias("__text"))
    known = [F.when(F.col("__text").rlike(_QUICK[kind]), find_all(F.col("__text"), pattern, kind, rank, group, least))
             .otherwise(none) for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items())]
    # a candidate needs a digit and a letter, which words of a language lack
    quick = r"(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
    strings = F.when(F.col("__text").rlike(_CANDIDATE.replace(")[", ")" + quick + "[", 1)),
                     find_all(F.col("__text"), _CANDIDATE, "random", len(FORMS))).otherwise(none)
    found = rows.select(*columns, F.sort_array(F.concat(*known)).alias("known"), strings.alias("__strings"))

    def random(s: Column) -> Column:
        text_ = s["value"]
        limit = F.when(text_.rlike("^([0-9a-f]+|[0-9A-F]+)$"), LIMITS["hexadecimal"]).otherwise(LIMITS["mixed"])
        free = ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        mixed = text_.rlike("[0-9]") & text_.rlike("[A-Za-z]")
        for pattern in allowed:
            mixed &= ~text_.rlike(f"^(?:{pattern})$")
        return F.when(free & mixed, window_entropy(text_) >= limit).otherwise(False)

    return found.select(*columns, "known", F.sort_array(F.concat("known", F.filter("__strings", random))).alias("secrets"))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mark``; other columns and rows stay as they are."""
    names = docs.columns
    scanned = scan(docs.withColumn("__kept", F.struct(*names)), ["__kept"], text)
    body = F.col("__kept")[text]
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(a: Column, s: Column) -> Column:
        between = F.substring(body, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        return F.when(s["start"] >= a["at"], F.struct(s["end"].alias("at"), F.concat(a["text"], between, F.lit(mark)).alias("text"))
                      ).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["text"].alias("text")))

    done = F.aggregate("secrets", start, cut)
    clean = F.when(F.size("secrets") == 0, body).otherwise(F.concat(done["text"], F.substring(body, done["at"] + 1, F.length(body))))
    return scanned.select(*[clean.alias(n) if n == text else F.col("__kept")[n].alias(n) for n in names])

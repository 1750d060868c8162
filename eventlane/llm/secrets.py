"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Everything here is column expressions. Assignments, access keys and long hexadecimal runs
are matched by form. Other long strings of letters and digits take three tests: even use of
the alphabet (the sum of squares of the chi-squared statistic), runs of one class of
characters, and correlation of vowels with the next character. Each is measured against
ordinary names, and weighs as much as it tells names from random strings of the likeliest
encoding. Within bands of length, the Benjamini-Hochberg rule decides which strings are no
names, so that few of the strings reported are.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.session import materialize
from eventlane.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"((?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
LEAST_ASSIGNED = 6
# Strings that may be random: long enough for the tests to tell text from noise.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Alphabets by encoding, smallest first; a string has the first that holds it.
ENCODINGS = {"hex": "0123456789abcdef", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="}
CLASSES = ("a-z", "A-Z", "0-9", "+/_=-")
VOWELS = "aeiouAEIOU"
# Identifiers, paths and options in program code, of 20 to 48 characters with digits: the mean
# of each test and its spread, which falls with the root of the length.
# Tests: pairs of equal characters, changes of class, changes between vowel and other.
NAMES = ((0.053, 0.15), (0.303, 0.38), (0.493, 0.62))
# Names among the strings that are reported.
FALSE_DISCOVERIES = 0.05
# Strings of lengths up to these are judged together; longer ones make a last band.
BANDS = (24, 32, 48, 96)
STEPS = 20  # p-values are compared on a grid of so many steps for each power of ten


def _hits(text: Column, pattern: str) -> Column:
    """(start, end, match) of each match: matches and the pieces between them take turns."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>")
                     .alias("out"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["piece"])
        end = start + F.length(x["hit"])
        return F.struct(end.alias("at"), F.concat(s["out"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["hit"].alias("hit")))).alias("out"))

    pairs = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(found)).alias("piece"), found.alias("hit"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pairs, state, step, lambda s: s["out"])).otherwise(
        F.array().cast("array<struct<start:int,end:int,hit:string>>"))


def _above(z: Column) -> Column:
    """The chance that a normal variable is above ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _expected(alphabet: str) -> tuple[float, float, float]:
    """The three tests' means over random strings of an alphabet."""
    size = len(alphabet)
    classes = Counter("lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit() else "sign"
                      for c in alphabet)
    vowels = sum(c in VOWELS for c in alphabet) / size
    return 1 / size, 1 - sum((n / size) ** 2 for n in classes.values()), 2 * vowels * (1 - vowels)


def name_likeness(text: Column) -> Column:
    """P-value that a string of two or more characters is an ordinary name: small if random."""
    n = F.length(text).cast("double")
    squares = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda s, c: s + F.when(
        c == "", 0.0).otherwise(F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0))))
    classes = "|".join(f"(?<=[{c}])[^{c}]" for c in CLASSES)
    vowels = f"(?<=[{VOWELS}])[^{VOWELS}]|(?<=[^{VOWELS}])[{VOWELS}]"
    tests = ((squares - n) / (n * (n - 1)), F.regexp_count(text, F.lit(classes)) / (n - 1),
             F.regexp_count(text, F.lit(vowels)) / (n - 1))

    def of(alphabet: str) -> Column:
        weights = [(e - mean) / spread ** 2 for e, (mean, spread) in zip(_expected(alphabet), NAMES)]
        spread = math.sqrt(sum((w * s) ** 2 for w, (_, s) in zip(weights, NAMES)))
        return _above(sum((t - mean) * (w / spread) for t, w, (mean, _) in zip(tests, weights, NAMES)) * F.sqrt(n))

    first, *rest = [(F.translate(text, a, "") == "", of(a)) for a in ENCODINGS.values()]
    return reduce(lambda c, x: c.when(*x), rest, F.when(*first)).otherwise(1.0)


def _band(length: Column) -> Column:
    return sum(((length > b).cast("int") for b in BANDS), F.lit(0))


def _spans(hits: Column, kind: int) -> Column:
    return F.transform(hits, lambda h: F.struct(
        h["start"].alias("start"), F.lit(kind).alias("kind"), h["end"].alias("end")))


def _render(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _step(p: Column) -> Column:
    return F.floor(-STEPS * F.log10(F.greatest(p, F.lit(1e-100)))).cast("int")


def random_limits(tested: DataFrame) -> dict[int, int]:
    """For each band of ``tested`` (band, step of p) the first step whose strings are reported.

    Benjamini-Hochberg on a grid: the counts of p-values by step are a small table.
    """
    counts: dict[int, Counter] = {}
    for r in tested.groupBy("band", "step").count().collect():
        counts.setdefault(r["band"], Counter())[r["step"]] = r["count"]
    limits = {}
    for band, steps in counts.items():
        reported = 0
        for step in sorted(steps, reverse=True):
            reported += steps[step]
            if 10 ** (-step / STEPS) * steps.total() <= FALSE_DISCOVERIES * reported:
                limits[band] = step
    return limits


def find_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in the whole texts of ``documents`` (doc_id, text).

    Returns a row for each row: doc_id, n_assign, n_access, n_hex (secrets of known form),
    base_sha256 (of their spans) and spans (``kind:start:end`` of all that was found, by start;
    code points, end exclusive). Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    value = lambda h: F.length(F.regexp_extract(h["hit"], ASSIGN, 2)) >= LEAST_ASSIGNED
    hits = rows.select("doc_id", F.filter(_hits(F.col("text"), ASSIGN), value).alias("assign"),
                       _hits(F.col("text"), ACCESS).alias("access"),
                       _hits(F.col("text"), HEXADECIMAL).alias("hex"),
                       _hits(F.col("text"), CANDIDATE).alias("other"))
    known = F.concat(*[_spans(F.col(k), i) for i, k in enumerate(KINDS[:3])])
    # both letters and digits, and no part of a span that is known
    free = F.filter("other", lambda h: h["hit"].rlike("[0-9]") & h["hit"].rlike("[A-Za-z]") & ~F.exists(
        known, lambda k: (k["start"] < h["end"]) & (h["start"] < k["end"])))
    tested = F.transform(free, lambda h: F.struct(
        h["start"].alias("start"), h["end"].alias("end"), _band(F.length(h["hit"])).alias("band"),
        _step(name_likeness(h["hit"])).alias("step")))
    found = materialize(hits.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]], known.alias("known"),
        tested.alias("tested")), "secrets")
    limits = random_limits(found.select(F.explode("tested").alias("t")).select("t.band", "t.step"))
    limit = F.array(*[F.lit(limits.get(b)).cast("int") for b in range(len(BANDS) + 1)])
    random = _spans(F.filter("tested", lambda t: F.coalesce(t["step"] >= F.get(limit, t["band"]), F.lit(False))), 3)
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(_render(F.col("known")), 256).alias("base_sha256"),
                        _render(F.concat("known", random)).alias("spans"))


def secrets_in_documents(spark, tables: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read_table(spark, tables, "documents", ["doc_id", "text"]))

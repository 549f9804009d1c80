"""Secrets in texts: credential patterns, and strings of high sliding-window entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.spans import find

KINDS = ("assign", "access", "hex", "entropy")
# The look-ahead and look-behind change no match; they let the search pass most characters at one glance.
ASSIGN = r"""(?=[AaPpSsTt])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Least lengths stand in the patterns where a shorter run can't hide a longer one.
ACCESS = "AKIA[A-Z0-9]{12,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}+"
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# Character classes of candidates, the first that fits counts: which strings belong, their
# alphabet, and the bits per character that a window must reach to look random. 98 of 100
# random strings of 20 characters reach the bits of a class that has letters of one case.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
CLASSES = (
    ("^[0-9]+$", DIGITS, 3.2),
    ("^[0-9a-f]+$", DIGITS + LOWER[:6], 2.9),
    ("^[0-9A-F]+$", DIGITS + UPPER[:6], 2.9),
    ("^(?=.*[2-7])[A-Z2-7]+$", UPPER + DIGITS[2:8], 3.3),
    ("^(?=.*[0-9])[a-z0-9]+$", LOWER + DIGITS, 3.4),
    ("^(?=.*[0-9])[A-Z0-9]+$", UPPER + DIGITS, 3.4),
    ("", UPPER + LOWER + DIGITS + "+/_-", 3.9),
)

# Strings that look random but are no secrets: UUIDs, paths and slugs of plain
# words, bank account numbers, and alphabets written out.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^[+/_-]*+(?:[A-Za-z][a-z]*+[+/_-]++)*+(?:[A-Za-z][a-z]*+)?$",
    "^[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}$",
    "(?i)abcdefghijklm|0123456789abcdef",
)


def peak_entropy(value: Column, alphabet: str, window: int = 20) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The counts of the window's characters are carried from step to step: one
    character enters, one leaves, and only their terms of the sum change. A
    shorter string gives null.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    before = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.length(value))
    pairs = F.transform(F.arrays_zip(codes.alias("enters"), before.alias("leaves")), lambda s, k: F.struct(
        s["enters"].alias("enters"), s["leaves"].alias("leaves"), (k >= window - 1).alias("full")))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("double").alias("least"))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state["counts"], step["enters"], step["leaves"]
        more, fewer = F.get(counts, enters), F.get(counts, leaves)
        total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(
            F.get(terms, more + 1) - F.get(terms, more)
            + F.coalesce(F.get(terms, fewer - 1) - F.get(terms, fewer), F.lit(0.0)))
        return F.struct(
            F.transform(counts, lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")).alias("counts"),
            total.alias("sum"),
            F.when(step["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    return F.aggregate(pairs, start, slide, lambda state: math.log2(window) - state["least"] / window)


def looks_random(value: Column) -> Column:
    """Whether some window of a candidate reaches the entropy of its character class and no allow-list entry fits."""
    verdict = F.lit(False)
    for belongs, alphabet, bits in reversed(CLASSES):
        verdict = F.when(value.rlike(belongs), peak_entropy(value, alphabet) >= bits).otherwise(verdict)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(F.coalesce(verdict, F.lit(False)))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two added columns: ``base`` and ``secrets``, arrays of spans ordered by start, then kind.

    ``base`` holds credentials that a pattern alone proves: assignments with a
    value of 8 characters or more, access keys, and long hexadecimal strings.
    ``secrets`` adds candidates of high entropy that lie in none of those. A
    null text has no spans. Columns of these names in ``docs`` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(
        F.filter(find(whole, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 8),
        find(whole, ACCESS, 1), find(whole, HEX, 2))
    random = F.filter(find(whole, CANDIDATE, 3), lambda s: looks_random(s["found"]))
    found = docs.withColumns({"base": in_order(base), "secrets": random})
    extra = F.filter("secrets", lambda s: ~F.exists("base", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
    return found.withColumn("secrets", in_order(F.concat("base", extra)))


def in_order(spans: Column) -> Column:
    """Spans by start, then kind."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; texts without one stay as they are.

    Secrets that overlap are replaced by one mask together, so none leaves a rest.
    """
    found = scan_secrets(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), "text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("clean"))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] < state["at"], state["clean"]).otherwise(F.concat(state["clean"], gap, F.lit(mask))).alias("clean"))

    clean = F.when(F.size("secrets") == 0, F.col("text")).otherwise(F.aggregate(
        "secrets", start, replace, lambda state: F.concat(
            state["clean"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))))
    return found.select(*[(clean if name == text else F.col("row").getField(name)).alias(name) for name in docs.columns])

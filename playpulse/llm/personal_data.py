"""Personal data in texts: patterns propose, checksums confirm, words nearby adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.spans import find

KINDS = ("email", "ip", "card", "phone", "iban")

# Runs are matched whole (possessively) and only from their start or from the
# end of the match before. That finds the same spans as plain repetition, in
# time linear in the text and without deep recursion on long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b"

# Score of a confirmed span, and the words before or after it that raise it.
SCORES = (0.8, 0.5, 0.7, 0.6, 0.8)
NEARBY = tuple(rf"\b(?:{words})\b" for words in (
    "e-?mail|mail|contact|write", "server|host|address", "card|visa|credit|pay", "phone|call|tel|mobile|fax",
    "iban|account|bank|transfer"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def term(digit: Column, k: Column) -> Column:
        double = digit.cast("int") * 2
        return F.when(k % 2 == 1, double - F.when(double > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    terms = F.transform(F.split(F.reverse(value), ""), term)
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number passes the mod-97 check: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(turned, F.lit(0), step) == 1


def scan_personal_data(docs: DataFrame, text: str = "text", reach: int = 40, least: float = 0.5) -> DataFrame:
    """``docs`` with an added array ``personal_data`` of (kind, start, end, found, score), by kind, then start.

    Emails, addresses, card and phone numbers that pass their checks always
    count; account numbers count from a score of ``least``. A score rises by
    0.2 if a word of its kind stands within ``reach`` characters. A null text
    has no spans. A column of this name in ``docs`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = lambda s: F.length(digits(s["found"]))
    parts = lambda s: F.split(s["found"], "[.]")
    found = F.concat(
        find(whole, EMAIL, 0, has="@"),
        F.filter(find(whole, IP, 1), lambda s: F.forall(parts(s), lambda part: F.ltrim(part, F.lit("0")).rlike(
            "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))),
        F.filter(find(whole, CARD, 2),
                 lambda s: F.when(size(s).between(13, 19), luhn(digits(s["found"]))).otherwise(False)),
        F.filter(find(whole, PHONE, 3), lambda s: size(s).between(9, 15)),
        F.filter(find(whole, IBAN, 4), lambda s: mod97(s["found"])))
    scores, nearby = (F.array(*map(F.lit, values)) for values in (SCORES, NEARBY))

    def scored(s: Column) -> Column:
        before = F.greatest(s["start"] - reach, F.lit(0))
        around = F.lower(F.concat_ws(" ", F.substring(whole, before + 1, s["start"] - before),
                                     F.substring(whole, s["end"] + 1, F.lit(reach))))
        raised = F.when(F.regexp(around, F.get(nearby, s["kind"])), 0.2).otherwise(0.0)
        return F.struct(s["kind"], s["start"], s["end"], s["found"],
                        F.round(F.get(scores, s["kind"]) + raised, 2).alias("score"))

    return docs.withColumn("personal_data", F.filter(
        F.transform(found, scored), lambda s: (s["kind"] < 4) | (s["score"] >= least)))

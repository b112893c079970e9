"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words adjust their score. SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.llm.spans import describe, match_spans

#: The kinds found, in the order in which spans at one place are listed.
KINDS = ["email", "ip", "card", "phone", "iban"]

# A run of these characters can only match as a whole or right after the last
# match; anchoring it there keeps long runs without a match from being tried
# again from each of their characters.
_EMAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
PATTERNS = {
    "email": _EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+.A-Za-z-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-]*[0-9A-Za-z])",
}
#: Words that, just before a span, make its kind likelier.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|login|from)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|payment|pay)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact)\b",
    "iban": r"(?i)\b(?:iban|account|bank|transfer|konto|compte|cuenta)\b",
}
#: Score of a confirmed span without context, by kind, and what context adds.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
CONTEXT_BONUS = 0.2
#: The least score of a span that is reported.
MIN_SCORE = 0.5


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits satisfies the Luhn checksum."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(
        F.filter(backwards, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def passes_mod97(code: Column) -> Column:
    """Whether an account number, spaces removed, leaves 1 modulo 97 once its
    first four characters are moved to its end and letters count from 10."""
    turned = F.concat(F.substring(code, 5, 1000), F.substring(code, 1, 4))
    values = F.transform(F.filter(F.split(turned, ""), lambda c: c != ""), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    # longer parts than any integer holds count by their digits
    part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
    return F.forall(F.split(value, r"\."), lambda p: part(p) & (F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255))


_CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": _is_address,
    "card": lambda v: F.when(F.length(_digits(v)).between(12, 19), passes_luhn(_digits(v))).otherwise(F.lit(False)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
    "iban": lambda v: passes_mod97(F.replace(v, F.lit(" "), F.lit(""))),
    "local_phone": lambda v: F.lit(True),
}
#: A text without this cannot hold the kind; most texts skip the search.
_NEEDS = {"email": "@", "phone": "+"}


def _scored(text: Column, name: str) -> Column:
    kind = "phone" if name == "local_phone" else name
    near = lambda s: F.when(s["before"].rlike(CONTEXT[kind]), CONTEXT_BONUS).otherwise(0.0)
    spans = match_spans(text, PATTERNS[name], _CHECKS[name])
    scored = F.transform(
        spans,
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), (near(s) + SCORES[name]).alias("score")),
    )
    found = F.filter(scored, lambda s: s["score"] >= MIN_SCORE)
    return F.when(F.contains(text, F.lit(_NEEDS[name])), found) if name in _NEEDS else found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, findings``: the personal data in each whole text.

    ``findings`` is an array of ``kind, start, end, value, score``; positions
    are code points, end exclusive. E-mail addresses, IPv4 addresses, payment
    cards (12 to 19 digits passing Luhn) and international phone numbers (9
    to 15 digits) always count. Account numbers must pass mod 97; phone
    numbers without a country code count only next to a word such as
    "phone", and outside every other finding. A null or empty text has no
    findings; each row gives one row, repeated rows too; other columns are
    ignored whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    parts = {name: F.coalesce(_scored(text, name), empty) for name in PATTERNS}
    found = rows.select("id", *[p.alias(name) for name, p in parts.items()])
    sure = F.concat(*[F.col(name) for name in PATTERNS if name != "local_phone"])
    free = F.filter("local_phone", lambda s: ~F.exists("sure", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return found.withColumn("sure", sure).select("id", F.concat("sure", free).alias("findings"))


def summarize(findings: DataFrame) -> DataFrame:
    """Per document: counts and a digest of its addresses, cards and
    international phone numbers (``base_sha256``), and all spans as text."""
    base = F.filter("findings", lambda s: (s["kind"] != "iban") & ((s["kind"] != "phone") | s["value"].startswith("+")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return findings.withColumn("base", base).select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(describe(F.col("base"), KINDS), 256).alias("base_sha256"),
        describe(F.col("findings"), KINDS).alias("spans"),
    )

"""Credentials in texts: known forms, and other tokens that a battery of
randomness tests tells from writing. SQL functions only.

A token's encoding (hexadecimal, base 32 or base 64) is inferred from its
characters, which become numbers. Three tests ask whether these could be
uniform and independent: chi-squared over sixteen equal parts of the alphabet,
the number of runs above and below its middle, and the correlation of
neighbours. A token that passes is weighed against writing: identifiers made of
words change less often between capitals, small letters and digits, use the
alphabet less evenly, and their neighbours are more alike. How far a token is from
them in all three adds up, the more the longer it is. The resulting p-values of
a text's tokens go through the Benjamini-Hochberg procedure, which bounds the
expected share of false reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.llm.spans import describe, match_spans

#: The kinds found, in the order in which spans at one place are listed.
KINDS = ["assign", "access", "hex", "random"]

_NAMED = r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
PATTERNS = {
    "assign": _NAMED + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
_CHECKS = {
    "assign": lambda v: F.length(F.regexp_extract(v, "^" + _NAMED + "([A-Za-z0-9+/_.=-]+)$", 1)) >= 6,
    "access": lambda v: F.lit(True),
    "hex": lambda v: F.lit(True),
    "random": lambda v: v.rlike("[A-Za-z]"),
}
#: Alphabets by encoding, tried in this order; the last takes any token.
ALPHABETS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Classes of characters that writing keeps together.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/")
#: Parts of the alphabet that the chi-squared test counts.
PARTS = 16
#: A token is no longer taken for random if a test's z-score passes this.
MAX_Z = 3.1
#: Mean and spread of identifiers in program code, measured on 3,000 of them: runs of
#: one class of characters, as a share of those in a random token (the spread falls
#: with the square root of the length), chi-squared excess per character, and z-score
#: of the neighbours' correlation. The weights are those of the evidence.
WRITING = {"runs": (0.48, 0.67, 1.0), "excess": (0.95, 0.65, 0.45), "serial": (2.2, 1.6, 0.25)}
#: Spread of the weighted sum over such identifiers, at its upper end.
WRITING_SPREAD = 1.2
#: Share of false reports among a text's reported random tokens.
FALSE_DISCOVERY_RATE = 0.2
_SCORED = "array<struct<kind:string,start:int,end:int,value:string,p:double>>"


def _normal_below(z: Column) -> Column:
    """Probability that a standard normal value is below ``z``."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def writing_p_value(token: Column) -> Column:
    """The probability that writing of this length looks as random as
    ``token``; 1 if a test rejects that the token is random."""
    plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
    alphabet = F.lit(None).cast("string")
    for form, letters in reversed(ALPHABETS.items()):
        alphabet = F.lit(letters) if not form else F.when(plain.rlike(form), F.lit(letters)).otherwise(alphabet)
    # numbers from 0 up to 1, by place in the alphabet
    symbols = F.filter(F.split(plain, ""), lambda c: c != "")
    places = F.transform(F.array(alphabet), lambda a: F.transform(symbols, lambda c: (F.instr(a, c) - 0.5) / F.length(a)))

    classes = F.translate(plain, "".join(CLASSES), "".join(str(i) * len(c) for i, c in enumerate(CLASSES)))
    changes_seen = F.length(F.regexp_replace(classes, r"(.)\1*", "$1")) - 1
    share = lambda letters: 1 - sum((len(set(letters) & set(c)) / len(letters)) ** 2 for c in CLASSES)
    changes_due = F.element_at(F.create_map(*[F.lit(x) for a in ALPHABETS.values() for x in (a, share(a))]), alphabet)

    def judge(u: Column) -> Column:
        n = F.size(u).cast("double")
        counts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda k: F.size(F.filter(u, lambda x: F.floor(x * PARTS) == k)))
        squares = F.aggregate(counts, F.lit(0.0), lambda t, c: t + c * c)
        chi2 = squares * PARTS / n - n
        uniform_z = (chi2 - (PARTS - 1)) / (2.0 * (PARTS - 1)) ** 0.5
        pairs = F.arrays_zip(F.slice(u, F.lit(1), F.size(u) - 1).alias("a"), F.slice(u, F.lit(2), F.size(u) - 1).alias("b"))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5)))
        runs_z = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["a"] - 0.5) * (p["b"] - 0.5))
        serial_z = F.abs(serial) * 12 / F.sqrt(n - 1)
        random = (uniform_z <= MAX_Z) & (runs_z <= MAX_Z) & (serial_z <= MAX_Z)
        (runs, runs_spread, a), (excess, excess_spread, b), (serial_mean, serial_spread, c) = WRITING.values()
        unlike = a * (changes_seen / (changes_due * (n - 1)) - runs) * F.sqrt(n) / runs_spread
        unlike += b * (excess - (chi2 - (PARTS - 1)) / n) / excess_spread + c * (serial_mean - serial_z) / serial_spread
        return F.when(random, _normal_below(-unlike / WRITING_SPREAD)).otherwise(1.0)

    return F.element_at(F.transform(places, judge), 1)


def _discoveries(tokens: Column) -> Column:
    """Benjamini-Hochberg: the tokens up to the last p-value, in rising
    order, that stays below its share of the false discovery rate."""
    values = F.array_sort(F.transform(tokens, lambda t: t["p"]))
    passed = F.filter(values, lambda p: p >= 0)
    limit = F.array_max(F.filter(F.transform(passed, lambda p, i: F.when(p <= (i + 1) * FALSE_DISCOVERY_RATE / F.size(values), p)), lambda p: p.isNotNull()))
    return F.filter(tokens, lambda t: t["p"] <= F.coalesce(limit, F.lit(-1.0)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, findings``: the credentials in each whole text.

    ``findings`` is an array of ``kind, start, end, value, p``; positions are
    code points, end exclusive. Values assigned to a name such as "password",
    access keys and hexadecimal strings of 24 characters or more always
    count, with ``p`` 0. Other tokens count if the randomness tests tell them
    from writing and they lie outside those. A null or empty text has no
    findings; each row gives one row, repeated rows too; other columns are
    ignored whatever their names.
    """
    return docs.select(F.col(id_col).alias("id"), findings(F.col(text_col).cast("string")).alias("findings"))


def findings(text: Column) -> Column:
    """The ``findings`` of :func:`find_secrets` as an expression."""
    text = F.coalesce(text, F.lit(""))

    def of(name: str, p) -> Column:
        return F.transform(
            match_spans(text, PATTERNS[name], _CHECKS[name]),
            lambda s: F.struct(F.lit(name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), p(s["value"]).alias("p")),
        ).cast(_SCORED)

    known = F.concat(*[of(name, lambda v: F.lit(0.0)) for name in KINDS[:3]])
    tokens = of("random", writing_p_value)

    def join(sure: Column) -> Column:
        free = lambda t: ~F.exists(sure, lambda o: (o["start"] < t["end"]) & (t["start"] < o["end"]))
        return F.concat(sure, F.element_at(F.transform(F.array(F.filter(tokens, free)), _discoveries), 1))

    return F.element_at(F.transform(F.array(known), join), 1)


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each credential in ``text_col`` replaced by ``mask``.

    Overlapping findings become one mask. Rows, other columns and texts
    without findings stay as they are; a null text stays null.
    """
    text = F.col(text_col)

    def cut(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def step(state: Column, span: Column) -> Column:
            gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
            out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

        ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
        return F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))

    masked = F.transform(F.array(findings(text)), lambda found: F.when(F.size(found) > 0, cut(found)).otherwise(text))
    return docs.withColumn(text_col, F.element_at(masked, 1))


def summarize(found: DataFrame) -> DataFrame:
    """Per document: counts and a digest of the known forms
    (``base_sha256``), and all spans as text."""
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda s: s["kind"] != "random")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(describe(base, KINDS), 256).alias("base_sha256"),
        describe(F.col("findings"), KINDS).alias("spans"),
    )

"""Personal data in texts, found with SQL functions only.

Regular expressions propose spans, checks confirm them (Luhn for cards, mod 97
for bank accounts, ranges for addresses, digit counts for phones), and words
nearby raise the score. Patterns have no repeated groups, so very long runs of
digits or labels neither overflow the matcher's stack nor take quadratic time:
separators inside a number or a domain are first replaced by a mark of the same
length, which turns every repeated group into one character class.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]
#: Below this score a span is not reported. Only spans without a check of their own can stay below.
LEAST_SCORE = 0.5

_FOUND, _INNER, _OTHER = "\x01", "\x02", "\x03"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_EMAIL = f"(?:\\G|(?<![A-Za-z0-9._%+{_INNER}-]))[A-Za-z0-9._%+{_INNER}-]++@[A-Za-z0-9-]++{_INNER}[A-Za-z0-9{_INNER}-]++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = f"[0-9][0-9{_INNER}]{{13,}}"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
_LOCAL_PHONE = r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
#: Words that make a kind more likely when they stand within 40 characters before it or 20 after it.
_CONTEXT = {
    "email": "e-?mail|contact|write to", "ip": r"ip|address|host|server", "card": "card|visa|credit|payment",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank", "local_phone": "phone|tel|call|mobile|fax",
}
#: Score of a confirmed span without context; context adds 0.2.
_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "local_phone": 0.4}
_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,score:double>"


def _sql(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(text: str, pattern: str) -> Column:
    """(start, end, match) of every match in the SQL expression ``text``, in characters, end exclusive."""
    marked = f"split(regexp_replace({text}, {_sql(pattern)}, '{_FOUND}$0{_FOUND}'), '{_FOUND}')"
    return F.expr(f"""aggregate({marked},
        named_struct('at', 0L, 'inside', false, 'found', cast(array() as array<struct<start:bigint,end:bigint,match:string>>)),
        (s, part) -> named_struct('at', s.at + length(part), 'inside', not s.inside, 'found',
            if(s.inside, concat(s.found, array(named_struct('start', s.at, 'end', s.at + length(part), 'match', part))), s.found)),
        s -> s.found)""")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """True for 14 to 19 digits whose check digit is right."""
    backwards = F.reverse(_digits(match))
    total = F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), lambda s, k: s + _luhn_value(F.substring(backwards, k, F.lit(1)).cast("int"), k))
    return F.length(backwards).between(14, 19) & (total % 10 == 0)


def _luhn_value(digit: Column, k: Column) -> Column:
    return F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))


def _mod97(match: Column) -> Column:
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda s, k: _append(s, value(F.substring(turned, k, F.lit(1)))))
    return F.length(plain).between(15, 34) & (rest == 1)


def _append(rest: Column, value: Column) -> Column:
    return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97


def personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``personal_data`` added: an array of (start, rank, end, kind, score), by start, then kind.

    Offsets count characters of the text, end exclusive. Spans of one kind do
    not overlap. Null and empty texts have an empty array. A column named
    ``personal_data`` is replaced.
    """
    inner_dots = f"regexp_replace(_text, '(?<=[A-Za-z0-9-])[.](?=[A-Za-z0-9-])', '{_INNER}')"
    inner_gaps = f"regexp_replace(_text, '(?<=[0-9])[ -](?=[0-9])', '{_INNER}')"
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,match:string>>)")
    where = lambda condition, text, pattern: F.when(F.expr(condition), _matches(text, pattern)).otherwise(none)
    digits = lambda m: F.length(_digits(m))
    kinds = {
        "email": (where("contains(_text, '@')", inner_dots, _EMAIL), lambda m: F.lit(True)),
        "ip": (where("_text rlike '[0-9][.][0-9]'", "_text", _IP), lambda m: m.rlike(f"^{_PART}[.]{_PART}[.]{_PART}[.]{_PART}$")),
        "card": (where("_text rlike '[0-9][ -]?[0-9][ -]?[0-9]'", inner_gaps, _CARD), _luhn),
        "phone": (where("contains(_text, '+')", "_text", _PHONE), lambda m: digits(m).between(10, 15)),
        "iban": (where("_text rlike '[A-Z]{2}[0-9]{2}'", "_text", _IBAN), _mod97),
        "local_phone": (where("_text rlike '[0-9]{3}[ .-][0-9]{4}'", "_text", _LOCAL_PHONE), lambda m: F.lit(True)),
    }
    clean = F.translate(F.coalesce(F.col(text_column).cast("string"), F.lit("")), _FOUND + _INNER, _OTHER + _OTHER)
    out = documents.drop("personal_data").withColumn("_text", clean)
    out = out.withColumns({f"_{kind}": _confirmed(found, check) for kind, (found, check) in kinds.items()})
    # A local number inside an international one is no second number.
    out = out.withColumn("_local_phone", F.filter("_local_phone", lambda s: ~F.exists("_phone", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))))
    spans = F.filter(F.array_sort(F.concat(*map(_scored, KINDS))), lambda s: s["score"] >= LEAST_SCORE)
    return out.withColumn("personal_data", spans.cast(f"array<{_SPAN}>")).drop("_text", *(f"_{kind}" for kind in KINDS))


def _confirmed(found: Column, check: Callable[[Column], Column]) -> Column:
    return F.filter(found, lambda s: check(s["match"]))


def _scored(kind: str) -> Column:
    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - 40, F.lit(0))
        around = F.substring(F.col("_text"), (begin + 1).cast("int"), (span["end"] + 20 - begin).cast("int"))
        near = F.when(around.rlike(f"(?i)\\b(?:{_CONTEXT[kind]})\\b"), 0.2).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"), (F.lit(_SCORE[kind]) + near).alias("score"))

    return F.transform(f"_{kind}", scored)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans, the first stands for all."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(s: Column, span: Column) -> Column:
        before = F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int"))
        added = F.concat(s["parts"], F.array(before, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
        apart = span["start"] >= s["at"]
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(apart, added).otherwise(s["parts"]).alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)

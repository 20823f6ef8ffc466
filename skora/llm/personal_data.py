"""Personal data in texts: spans found by patterns, confirmed by checksums and
scored by the words around them.

Each kind has a pattern that proposes spans and a validator: part ranges for
IP addresses, the Luhn sum for payment cards, digit counts for phone numbers,
the mod-97 remainder for IBANs. Words such as "card" or "iban" close to a span
raise its score. Phone numbers without a country code are kept only with such
a word nearby, because a bare group of ten digits is often something else.

All of it is DataFrame functions. The patterns use possessive repeats and may
start only at the beginning of a run or where the last match ended, so their
time stays linear in the text, however long a run of digits or letters is.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"
CONTEXT_CHARS = 40
#: characters of an IBAN, by the countries that use this length
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """As many characters as the country's IBANs have, so that a word or number
    behind one is not taken for a part of it. A country without a known length
    gets the longest run."""
    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_COUNTRIES.items()]
    other = f"(?!{'|'.join(IBAN_COUNTRIES.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return f"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _octets(hit: Column) -> Column:
    """Four parts of at most 255, leading zeros aside."""
    return F.forall(F.split(hit, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^(|[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


def _luhn(hit: Column) -> Column:
    """13 to 19 digits whose Luhn sum is divisible by ten."""
    digits = _digits(hit)

    def add(acc: Column, digit: Column) -> Column:
        value = digit.cast("int") * (F.lit(1) + acc["odd"])
        return F.struct((acc["sum"] + F.when(value > 9, value - 9).otherwise(value)).alias("sum"),
                        (F.lit(1) - acc["odd"]).alias("odd"))

    total = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("odd")), add,
                        lambda acc: acc["sum"])
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _mod97(hit: Column) -> Column:
    """15 to 34 characters whose value, country and check digits moved to the
    end and letters read as 10 to 35, leaves 1 when divided by 97."""
    code = F.regexp_replace(hit, " ", "")
    turned = F.concat(F.substring(code, 5, 34), F.substring(code, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.when(char.between("0", "9"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.when(F.length(code).between(15, 34),
                  F.aggregate(F.split(turned, ""), F.lit(0), add) == 1).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """A pattern, its validator, the score of a confirmed match and the words
    that raise it by 0.3 when they stand in the ``CONTEXT_CHARS`` characters
    behind it or before it, where an earlier match counts as one character, so
    that one "call" serves a whole list of numbers. ``needs`` is in every match; a text without it is not searched. The search goes on
    behind a match, or ``step`` characters after its start, so that a match
    that proves invalid does not hide one that starts within it."""

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str
    step: int = 0

    @property
    def search(self) -> str:
        """The pattern with the match as its first group and what follows as its second."""
        behind = f"(?s:(.{{0,{CONTEXT_CHARS}}}))"
        return f"(?=({self.pattern}){behind})(?s:.{{{self.step}}})" if self.step else f"({self.pattern})(?={behind})"


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda hit: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", ".", r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, r"\bip\b|server|host|address"),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", _luhn, 0.7, "card|visa|credit|payment|pay"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(9, 15), 0.6,
         "phone|call|mobile|fax|\\btel"),
    Kind("iban", "", _iban_pattern(), _mod97, 0.9, "iban|bank|account|transfer", step=4),
    Kind("local_phone", "", r"(?=[(0-9])(?<![0-9+.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-]?[0-9])",
         lambda hit: F.lit(True), 0.3, "phone|call|mobile|fax|\\btel"),
)


def _spans(kind: Kind, hits: Column, behind: Column, gaps: Column, min_score: float) -> Column:
    """Positions of the matches, from the lengths of what lies between them."""

    def step(acc: Column, x: Column) -> Column:
        start = acc["next"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        between = F.substr(x["gap"], F.greatest(acc["free"] - acc["next"], F.lit(0)) + 1) if kind.step else x["gap"]
        before = F.substring(F.concat_ws("\n", acc["before"], F.substring(between, -CONTEXT_CHARS, CONTEXT_CHARS)),
                             -CONTEXT_CHARS, CONTEXT_CHARS)
        near = F.lower(F.concat_ws("\n", before, x["behind"]))
        score = F.lit(kind.score) + F.when(near.rlike(kind.words), 0.3).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))
        kept = kind.valid(x["hit"]) & (score >= min_score) & (start >= acc["free"])
        return F.struct((start + kind.step if kind.step else end).alias("next"), F.when(kept, end).otherwise(acc["free"]).alias("free"),
                        before.alias("before"), F.when(kept, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    rows = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), behind.alias("behind"))
    start = F.struct(F.lit(0).alias("next"), F.lit(0).alias("free"), F.lit("").alias("before"),
                     F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(rows, start, step, lambda acc: acc["spans"])


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "spans", min_score: float = 0.5,
                       kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``name``: an array of (kind, start, end, score) per row, by kind in
    the order of ``kinds``, then by start.

    Positions count code points, the end is exclusive. Matches of one kind
    never overlap; matches of different kinds may. A null or empty text has no
    spans. Rows are never moved, dropped or merged, so repeated rows and null
    keys come back as they are. A column called ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    source = F.coalesce(F.col("row").getField(text), F.lit(""))
    none, no_hits = F.array().cast(f"array<{SPAN}>"), F.array().cast("array<string>")
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    out = out.select("row", *[F.when(F.contains(source, F.lit(k.needs)), F.regexp_extract_all(
        source, F.lit(k.search), F.lit(1))).otherwise(no_hits).alias(f"{k.name}_hits") for k in kinds])
    out = out.select("*", *[F.when(F.size(f"{k.name}_hits") > 0, value).alias(f"{k.name}_{part}") for k in kinds for part, value in (
        ("behind", F.regexp_extract_all(source, F.lit(k.search), F.lit(2))), ("gaps", F.split(source, k.search, -1)))])
    found = [F.when(F.size(f"{k.name}_hits") > 0, _spans(k, *[F.col(f"{k.name}_{part}") for part in ("hits", "behind", "gaps")], min_score))
             .otherwise(none) for k in kinds]
    return out.select(*[F.col("row").getField(c).alias(c) for c in kept], F.concat(*found).alias(name))


def mask_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span in ``text`` by its kind in angle brackets.

    Where spans overlap, the one that starts first gives the label and the
    whole stretch goes. Rows without spans keep their text, null included.
    """
    source = F.col(text)

    def step(acc: Column, span: Column) -> Column:
        fresh = F.concat(acc["out"], F.array(F.substr(source, acc["at"] + 1, span["start"] - acc["at"]),
                                             F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(ordered, start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substr(source, acc["at"] + 1, F.length(source))))
    return docs.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(source))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = ("email", "ip", "card", "phone")
    return found.select("doc_id", *[count_of(kind) for kind in base],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

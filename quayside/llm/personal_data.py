"""Personal data in texts: patterns propose spans, checks confirm them, and
words near a span raise its score.

Everything runs as Spark SQL expressions on the rows as they are read; no row
is moved. Besides e-mail addresses, IP addresses, payment cards and phone
numbers, which count whenever their check passes, it finds bank accounts
(IBAN, confirmed modulo 97) and identity numbers, which have no check digit
and so need a word such as "ssn" near them or near the list they stand in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.llm.spans import CONTEXT, Kind, let, listed, of_kind, redacted, with_spans

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

CARD_WORDS = "card|visa|master|amex|karte|carte|tarjeta"
BANK_WORDS = "iban|account|bank|konto|compte|cuenta"
ID_WORDS = "ssn|social security|identity|ausweis|passport|pasaporte"

#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TD|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?+[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
IBAN = f"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])"

#: An identity number, and what stands between two of a list.
NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BETWEEN = r"[^\p{L}0-9]{1,5}(?:(?i:and|or|und|oder|et|ou|y|o)[^\p{L}0-9]{1,5})?"

#: Identity numbers that follow an accepted one in a list, stand after a word
#: for them, or lead a list that has such a word after it. Only the first of a
#: list looks to the list's end, so long lists stay cheap.
IDENTITY = (
    rf"(?={NUMBER})(?:(?<=[0-9]\G{BETWEEN})|(?<=(?i:{ID_WORDS})[\s\S]{{0,{CONTEXT}}})"
    rf"|(?<!{NUMBER}{BETWEEN})(?={NUMBER}(?:{BETWEEN}{NUMBER})*+[\s\S]{{0,{CONTEXT}}}?(?i:{ID_WORDS})))[0-9-]{{11}}"
)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        doubled = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add, lambda total: total % 10 == 0)


def passes_mod97(account: Column) -> Column:
    """Whether an IBAN without blanks leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step, lambda rest: rest == 1)


def scored(valid: Column, base: float, near: Column, words: str) -> Column:
    """``base``, and more near a word that speaks for the kind; 0 if not valid."""
    return F.when(valid, F.lit(base) + F.when(near.rlike(words), 0.3).otherwise(0.0)).otherwise(0.0)


KINDS = [
    Kind(
        "email",
        # A match starts where a run of name characters starts, or where the match before it ended.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value, near: F.lit(1.0),
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value, near: F.when(value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.7).otherwise(0.0),
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        lambda value, near: let(
            digits(value),
            lambda d: scored(F.when(F.length(d).between(14, 19), passes_luhn(d)), 0.7, near, CARD_WORDS),
        ),
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, near: F.when(F.length(digits(value)).between(10, 15), 0.7).otherwise(0.0),
    ),
    Kind(
        "iban",
        IBAN,
        lambda value, near: scored(passes_mod97(F.replace(value, F.lit(" "), F.lit(""))), 0.7, near, BANK_WORDS),
    ),
    Kind(
        "id",
        IDENTITY,
        lambda value, near: F.lit(0.6),
    ),
]

BASE = ("email", "ip", "card", "phone")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(row, spans)``: every row with its spans, each with kind, start, end,
    score and value. Null and empty texts have none; other columns may be null
    and have any name; an empty table gives an empty result."""
    return with_spans(documents, KINDS)


def redact(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by the name of its
    kind. All rows and columns stay; a null text stays null."""
    spans = find_personal_data(documents)
    clean = spans.select("row", redacted(F.col("row.text"), F.col("spans")).alias("clean"))
    return clean.select(
        *[F.col("clean").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns]
    )


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select(
        "row.doc_id",
        *[F.size(of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(listed(of_kind(spans, *BASE)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )

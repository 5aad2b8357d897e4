"""Format-preserving pseudonyms for personal data in text.

A keyed Feistel network permutes every validated value within its own format: a payment card
becomes another number that passes the Luhn check, an address another address, a date another
date.  The same value always gets the same pseudonym, so mentions stay linked across
documents, and only the key leads back.

The network splits a value into two numbers and changes one of them per round by a keyed hash
of the other, modulo its range, which is a permutation for ranges of any two sizes.

* payment cards: 13 to 19 digits that pass the Luhn check; the last digit is recomputed;
* phone numbers with a country code, or in the form ``555-555-5555``; the code is kept;
* social security numbers in an issued range, IPv4 addresses, and valid dates from 1800 to
  2199 (``2024-01-31``, ``31.01.2024``, ``31/01/2024``, and ``01/31/2024`` where only that is
  a date);
* e-mail addresses and hexadecimal secrets have no number to permute and get a keyed hash in
  their format.

Numbers that fail validation stay as they are.  Everything runs as Spark SQL functions in one
pass over the text, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Days of 400 years, in which the calendar repeats, as a product of the halves' ranges.
DAYS = (189, 773)
FIRST_DAY = "1800-01-01"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "ip": rf"(?<![\p{{L}}\d.])(?:{OCTET}\.){{3}}{OCTET}(?![\p{{L}}\d]|\.\d)",
    "date": r"(?<![\p{L}\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\p{L}\d/-])",
    "ssn": r"(?<![\p{L}\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\d-])",
    "phone": r"(?<![\p{L}\d+])\+\d{1,3}(?:[ .-]?\(\d{2,4}\))?(?:[ .-]?\d{2,4}){2,5}(?![\p{L}\d])"
             r"|(?<![\p{L}\d.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\p{L}\d-])",
    "card": r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?![\p{L}\d])",
}
ANY = "|".join(PATTERNS.values())


def _keyed(key: str, kind: str, *parts: Column) -> Column:
    """256 keyed bits of ``parts`` as hex."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts], F.lit(key)), 256)


def permute(left: Column, right: Column, ranges: tuple, key: str, kind: str) -> Column:
    """A keyed permutation of pairs below ``ranges``, as a struct of ``l`` and ``r``."""
    low, high = ranges

    def mixed(value: Column, other: Column, step: Column, size: Column) -> Column:
        noise = F.conv(F.substring(_keyed(key, kind, step, other), 1, 15), 16, 10).cast("long")
        return ((value + noise % size) % size).cast("long")

    def turn(pair: Column, step: Column) -> Column:
        even = step % 2 == 0
        return F.struct(F.when(even, mixed(pair["l"], pair["r"], step, low)).otherwise(pair["l"]).alias("l"),
                        F.when(even, pair["r"]).otherwise(mixed(pair["r"], pair["l"], step, high)).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    half, rest = F.floor(F.length(digits) / 2).cast("int"), F.ceil(F.length(digits) / 2).cast("int")
    ten = F.lit(10)
    pair = permute(F.substr(digits, F.lit(1), half).cast("long"), F.substr(digits, half + 1).cast("long"),
                   (F.pow(ten, half).cast("long"), F.pow(ten, rest).cast("long")), key, kind)
    return F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p["l"].cast("string"), half, F.lit("0")), F.lpad(p["r"].cast("string"), rest, F.lit("0"))))[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    filled = F.aggregate(F.split(form, ""), start, lambda done, c: F.when(c.rlike(r"^\d$"), F.struct(
        F.concat(done["text"], F.substr(digits, done["used"] + 1, F.lit(1))).alias("text"), (done["used"] + 1).alias("used"),
    )).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["used"].alias("used"))))
    return filled["text"]


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)

    def renumbered(body: Column) -> Column:
        checks = F.array(*[F.lit(str(d)) for d in range(10)])
        return F.concat(body, F.filter(checks, lambda c: F.call_function("luhn_check", F.concat(body, c)))[0])

    body = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    other = F.transform(F.array(body), renumbered)[0]
    return F.when(F.call_function("luhn_check", digits), _refill(value, other)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    # Country codes have up to three digits; these stay, however the number is spaced.
    code = F.regexp_extract(value, r"^(?:\+\d(?:\D*\d){2})?", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _refill(rest, _permute_digits(_digits(rest), key, "phone")))


def _ssn(value: Column, key: str) -> Column:
    """Another number of the range that is issued: one outside it is permuted again.

    Nine in ten numbers lie inside, so 20 turns are enough for all.
    """
    start = F.struct(_digits(value).alias("digits"), F.lit(False).alias("issued"))

    def turn(done: Column, _: Column) -> Column:
        moved = F.transform(F.array(_permute_digits(done["digits"], key, "ssn")), lambda d: F.struct(
            d.alias("digits"), d.rlike(r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}$").alias("issued")))[0]
        return F.when(done["issued"], done).otherwise(moved)

    return _refill(value, F.aggregate(F.sequence(F.lit(1), F.lit(20)), start, turn)["digits"])


def _ip(value: Column, key: str) -> Column:
    octet = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in (1, 2, 3, 4)]
    pair = permute(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (F.lit(65536), F.lit(65536)), key, "ip")
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *[
        x.cast("string") for x in (F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]))[0]


def _date(value: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    forms = F.array(*map(F.lit, ["yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"]))
    read = F.filter(F.transform(forms, lambda form: F.struct(
        form.alias("form"), F.datediff(F.try_to_timestamp(value, form).cast("date"), first).alias("day"))),
        lambda x: x["day"].between(0, DAYS[0] * DAYS[1] - 1))

    def moved(x: Column) -> Column:
        pair = permute(F.floor(x["day"] / DAYS[1]), x["day"] % DAYS[1], tuple(map(F.lit, DAYS)), key, "date")
        days = F.transform(F.array(pair), lambda p: (p["l"] * DAYS[1] + p["r"]).cast("int"))[0]
        return F.call_function("date_format", F.date_add(first, days), x["form"])

    return F.coalesce(F.get(F.transform(read, moved), F.lit(0)), value)


def _pseudonym(value: Column, key: str) -> Column:
    secret = F.substr(_keyed(key, "secret", F.lower(value)), F.lit(1), F.length(value))
    new = {
        "email": F.concat(F.lit("u"), F.substring(_keyed(key, "email", F.lower(value)), 1, 12), F.lit("@example.invalid")),
        "secret": F.when(value == F.upper(value), F.upper(secret)).otherwise(secret),
        "ip": _ip(value, key), "date": _date(value, key),
        "ssn": _ssn(value, key),
        "phone": _phone(value, key), "card": _card(value, key),
    }
    out = value
    for kind in reversed(PATTERNS):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), new[kind]).otherwise(out)
    return out


def pseudonymise(text: Column, key: str) -> Column:
    """``struct<text string, n_values int>``: the text with pseudonyms, and how many it has.

    A null text stays null with 0 values; an empty one stays empty.
    """
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    values = F.transform(found, lambda v: F.struct(v.alias("old"), _pseudonym(v, key).alias("new")))

    def rebuilt(v: Column) -> Column:
        ends = F.concat(F.transform(v, lambda x: x["new"]), F.array(F.lit("")))
        return F.struct(
            F.array_join(F.zip_with(F.split(text, ANY, -1), ends, lambda a, b: F.concat(a, b)), "").alias("text"),
            F.size(F.filter(v, lambda x: x["old"] != x["new"])).alias("n_values"))

    return F.when(F.size(found) > 0, F.transform(F.array(values), rebuilt)[0]).otherwise(
        F.struct(text.alias("text"), F.lit(0).alias("n_values")))


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_values) for every row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", pseudonymise(F.col("text"), key).alias("p")).select("doc_id", "p.text", "p.n_values")


def pseudonymise_documents_job(spark: SparkSession, root: str, key: str = "replace this key") -> DataFrame:
    """All ``documents`` with personal data replaced by pseudonyms under ``key``."""
    return pseudonymise_documents(spark.read.parquet(f"{root}/documents.parquet"), key)

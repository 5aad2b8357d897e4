import re
from datetime import date

from pyspark.sql import functions as F

from auric.llm.pseudonyms import permute, pseudonymise_documents

# All personal data here is made up for the test.
CASES = {
    "card": ("4539 1488 0343 6467", r"\d{4} \d{4} \d{4} \d{4}"),
    "plain card": ("4539148803436467", r"\d{16}"),
    "phone": ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "local phone": ("212-555-0187", r"\d{3}-\d{3}-\d{4}"),
    "ssn": ("219-09-9999", r"\d{3}-\d\d-\d{4}"),
    "ip": ("129.38.82.176", r"\d{1,3}(\.\d{1,3}){3}"),
    "iso date": ("1984-02-29", r"\d{4}-\d\d-\d\d"),
    "day first": ("31.12.1999", r"\d\d\.\d\d\.\d{4}"),
    "month first": ("12/31/1999", r"\d\d/\d\d/\d{4}"),
    "email": ("Jö.34@mail7.example.com", r"u[0-9a-f]{12}@example\.invalid"),
    "secret": ("9b0b3c6a43eb78aa99cbd7049c572391524f37a8", r"[0-9a-f]{40}"),
}


def run(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_values int")
    return {r[0]: (r[1], r[2]) for r in pseudonymise_documents(docs, key).collect()}


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format_and_stay_linked(spark):
    texts = [f"über {v}, und" for v, _ in CASES.values()] + [f"{v} {v}" for v, _ in CASES.values()]
    got = run(spark, texts)
    for i, (name, (value, form)) in enumerate(CASES.items()):
        text, n = got[i]
        new = text.removeprefix("über ").removesuffix(", und")
        assert n == 1 and new != value and re.fullmatch(form, new), (name, text)
        assert got[i + len(CASES)] == (f"{new} {new}", 2), name
        if "card" in name:
            assert luhn(new)
        if name == "ip":
            assert all(int(x) < 256 for x in new.split("."))
        if name == "iso date":
            assert 1800 <= date.fromisoformat(new).year < 2200
    assert run(spark, texts[:1], "another key")[0] != got[0]


def test_other_numbers_and_odd_texts_stay(spark):
    texts = [None, "", "no data", "4539148803436468", "999.1.2.3", "2023-02-30", "1.2.3.4.5", "version 1.2.3",
             "x" * 300_000, "12345", "1700-01-01", "a@b", "12" * 5000]
    assert run(spark, texts) == {i: (t, 0) for i, t in enumerate(texts)}


def test_permutation_covers_its_range(spark):
    pairs = spark.range(35).select(permute(F.col("id") % 5, F.floor(F.col("id") / 5), (F.lit(5), F.lit(7)), "k", "t").alias("p"))
    assert {(r.p.l, r.p.r) for r in pairs.collect()} == {(a, b) for a in range(5) for b in range(7)}


def test_one_value_in_several_forms_keeps_its_link(spark):
    # Numbers and a secret made up for the test.
    phones = ["+49 170 1234567", "+491701234567", "+49-170-1234567"]
    secret = "00ff" * 8 + "abcd"
    got = run(spark, [*phones, secret, secret.upper()])
    assert len({re.sub(r"\D", "", got[i][0]) for i in range(3)}) == 1 and all(got[i][0].startswith("+49") for i in range(3))
    assert got[3][0].upper() == got[4][0] and got[3][0] != secret


def test_social_security_numbers_stay_in_the_issued_range(spark):
    numbers = [f"{i:03}-{1 + i % 99:02}-{1 + i:04}" for i in range(1, 900) if i != 666]
    got = run(spark, numbers)
    new = [got[i][0] for i in range(len(numbers))]
    assert len(set(new)) == len(numbers)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in new)

"""Tests for PII pseudonymization. All names, addresses and numbers are fictitious."""

import re

import pytest

from screenlake.llm.entities import GIVEN_NAMES
from screenlake.llm.surrogates import assign_surrogates, pseudonymize
from tests.llm.corpora import make_df

TEXTS = [
    "Anna Petrova wrote. Later Ms. Petrova, or Anna, met Dr. Okafor.",
    "Petrova is also a town. Version 1.2.3.4.5 of 2024-01-15 costs 3.14159265358979323.",
    "Ольга Иванова и Иван Иванов, Μαρία Παπαδοπούλου",
    "Mail jo.ann7@mail.example.com, JO.ANN7@MAIL.EXAMPLE.COM or kim@mail.example.com.",
    "Call +1 (487) 555-7209, 487.555.7209 or +44 20 7946 0958.",
    "4111 1111 1111 1111, 4111111111111111, 123-45-6789, DE89 3704 0044 0532 0130 00",
    "10.0.200.7, then 10.0.200.8.",
    "kim@mail.example.com",
    "Guten Tag, Frau Dr",
]


def pseudonymize_texts(spark, key: str, partitions: int = 1) -> list[str]:
    docs_df = make_df(spark, "documents", enumerate(TEXTS)).repartition(partitions)
    result_df = pseudonymize(docs_df, key)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    return [row.text for row in result_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def texts(spark):
    return pseudonymize_texts(spark, "one key")


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_names_preserve_gender_and_coreference(texts):
    pattern = (
        r"(\w+) ([A-Z][a-z]+ova) wrote\. Later Ms\. \2, or \1, met Dr\. ([A-Z][a-z]+)\."
    )
    given_name, surname, other_surname = re.fullmatch(pattern, texts[0]).groups()
    assert given_name in GIVEN_NAMES["Latin", "female"]
    assert not {given_name, surname, other_surname} & {"Anna", "Petrova", "Okafor"}


def test_names_preserve_script(texts):
    pattern = r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов, (\w+) [Α-Ω][α-ω]+ου"
    groups = [("Cyrillic", "female"), ("Cyrillic", "male"), ("Greek", "female")]
    for name, group in zip(re.fullmatch(pattern, texts[2]).groups(), groups):
        assert name in GIVEN_NAMES[group] and name not in TEXTS[2]


def test_text_without_pii_is_unchanged(texts):
    assert (texts[1], texts[-1]) == (TEXTS[1], TEXTS[-1])


def test_surrogates_preserve_format(texts):
    assert list(map(shape, texts[3:])) == list(map(shape, TEXTS[3:]))


def test_surrogates_are_consistent_across_formats_and_documents(texts):
    lower_email, upper_email, other_email = re.findall(
        r"\S+@\S+com", texts[3], re.IGNORECASE
    )
    assert (
        lower_email == upper_email.lower() != other_email == texts[7]
        and "example" not in texts[3]
    )
    international, national = map(digits, re.split(",| or", texts[4])[:2])
    assert (
        international == "1" + national
        and "5557209" not in international
        and " +44 " in texts[4]
    )


def test_card_and_iban_surrogates_have_valid_checksums(texts):
    spaced_card, card, ssn, iban = texts[5].split(", ")
    assert digits(spaced_card) == card != "4111111111111111" and ssn != "123-45-6789"
    assert (
        sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10 == 0
    )
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    assert iban[:2] == "DE" and int("".join(str(int(c, 36)) for c in rotated)) % 97 == 1


def test_output_depends_on_key_but_not_partitioning(spark, texts):
    assert pseudonymize_texts(spark, "one key", partitions=5) == texts
    assert set(pseudonymize_texts(spark, "another key")) & set(texts) == {
        TEXTS[1],
        TEXTS[-1],
    }


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_domains(spark):
    ip_addresses = [f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}" for n in range(729)]
    names = [name.lower() for group in GIVEN_NAMES.values() for name in group]
    emails = [f"{a}@{b}.org" for a in "aeiou" for b in "aeiou"]
    values_by_kind = {"ip": ip_addresses, "name": names, "email": emails}
    originals = {
        (kind, identity) for kind in values_by_kind for identity in values_by_kind[kind]
    }
    entities_df = spark.createDataFrame(sorted(originals), ["kind", "identity"])
    rows = assign_surrogates(entities_df, "key").collect()
    assert sorted((row.kind, row.identity) for row in rows) == sorted(originals)
    assert len({(row.kind, row.surrogate) for row in rows} - originals) == len(
        originals
    )

"""Format-preserving pseudonyms. All keys, addresses and numbers are made up for the tests."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from idpair.llm.corpus import read_corpus
from idpair.llm.feistel import FeistelCipher
from idpair.llm.pseudonyms import (
    SECRET_CONF_KEY,
    pseudonymize_documents,
    pseudonymized_texts,
    replace_identifiers,
    get_session_cipher,
)
from idpair.session import settings
from tests.comparison import count_row_occurrences
from tests.llm.corpora import make_df

CIPHER = FeistelCipher("test key")
INVERSE = FeistelCipher("test key", inverse=True)

VALID_PII = {
    "Ann.Lee84@mail.example.org": "email",
    "ann.lee84@mail.example.org": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "219-09-9999": "social_security",
    "192.0.2.17": "ip_address",
    "+1 (202) 555-0147": "phone",
    "202.555.0147": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
}
NON_PII = [
    "4111111111111112",
    "a4111111111111111f",
    "0.4111111111111111",
    "GB83 WEST 1234 5698 7654 32",
    "666-09-9999",
    "192.0.2.256",
    "1.2.3.4.5",
    "10.2.2019.4",
    "13/13/1984",
    "30 Feb 1984",
    "1983-02-29",
    "1492-10-12",
    "version 2.0 costs 1,200.50 @ 10%",
    "9" * 100_000 + "@" + "a." * 50_000,
]


def pseudonymize_texts(spark, texts, cipher=CIPHER):
    result_df = make_df(spark, enumerate(texts)).select(
        replace_identifiers(col("text"), cipher)
    )
    return [row[0] for row in result_df.collect()]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(
        zip(VALID_PII, (row.text for row in pseudonymize_texts(spark, VALID_PII)))
    )


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_embedded_pii_is_replaced_consistently_and_reversibly(spark, pseudonyms):
    def build_sentence(values):
        return " ".join(values) + " é😀 (" + "), (".join(values) + ")."

    (result,) = pseudonymize_texts(spark, [build_sentence(VALID_PII)])
    assert result == (build_sentence(pseudonyms.values()), 2 * list(VALID_PII.values()))
    assert not any(value in result.text for value in VALID_PII)
    assert pseudonymize_texts(spark, [result.text], INVERSE)[0].text == build_sentence(
        VALID_PII
    )
    other_key_pseudonyms = {
        row.text for row in pseudonymize_texts(spark, VALID_PII, FeistelCipher("other"))
    }
    assert other_key_pseudonyms.isdisjoint(pseudonyms.values())


def test_pseudonyms_have_valid_formats_and_checksums(pseudonyms):
    def to_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    fixed_width = VALID_PII.keys() - {"192.0.2.17", "February 29, 1984"}
    assert all(
        to_format_mask(pseudonyms[value]) == to_format_mask(value)
        for value in fixed_width
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"])
    card_digits = map(int, pseudonyms["4111111111111111"])
    assert (
        sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(card_digits))
        % 10
        == 0
    )
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0147"]) == "1" + extract_digits(
        pseudonyms["202.555.0147"]
    )
    assert (
        len(
            {
                pseudonym.lower()
                for value, pseudonym in pseudonyms.items()
                if "@" in value
            }
        )
        == 1
    )
    dates = [
        pseudonym
        for value, pseudonym in pseudonyms.items()
        if VALID_PII[value] == "date"
    ]
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y"]
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1


def test_unpadded_and_abbreviated_dates_map_to_same_date(spark, pseudonyms):
    date_formats = {
        "29.2.1984": "%d.%m.%Y",
        "2/29/1984": "%m/%d/%Y",
        "29/2/1984": "%d/%m/%Y",
        "29 Feb 1984": "%d %b %Y",
        "Feb 29, 1984": "%b %d, %Y",
    }
    texts = [row.text for row in pseudonymize_texts(spark, date_formats)]
    dates = set(map(datetime.strptime, texts, date_formats.values()))
    assert dates == {datetime.fromisoformat(pseudonyms["1984-02-29"])}


def test_non_ascii_emails_are_pseudonymized_within_their_alphabet(spark):
    emails = ["Иван.петров@пример.рф", "αλφαβητα@example.org", "éèêñçà7@example.org"]
    patterns = [
        r"[А-Я][а-я]{3}\.[а-я]{6}@[а-я]{6}\.рф",
        "[α-ω]{8}@.*",
        r"[à-ö]{6}\d@.*",
    ]
    pseudonymized = [row.text for row in pseudonymize_texts(spark, emails)]
    assert all(map(re.fullmatch, patterns, pseudonymized))
    assert not any(
        email[:4] in pseudonym for email, pseudonym in zip(emails, pseudonymized)
    )
    assert [
        row.text for row in pseudonymize_texts(spark, pseudonymized, INVERSE)
    ] == emails


def test_invalid_identifiers_are_unchanged(spark):
    texts = [*NON_PII, "", None]
    assert pseudonymize_texts(spark, texts) == [(text, []) for text in texts]


def test_cipher_is_a_permutation(spark):
    id_col = col("id")
    plaintext = array(id_col % 3, floor(id_col / 3) % 7, floor(id_col / 21))
    result_df = spark.range(210).select(
        plaintext, CIPHER.permute(plaintext, lit([3, 7, 10]), lit("t"))
    )
    before, after = zip(*result_df.collect())
    assert sorted(before) == sorted(after) and sum(map(list.__eq__, before, after)) < 8


def test_inverse_cipher_restores_documents(spark, any_corpus):
    docs_df = read_corpus(spark, any_corpus)
    restored_df = pseudonymize_documents(
        pseudonymize_documents(docs_df, CIPHER), INVERSE
    )
    assert restored_df.dtypes == docs_df.dtypes and count_row_occurrences(
        restored_df
    ) == count_row_occurrences(docs_df)


def test_replaces_pii_in_sample_corpus(spark, small_dir):
    with settings(spark, {SECRET_CONF_KEY: CIPHER.key}):
        texts = dict(
            pseudonymized_texts(spark, small_dir).select("doc_id", "text").collect()
        )
    pii_pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    for doc in read_corpus(spark, small_dir).collect():
        assert not any(
            value in texts[doc.doc_id] for value in re.findall(pii_pattern, doc.text)
        )
        assert (
            re.search(rf"{pii_pattern}|\d{{16}}", doc.text)
            or texts[doc.doc_id] == doc.text
        )


def test_warns_when_key_is_missing(spark):
    with pytest.warns(UserWarning, match=SECRET_CONF_KEY):
        get_session_cipher(spark)

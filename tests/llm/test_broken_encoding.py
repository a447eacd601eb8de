"""Tests for Spark strings containing invalid UTF-8, which is common in crawled pages.

The corrupted texts and the password in them are synthetic test data.
"""

import pytest

from wagewheel.llm import queries
from wagewheel.llm.extraction import extract_text
from wagewheel.llm.language_model import ClassModel
from wagewheel.llm.secret_scan import redact_secrets, scan_secrets
from wagewheel.llm.simhash import fingerprint
from wagewheel.llm.sketches import Sketcher
from wagewheel.llm.toxicity import ToxicityModel

INVALID_UTF8 = b"caf\xe9 \xff caf\xe9 password=n0tARealOne cut \xe2\x82"
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    """Return two versions of a text: one with invalid bytes, one with replacement characters."""
    df = spark.createDataFrame(
        [(1, INVALID_UTF8), (2, DECODED_TEXT.encode())], "doc_id long, text binary"
    )
    return df.coalesce(1).selectExpr(
        "doc_id", "string(text) AS text", "'web' AS source"
    )


def common_value(df, column):
    (from_invalid,), (from_decoded,) = df.select(column).collect()
    assert from_invalid == from_decoded
    return from_invalid


def test_secrets(docs):
    (secret,) = common_value(scan_secrets(docs), "secrets")
    assert DECODED_TEXT[secret.start : secret.end] == "n0tARealOne"
    assert common_value(redact_secrets(docs), "text") == DECODED_TEXT.replace(
        "n0tARealOne", "[REDACTED]"
    )


def test_extraction(docs):
    pages = docs.selectExpr(
        "'https://a.example/' AS url", "'<p>' || text || '</p>' AS html"
    )
    assert common_value(extract_text(pages), "text") == DECODED_TEXT


def test_packing(docs):
    assert common_value(queries.build_packing_manifest(docs), "ids_crc32")


def test_sketches_and_simhash(docs):
    assert common_value(docs, Sketcher().sketch("text"))
    assert common_value(docs, fingerprint("text"))


def test_language_model(docs):
    assert (
        common_value(ClassModel.fit(docs).score(docs), "n_known")
        == len(DECODED_TEXT.split()) + 1
    )


def test_toxicity(docs):
    model = ToxicityModel.fit(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert common_value(model.score(docs), "score") < 0.01

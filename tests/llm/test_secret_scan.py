"""All credentials in these tests are fake."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from wagewheel.llm import queries
from wagewheel.llm.secret_scan import Ownership, redact_secrets, scan_secrets

HEX = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
VENDOR_TOKEN = "ghp_" + "madeUp0123456789abcdefgh"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    matches = [(*m.span(), 0, 8) for m in assignments if len(m[2]) >= 8]
    matches += [(*m.span(), 1, 16) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    matches += [(*m.span(), 2, 32) for m in re.finditer("[0-9a-f]+", text)]
    spans = sorted(
        (start, kind, end)
        for start, end, kind, min_len in matches
        if end - start >= min_len
    )
    return ",".join(
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in spans
    )


def test_base_spans_match_reference_on_sample_data(spark, sample, sample_rows):
    expected = {
        row["doc_id"]: base_spans(row["text"]) for row in sample_rows("documents")
    }
    rows = queries.secret_spans(spark, sample).collect()
    assert len(rows) == len(expected) and any(expected.values())
    for row in rows:
        spans = expected[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))
        assert set(spans.split(",")) <= {"", *row.spans.split(",")}


def test_assignment_spans_start_at_key_name(spark, documents, tmp_path):
    cases = {
        None: "",
        "password = seven77": "",
        f"😀 TOKEN = '{HEX}'": "assign:2:43,hex:11:43",
        f"{HEX}api_key={AWS_ACCESS_KEY}": "hex:0:33,assign:32:60,access:40:60",
        f"{AWS_ACCESS_KEY}SECRET: madeup99": "access:0:26,assign:20:36",
    }
    documents(enumerate(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, (text, spans) in zip(rows, cases.items(), strict=True):
        assert row.spans == spans == base_spans(text or "")
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))


def test_base_spans_match_reference_on_fuzzed_text(spark, documents, tmp_path):
    fragments = [
        HEX,
        HEX[:16],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:12],
        VENDOR_TOKEN,
        *"=: '\"\n\0-é😀",
        " = ",
        "xxxxxxxx",
    ]
    fragments += [
        "Token",
        "passwd=",
        "APIKEY:",
        "api_key",
        "ſecret=",
        "apıkey=",
        "Bearer ",
        "eyJ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(3000)]
    documents(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, map(base_spans, texts), strict=True):
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))


def test_scan_handles_edge_case_texts(documents):
    cases = {
        None: "",
        "": "",
        f"😀 TOKEN = '{HEX}'": "assign:11:43,hex:11:43",
        "token: token: abcdefghi": "",
        "to\N{KELVIN SIGN}en=abcdefghi": "",
        f"{AWS_ACCESS_KEY[:15]} {HEX[:31]}": "",
        f"api_key={AWS_ACCESS_KEY}": "assign:8:28,access:8:28",
        f"see {VENDOR_TOKEN} or db://me:madeup99@host": "vendor:4:32,url:44:52",
        "a b " * 500_000 + AWS_ACCESS_KEY: "access:2000000:2000020",
        "Qm9n" + "dXMgdmFsdWUgZm9yIGEgdGVzdCAxMjM0NTY3": "random:0:40",
        "Donaudampfschifffahrtsgesellschaftskapitaen": "",
    }
    rows = scan_secrets(documents(enumerate(cases))).collect()
    assert {
        row.text: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.secrets)
        for row in rows
    } == cases


def test_repository_and_owner_counts_distinguish_examples_from_leaks(documents):
    rows = [
        (n, f"manual {n} {AWS_ACCESS_KEY} {VENDOR_TOKEN}", f"owner{n}")
        for n in range(4)
    ]
    rows += [(10 + n, f"service {n} password=one0wner1", "acme") for n in range(4)]
    rows += [(20 + n, f"mirrored leak {HEX}", f"owner{n}") for n in range(4)]
    rows += [(None, "password=changeme", None)] * 2
    scanned_df = scan_secrets(
        documents(rows), Ownership(example_repositories=3, example_owners=3)
    )
    secrets = [secret for row in scanned_df.collect() for secret in row.secrets]
    assert Counter((s.kind, s.repositories, s.owners, s.verdict) for s in secrets) == {
        ("access", 4, 4, "example"): 4,
        ("assign", 4, 1, "live"): 4,
        ("hex", 1, 4, "live"): 4,
        ("assign", 1, 1, "placeholder"): 2,
    }


def test_redaction_masks_live_secrets_only(documents):
    rows = [
        (1, f"é token={HEX} and {AWS_ACCESS_KEY}"),
        (2, None),
        (3, ""),
        (4, "clean"),
        (4, "clean"),
    ]
    docs_df = documents(
        [*rows, (5, AWS_ACCESS_KEY), (6, "secret: changeme")]
    ).withColumns(
        {
            "n_chars": lit(-1),
            "secrets": lit("mine"),
            "owner": lit("mine"),
            "row": lit(0),
        }
    )
    redacted_df = redact_secrets(docs_df, mask="#", length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert sorted(
        (r.doc_id, r.text, r.n_chars, r.secrets) for r in redacted_df.collect()
    ) == [
        (1, "é token=# and #", 15, "mine"),
        *((doc_id, text, -1, "mine") for doc_id, text in rows[1:]),
        (5, "#", 1, "mine"),
        (6, "secret: changeme", -1, "mine"),
    ]


def test_empty_input(documents):
    assert redact_secrets(documents([])).collect() == []

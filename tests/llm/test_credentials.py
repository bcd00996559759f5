"""Tests for credential scanning against a Python regex reference. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

from speciesmill.llm.credentials import redact_credentials, with_credentials
from speciesmill.llm.queries import secret_scan
from tests.helpers import index_by, read_input_rows, rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

FAKE_ACCESS_KEY = "AKIA" + "TESTONLY00000000"
FAKE_SECRET = "madeUp0Value/forThe+Test1234567890abcdEF"
HEX_SECRET = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_secret_spans(text, group=2):
    text = text or ""
    spans = [
        (*match.span(group), "assign")
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


def get_reported_credentials(spark, texts, **options):
    rows_by_id = index_by(
        "doc_id", with_credentials(make_documents(spark, texts), **options)
    )
    return [rows_by_id[doc_id]["credentials"] for doc_id in range(len(texts))]


def test_strong_spans_match_regex_reference_on_random_texts(spark, like_a_cluster):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀é",
    ]
    fragments += [
        "abc",
        "abcdef",
        "token=",
        "secret = '",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        HEX_SECRET[:23],
        HEX_SECRET,
        "pwd=x",
        "user=me",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    for text, spans in zip(texts, get_reported_credentials(spark, texts)):
        assert [
            (span["start"], span["end"], span["kind"])
            for span in spans
            if span["strong"]
        ] == find_secret_spans(text)


def test_weak_spans_are_reported_only_in_identifier_secret_pairs(spark):
    cases = {
        f"just {FAKE_SECRET} alone": [],
        "user=alice at https://db.example.com and host: other.example.com": [],
        f"{FAKE_SECRET} pwd=x": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 257}\n\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"pwd=x{' ' * 9000}user=bob": [("passcode", "x"), ("account", "bob")],
        f"{FAKE_SECRET}{' ' * 256}{FAKE_ACCESS_KEY}": [
            ("opaque", FAKE_SECRET),
            ("access", FAKE_ACCESS_KEY),
        ],
        "DB_USER=bob password: ab!": [("account", "bob"), ("passcode", "ab!")],
        "postgres://bob:s3!x@db.example.com:5432/app": [
            ("userinfo", "s3!x"),
            ("url", "db.example.com:5432"),
        ],
        "host=10.0.0.1 password=hunter22": [
            ("host", "10.0.0.1"),
            ("assign", "hunter22"),
        ],
        f"see https://example.com/{FAKE_SECRET}": [],
    }
    for (text, expected), spans in zip(
        cases.items(), get_reported_credentials(spark, list(cases))
    ):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == expected, text
        if len(spans) == 2:
            assert [span["linked_to"] for span in spans] == [
                spans[1]["start"],
                spans[0]["start"],
            ]


def test_spans_link_to_nearest_counterpart_in_same_paragraph(spark, like_a_cluster):
    rng = random.Random(5)
    fragments = [
        ("", FAKE_ACCESS_KEY, False),
        ("user=", "bob", False),
        ("host=", "db", False),
    ]
    fragments += [("", HEX_SECRET, True), ("pwd=", "x", True)]
    texts, expected = [], []
    for _ in range(200):
        text, paragraph, spans, links = "", 0, [], {}
        for prefix, value, is_secret in rng.choices(fragments, k=rng.randint(1, 9)):
            spans.append(
                (len(text + prefix), len(text + prefix + value), paragraph, is_secret)
            )
            separator = rng.choice([" ", " " * 300, " " * 300, " " * 700, "\n\n"])
            text, paragraph = text + prefix + value + separator, paragraph + (
                separator == "\n\n"
            )
        for start, end, paragraph, is_secret in spans:
            candidates = [
                (max(a - end, start - b), a)
                for a, b, *attrs in spans
                if attrs == [paragraph, not is_secret]
            ]
            if candidates or text[start:end] in (FAKE_ACCESS_KEY, HEX_SECRET):
                links[start] = min(candidates)[1] if candidates else None
        texts.append(text)
        expected.append(links)
    assert [
        {span["start"]: span["linked_to"] for span in spans}
        for spans in get_reported_credentials(spark, texts)
    ] == expected


def test_redacts_secret_far_from_its_identifier(spark):
    text = (
        f"{FAKE_ACCESS_KEY}\n{'filler ' * 100}\naws_secret_access_key = {FAKE_SECRET}"
    )
    [row] = rows(redact_credentials(make_documents(spark, [text])))
    assert row["text"] == text.replace(FAKE_ACCESS_KEY, "<redacted>").replace(
        FAKE_SECRET, "<redacted>"
    )


def test_long_assignment_chain_is_reported_as_one_span(spark):
    text = "user=bob " + "password=" * 200_000
    actual = [
        (span["kind"], span["start"], span["end"])
        for span in get_reported_credentials(spark, [text])[0]
    ]
    assert actual == [("account", 5, 8), ("assign", 18, len(text))]


def test_redaction_handles_edge_case_rows(spark):
    repeated_secrets = "é token=abcdef123 " * 20_000
    cases = [
        (
            1,
            f'😀 token = "{HEX_SECRET}" é {FAKE_ACCESS_KEY}',
            '😀 token = "<redacted>" é <redacted>',
        ),
        (2, HEX_SECRET, "<redacted>"),
        (2, HEX_SECRET, "<redacted>"),
        (2, "clean", "clean"),
        (
            None,
            "user=bob password=hunter22!x at ftp://example.com",
            "user=<redacted> password=<redacted> at ftp://example.com",
        ),
        (3, None, None),
        (4, "", ""),
        (5, repeated_secrets, repeated_secrets.replace("abcdef123", "<redacted>")),
    ]
    ids, texts, expected = zip(*cases)
    docs_df = with_conflicting_columns(make_documents(spark, texts, ids))
    redacted_df = redact_credentials(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert sorted(
        ((row["doc_id"], row["text"]) for row in rows(redacted_df)), key=str
    ) == sorted(zip(ids, expected), key=str)


def test_secret_scan_matches_regex_reference_on_sample_corpus(spark, tables):
    actual = index_by("doc_id", secret_scan(spark, tables))
    for doc in read_input_rows(tables, "documents"):
        spans, row = find_secret_spans(doc["text"], group=0), actual.pop(doc["doc_id"])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(formatted_spans) <= set(row["spans"].split(","))
    assert not actual


def test_secret_scan_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = {
        f"😀 Token = '{HEX_SECRET}'": (
            "assign:2:43,hex:11:43",
            "assign:2:43,hex:11:43",
        ),
        f"{FAKE_ACCESS_KEY}SECRET=abcdef": (
            "access:0:26,assign:20:33",
            "access:0:26,assign:20:33",
        ),
        "user=bob password=hunter22!x": (
            "assign:9:26",
            "account:5:8,assign:9:26,passcode:18:28",
        ),
        "token=short": ("", ""),
        None: ("", ""),
    }
    make_documents(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = index_by("doc_id", secret_scan(spark, str(tmp_path)))
    for doc_id, (base_spans, all_spans) in enumerate(cases.values()):
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(base_spans.encode()).hexdigest()
        )
        assert actual[doc_id]["spans"] == all_spans


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(with_credentials(with_conflicting_columns(make_documents(spark, []))))
        == []
    )

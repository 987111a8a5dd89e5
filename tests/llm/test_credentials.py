"""Tests for secret scanning. All credentials here are fake and grant no access."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from patronage.llm.credentials import DETECTORS, find_secrets, redact_secrets
from patronage.llm.queries import secret_scan
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.made_up_corpus import documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_OPAQUE_TOKEN = "MadeUp0" * 6

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_STRONG_PATTERNS = [
    (
        "assign",
        rf"""(?ia)({_SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def _expected_spans(text, max_distance):
    def get_paragraph_index(span):
        return len(
            [b for b in re.finditer(r"\n[ \t\r]*\n", text) if b.start() <= span[0]]
        )

    def is_complement(other, span):
        is_nearby = (
            0 <= other[0] - span[2] <= max_distance
            or 0 <= span[0] - other[2] <= max_distance
        )
        secret_flags = {DETECTORS[s[1]].role == "secret" for s in (span, other)}
        return (
            is_nearby
            and len(secret_flags) == 2
            and get_paragraph_index(other) == get_paragraph_index(span)
        )

    weak_patterns = [
        (d.kind, f"(?a){d.pattern}", d.group, d.min_length) for d in DETECTORS[3:]
    ]
    candidates = [
        (match.start(group), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(
            _STRONG_PATTERNS + weak_patterns
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
        and re.search(DETECTORS[priority].requires, match[group])
    ]
    strong_spans = [span for span in candidates if span[1] < len(_STRONG_PATTERNS)]
    uncovered_spans = [
        c
        for c in candidates
        if not any(s[0] <= c[0] and c[2] <= s[2] for s in strong_spans)
    ]
    return sorted(
        strong_spans
        + [
            c
            for c in uncovered_spans
            if any(is_complement(other, c) for other in candidates)
        ]
    )


def _redact_spans(text, spans):
    masked_positions = {pos for start, _, end, _ in spans for pos in range(start, end)}
    masked_text = "".join(
        "\0" if pos in masked_positions else char for pos, char in enumerate(text)
    )
    return re.sub("\0+", "[REDACTED]", masked_text)


@pytest.fixture(scope="module")
def jumbled():
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:23],
        FAKE_OPAQUE_TOKEN,
        "Token = '",
        "api_key:",
        "pwd=",
        "password=",
        "user: ",
    ]
    fragments += ["h0st!", "db://a.example", "host=a.example"]
    fragments += [" ", " ", " ", "😀 é ", "\n\n", "x y " * 9]
    rng = random.Random(0)
    return [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(500)]


def test_spans_match_brute_force(spark, jumbled):
    detected_kinds = set()
    for row in find_secrets(documents(spark, jumbled), reach=30).collect():
        assert [tuple(span[:4]) for span in row.secrets] == _expected_spans(
            row.text, 30
        ), row.text
        detected_kinds |= {span.kind for span in row.secrets}
    assert detected_kinds == {detector.kind for detector in DETECTORS}


def test_redacts_exactly_the_detected_spans(spark, jumbled):
    redacted_df = redact_secrets(documents(spark, jumbled), reach=30).select(
        "doc_id", "text"
    )
    assert_same_rows(
        redacted_df, [(n, _redact_spans(t, _expected_spans(t, 30))) for n, t in jumbled]
    )


def test_scan_includes_key_name_in_assignment_span(spark, tmp_path):
    cases = [
        (f'😀 Token = "{FAKE_HEX_SECRET}"', (1, 0, 1), "assign:2:43,hex:11:43", ""),
        (
            f"{FAKE_HEX_SECRET} api_key:{FAKE_ACCESS_KEY}",
            (1, 1, 1),
            "hex:0:32,assign:33:61,access:41:61",
            "",
        ),
        ("passwd=horse42 user=alice", (1, 0, 0), "assign:0:14", ",login:20:25"),
        ("token=short", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs_df = documents(spark, enumerate(text for text, *_ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            n,
            *counts,
            sha256(strong_spans.encode()).hexdigest(),
            strong_spans + weak_spans,
        )
        for n, (_, counts, strong_spans, weak_spans) in enumerate(cases)
    ]
    assert_same_rows(
        secret_scan(spark, str(tmp_path)).drop("base_match_sha256"), expected
    )


def test_weak_candidates_require_nearby_complementary_match(spark):
    expected_kinds = {
        f"just {FAKE_OPAQUE_TOKEN}": [],
        "user=alice at db://a.example": [],
        f"{FAKE_ACCESS_KEY} and {FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": ["access"],
        f"{FAKE_ACCESS_KEY} {'far ' * 60} {FAKE_OPAQUE_TOKEN}": ["access"],
        "host=db.example; user=alice; pwd=h0rse!": ["host", "login", "passphrase"],
    }
    rows = find_secrets(documents(spark, enumerate(expected_kinds))).collect()
    assert {
        row.text: [span.kind for span in row.secrets] for row in rows
    } == expected_kinds


def test_detects_every_secret_key_name_without_other_secrets_nearby(spark):
    key_names = "password passwd secret token apikey api_key pass passphrase pwd secret_access_key"
    case_variants = [
        convert_case(name)
        for name in key_names.split()
        for convert_case in (str.lower, str.upper)
    ]
    prefixes = [
        name + separator
        for name in case_variants
        for separator in ("=", ":", "  = ", "':", '" : ')
    ]
    texts = [f"user=alice {prefix}horse42" for prefix in prefixes]
    redacted_df = redact_secrets(documents(spark, enumerate(texts))).select("text")
    assert_same_rows(
        redacted_df, [(f"user=[REDACTED] {prefix}[REDACTED]",) for prefix in prefixes]
    )


def test_clean_rows_are_not_shuffled_when_broadcast_is_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text_expr = f"if(id % 100 = 0, '{FAKE_ACCESS_KEY}', 'the key of user: alice at db://a.example') AS text"
    docs_df = spark.range(0, 700, numPartitions=7).selectExpr("id AS doc_id", text_expr)
    rows = (
        redact_secrets(docs_df)
        .withColumn("partition", F.spark_partition_id())
        .collect()
    )
    shuffled_rows = [
        (row.doc_id, row.text) for row in rows if row.partition != row.doc_id // 100
    ]
    assert len(rows) == 700
    assert sorted(shuffled_rows) == [(n, "[REDACTED]") for n in range(0, 700, 100)]


def test_scans_rows_with_null_or_duplicate_ids_independently(spark):
    rows = [(None, FAKE_ACCESS_KEY), (None, FAKE_OPAQUE_TOKEN)]
    rows += [
        (1, f"{FAKE_HEX_SECRET} "),
        (1, f"{FAKE_HEX_SECRET} "),
        (1, f" {FAKE_HEX_SECRET}"),
        (1, None),
    ]
    rows.append((2, f"{FAKE_ACCESS_KEY} é " * 5000))
    secrets_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "secrets.start"
    )
    expected = [(None, [0]), (None, []), (1, [0]), (1, [0]), (1, [1]), (1, [])]
    assert_same_rows(secrets_df, [*expected, (2, list(range(0, 23 * 5000, 23)))])


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs, no_docs):
    clean_df = odd_docs.where("NOT doc_id <=> 8")
    redacted_df = redact_secrets(clean_df)
    assert redacted_df.columns == odd_docs.columns
    assert not re.search("Python|InArrow|Pandas", get_physical_plan(redacted_df))
    assert_same_rows(redacted_df, clean_df)
    assert find_secrets(odd_docs).where("size(secrets) > 0").select(
        "doc_id"
    ).collect() == [(8,)]
    assert find_secrets(no_docs).collect() == []

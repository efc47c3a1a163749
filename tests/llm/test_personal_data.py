"""Patterns propose, validators confirm, context scores. All personal data and credentials here are made up."""

import random
import re
import time

from ledgerfold.llm import jobs
from ledgerfold.llm.personal_data import find_personal_data, passes_luhn, passes_mod_97
from tests.llm.corpus import index_by_doc_id, make_documents, read_sample_table, sha256


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def luhn_sum(text):
    return sum(
        sum(extract_digits(str(digit * (1 + i % 2))))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
        and luhn_sum(candidate) % 10 == 0,
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


def collect_findings(spark, texts):
    results = index_by_doc_id(find_personal_data(make_documents(spark, texts)))
    return [
        [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in results[doc_id]["findings"]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97(
        "GB83WEST12345698765432"
    )


def test_matches_are_validated_and_scored_by_context(spark):
    cases = {
        "x 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.7)],
        "😀 Visa: 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "invoice 4111111111111111": [("card", "4111111111111111", 0.45)],
        "card 4111111111111112, or 4111111111111111 2024": [],
        "256.1.1.1 and 10.0.0.255.7": [("ip", "10.0.0.255", 0.6)],
        "to GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN GB83WEST12345698765432": [],
        "SSN 219-09-9999": [("ssn", "219-09-9999", 0.75)],
        "part 219-09-9999": [],
        "SSN 000-09-9999": [],
        "call (555) 010-4477 or 555-010-4478": [
            ("local_phone", "(555) 010-4477", 0.65),
            ("local_phone", "555-010-4478", 0.65),
        ],
        "call +1 (555) 010-4477": [("phone", "+1 (555) 010-4477", 0.95)],
        "lot 555-010-4477": [],
        'token = "0a1b2c3d4e5f60718293a4b5"': [
            ("secret", "0a1b2c3d4e5f60718293a4b5", 0.65)
        ],
        "commit: 0a1b2c3d4e5f60718293a4b5": [],
    }

    assert dict(zip(cases, collect_findings(spark, list(cases)))) == cases


def test_overlapping_findings_are_masked_together(spark):
    results = index_by_doc_id(
        find_personal_data(
            make_documents(spark, ["é ann@10.0.0.1.example, +44 20 7946 0000.", None])
        )
    )

    assert [span["kind"] for span in results[0]["findings"]] == ["email", "ip", "phone"]
    assert (results[0]["masked_text"], results[1]["masked_text"]) == (
        "é <EMAIL>, <PHONE>.",
        "",
    )


def test_long_repetitive_inputs_are_scanned_in_linear_time(spark):
    prefixes = [unit * 400_000 for unit in ("a", "1", "1 ", "A1")] + [
        "+1" + "(" * 400_000,
        "0" * 400_000 + "9999.1.1.1",
    ]
    start_time = time.monotonic()

    findings = collect_findings(
        spark, [f"{prefix} @ a@b.example" for prefix in prefixes]
    )

    assert findings == [[("email", "a@b.example", 0.8)]] * len(prefixes)
    assert time.monotonic() - start_time < 60


def test_job_matches_reference_rules(spark, sample, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@.._-+ (1",
        "25",
        "256",
        "0",
        "é",
        "b.c",
        "1.2",
        "4111",
        "1111111111111117",
        "+12345678",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)] + [None, ""]
    texts += [row["text"] for row in read_sample_table(sample, "documents")]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    results = index_by_doc_id(jobs.personal_data_spans(spark, str(tmp_path)))

    for doc_id, text in enumerate(texts):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        expected_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert list(results[doc_id].values())[1:6] == [
            *map(len, spans_by_kind),
            sha256(expected_spans),
        ], text
        assert results[doc_id]["spans"].startswith(expected_spans)
    assert all(
        any(row[f"n_{kind}"] for row in results.values()) for kind in REFERENCE_RULES
    )

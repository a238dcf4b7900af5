"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time
from hashlib import sha256

from shelfcast.llm import queries
from shelfcast.llm.pii import find_personal_data, redact_personal_data
from shelfcast.llm.pii_rules import find_identifier_spans, find_rule_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_column, run_sql, table

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    luhn = sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    return [
        (kind, *m.span())
        for kind, regex in PII_PATTERNS.items()
        for m in re.finditer(regex, text)
        if is_valid_match(kind, m[0])
    ]


def get_context_detections(df):
    rows = df.collect()
    return {
        (row.text[span.start : span.end], span.kind)
        for row in rows
        for span in row.spans
        if not span.by_rule
    }


def test_query_matches_reference_regexes(spark, medium_tables):
    expected = []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", medium_tables)[1]:
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_rows_equal(queries.personal_data_spans(spark, medium_tables), expected)


def test_rules_match_reference_regexes_on_random_text():
    rng = random.Random(0)
    fragments = [
        *"a@@..-+ (1",
        "é😀",
        "b.c",
        "255",
        "256",
        "007",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert list(find_rule_spans(text)) == reference_spans(text), text


def test_long_repetitive_input_takes_linear_time():
    start = time.process_time()
    for fragment in ["a", "1", "1 ", "1.", "a@", "+1(", "a-", "a:", "(", "a!", "a(at)"]:
        text = fragment * 200_000 + " x@example.org"
        assert ("email", len(text) - 13, len(text)) in find_rule_spans(text)
        assert list(find_identifier_spans(text))
    assert time.process_time() - start < 10


def test_bootstraps_patterns_and_instances_iteratively(spark):
    local_numbers = [f"555-01{number:02}" for number in range(5)]
    texts = [f"Call us on +1 (202) 555-02{number:02}." for number in range(60)]
    texts += [
        f"{prefix} {number}."
        for number in local_numbers
        for prefix in ("Please call us on", "Or text")
    ]
    texts += ["Or text 555-0199.", "Order 555-0777 has left.", *["Sold 2001-2002"] * 20]
    docs = make_documents_df(spark, texts)
    first_iteration = {(number, "phone") for number in local_numbers}
    assert (
        get_context_detections(
            find_personal_data(docs, min_confidence=0.6, iterations=1)
        )
        == first_iteration
    )
    assert get_context_detections(
        find_personal_data(docs, min_confidence=0.6)
    ) == first_iteration | {("555-0199", "phone")}


def test_learns_no_pattern_from_duplicates_or_mixed_pii_types(spark):
    texts = ["write to kim@example.org"] * 50 + ["write to 12345678", "see 87654321"]
    texts += [
        f"see {value}"
        for n in range(8)
        for value in (f"192.0.2.{n}", f"user{n}@example.org")
    ]
    assert (
        get_context_detections(find_personal_data(make_documents_df(spark, texts)))
        == set()
    )


def test_detects_obfuscated_emails_and_ignores_common_strings(spark):
    texts = [f"mail me at user{i}@example.org" for i in range(20)]
    texts += [
        "mail me at kim [at] example [dot] org",
        "mail me at sam_77",
        "ask sam_77",
    ]
    # Each date matches two trusted patterns: 2 of 40 meets the minimum trusted ratio, but 2 of 41 does not.
    for date, num_untrusted in (("2021-03-14", 38), ("2021-03-15", 39)):
        texts += [
            f"mail me at {date}",
            *(f"{'o' * length} {date}" for length in range(1, num_untrusted + 1)),
        ]
    expected = {
        ("kim [at] example [dot] org", "email"),
        ("sam_77", "email"),
        ("2021-03-14", "email"),
    }
    result_df = find_personal_data(make_documents_df(spark, texts))
    assert get_context_detections(result_df) == expected
    assert result_df.filter("text = 'ask sam_77'").first().spans


def test_learns_new_pii_type_from_custom_seeds(spark):
    badges = [f"ZX-90{i:02}" for i in range(10)]
    seeds = table(
        spark,
        "instance string, kind string",
        [(badge, "badge") for badge in badges[:9]],
    )
    result_df = find_personal_data(
        make_documents_df(spark, [f"staff badge {badge}" for badge in badges]),
        seeds=seeds,
    )
    assert get_context_detections(result_df) == {(badge, "badge") for badge in badges}


def test_detects_all_access_tokens_from_few_seeds(spark, medium_tables):
    rows = run_sql("SELECT doc_id, text FROM documents", medium_tables)[1]
    tokens = sorted(
        {
            token
            for _, text in rows
            for token in re.findall(r'token = "([0-9a-f]+)"', text)
        }
    )
    assert len(tokens) >= 10
    seeds = table(
        spark,
        "instance string, kind string",
        [(token, "secret") for token in tokens[:4]],
    )
    result_df = find_personal_data(
        make_documents_df(spark, rows), seeds=seeds, unknown_weight=0.0
    )
    assert get_context_detections(result_df) == {(token, "secret") for token in tokens}


def test_redaction_changes_only_detected_spans(spark):
    redactions = {
        "😀 kim@example.org, 192.0.2.1\n": "😀 [EMAIL], [IP]\n",
        "root@192.0.2.1 paid 4111-1111-1111-1111": "[EMAIL] paid [CARD]",
        "filler " * 50_000 + "+44 20 7946 0000": "filler " * 50_000 + "[PHONE]",
    }
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "300.1.1.1 is none", *redactions]
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(doc_id, redactions.get(text, text), "own") for doc_id, text in rows]
    assert_rows_equal(redacted_df.select("doc_id", "text", "spans"), expected)
    assert (
        sum(map(len, collect_column(find_personal_data(docs), "spans", "doc_id")))
        == 3 * 6
    )


def test_handles_empty_input(spark):
    assert redact_personal_data(make_documents_df(spark, [])).collect() == []

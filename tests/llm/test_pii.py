"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import random
import re

from pyspark.sql import functions as F

from fleetlens.llm.pii import mask_pii, find_pii_spans
from tests.helpers import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list, **options) -> list[list]:
    return [
        spans
        for _, spans in collect_sorted(
            make_documents_df(spark, texts), "doc_id", find_pii_spans("text", **options)
        )
    ]


def test_spans_match_reference_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        *"a@b.c x.y@mail.example.org 10.0.0.1 256.1.1.1 0000000000007.1.2.3 4111111111111111 +1 555-0100".split(),
        *[
            "4111 1111-1111 1111",
            "+44 (20) 7946 0958",
            " version ",
            "000000000000",
            *" .-_@+()7é😀\n",
        ],
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "x 4111111111111111": [("card", 0.75)],
        "x 4111111111111112": [],
        "Visa: 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the invoice": [("card", 0.55)],
        "card" + " " * 41 + "4111111111111111": [("card", 0.75)],
        "GB82 WEST 1234 5698 7654 32 OK": [("iban", 0.85)],
        "IBAN GB82WEST12345698765433": [],
        "SSN 219-09-9999": [("ssn", 0.7)],
        "SSN 666-09-9999 and, much later in the same text, part 219-09-9999": [],
        "call (212) 555-0142": [("local_phone", 0.7)],
        "lot 212-555-0142": [],
    }
    actual = collect_pii_spans(spark, list(cases))
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        cases.values()
    )
    assert collect_pii_spans(
        spark, ["version 1.2.3.4", "ip 1.2.3.4"], min_score=0.6
    ) == [[], [("ip", 3, 10, 1.0)]]


def test_handles_long_inputs_and_many_matches(spark):
    dense_pii_text = "é a@b.co 1.2.3.4, " * 3000
    long_texts = [
        "7" * 200_000 + ".1",
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "+1" + "(" * 200_000,
    ]
    actual = collect_pii_spans(spark, [dense_pii_text, *long_texts])
    assert [span[:3] for span in actual[0]] == reference_spans(dense_pii_text)
    assert [[span[:3] for span in spans] for spans in actual[1:]] == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        [],
    ]


def test_masks_only_pii_without_python_udfs_or_shuffles(spark):
    cases = {
        None: None,
        "": "",
        "\N{BOM}😀 a@b.co\N{BOM}é 1.2.3.4": "\N{BOM}😀 [EMAIL]\N{BOM}é [IP]",
        "to me@10.0.0.1.example.org now": "to [EMAIL] now",
        "me@x.4111 1111 1111 1111!": "[EMAIL]!",
        "a@b.co, " * 300: "[EMAIL], " * 300,
    }
    masked_df = mask_pii(
        make_documents_df(spark, list(cases)).withColumn("spans", F.lit(1))
    )
    assert collect_sorted(masked_df) == [
        (doc_id, text, 1) for doc_id, text in enumerate(cases.values())
    ]
    assert not re.search(
        "Python|Arrow|Exchange",
        masked_df._jdf.queryExecution().executedPlan().toString(),
    )

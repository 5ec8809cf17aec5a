import random
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm.line_rules import (
    LineFrequencyLimits,
    remove_frequent_lines,
    compute_text_metrics,
    is_too_short_or_repetitive,
)
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab#é😀   \n\n\r", k=rng.randrange(80)))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "x y z", "x y z", generate_prose(rng, 50_000)]
    actual = collect_sorted(
        make_documents_df(spark, texts), "doc_id", compute_text_metrics("text")
    )
    assert [tuple(metrics) for _, metrics in actual] == [
        reference_metrics(text) for text in texts
    ]


def test_length_and_repetition_checks_pass_at_exact_thresholds(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join(map(str, [*range(n_distinct), *range(n_repeated)]))

    texts = [make_text(49, 0), make_text(50, 0), make_text(45, 15), make_text(44, 15)]
    actual = collect_sorted(
        make_documents_df(spark, texts),
        "doc_id",
        is_too_short_or_repetitive(compute_text_metrics("text")),
    )
    assert [failed for _, failed in actual] == [True, False, False, True]


def test_removes_frequent_lines_per_host(spark):
    body = "words that only this text has"
    cases = [
        (1, "a", f"Copyright 2020!\n{body}\n\n---", f"{body}\n\n---", 1, False),
        (2, "a", "two\ncopyright  2021\nCOPYRIGHT 7", "two", 2, True),
        (3, "a", "copyright 1\nthree", "three", 1, False),
        *[(4, "a", "twice only\nfour", "twice only\nfour", 0, False)] * 3,
        (5, "a", "twice only\ntwice only", "twice only\ntwice only", 0, False),
        (6, "b", "Copyright 2020!", "Copyright 2020!", 0, False),
        *[(doc_id, None, "no host", "", 1, True) for doc_id in (7, 8, None)],
        (8, None, "same id, other text", "same id, other text", 0, False),
        (9, "a", None, "", 0, True),
        (10, "a", " \n", " \n", 0, True),
    ]
    documents_df = spark.createDataFrame(
        [case[:3] for case in cases], SOURCE_DOCUMENTS_SCHEMA
    ).coalesce(2)
    documents_df = documents_df.withColumns(
        {"removal": F.lit(1), "host": F.lit(2), "depleted": F.lit("old")}
    )
    cleaned_df = remove_frequent_lines(
        documents_df, LineFrequencyLimits(max_documents=2, max_share=1.0)
    )
    columns = (
        "doc_id",
        "source",
        "text",
        "clean_text",
        "n_removed_lines",
        "depleted",
        "removal",
        "host",
    )
    assert collect_sorted(cleaned_df, *columns) == sort_rows(
        (*case, 1, 2) for case in cases
    )


def test_line_removal_respects_max_share_of_host_documents(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, host, generate_prose(rng, 30) + "\nfooter" * (doc_id < 4))
        for host, n_documents in (("small", 79), ("large", 80))
        for doc_id in range(n_documents)
    ]
    cleaned_df = remove_frequent_lines(
        spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA).coalesce(2)
    )
    assert collect_sorted(cleaned_df.groupBy("source").sum("n_removed_lines")) == [
        ("large", 0),
        ("small", 4),
    ]

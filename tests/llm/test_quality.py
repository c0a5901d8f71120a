"""Tests for line-level quality rules, and for base metrics against SQL. All texts are synthetic."""

import re
import time
from collections import Counter
from random import Random

from pyspark.sql.functions import lit

from foldwright.llm import quality
from foldwright.llm.duckdb_sql import BASE_QUALITY_METRICS_SQL
from foldwright.llm.quality import apply_quality_rules
from foldwright.llm.queries import quality_results
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_input,
    collect_sorted_rows,
)

ARTICLE = generate_text(Random(0), 80)
FAILING_LINES = {
    "Home | News | Sport | Weather": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "Read more »": "navigation",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}
PASSING_LINES = [
    "",
    '"Is it 5 % off?"',
    "It ends here. Or so we",
    "今天天气很好。",
    f"On the privacy policy: {ARTICLE}",
]


def test_line_rules_remove_only_failing_lines(spark):
    texts = [f"{line}\n{ARTICLE}" for line in [*FAILING_LINES, *PASSING_LINES]]
    results = (
        apply_quality_rules(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    for row, rule in zip(results, FAILING_LINES.values()):
        assert (row.clean_text, row[f"n_{rule}_lines"], row.kept) == (ARTICLE, 1, True)
    assert [row.clean_text for row in results[len(FAILING_LINES) :]] == texts[
        len(FAILING_LINES) :
    ]


def test_thresholds_apply_at_exact_character_and_word_limits(spark):
    fifty_words = generate_text(Random(1), 50).split()
    texts = [
        f"{ARTICLE}\n{'x' * len(ARTICLE)}",
        f"{ARTICLE}\n{'x' * (len(ARTICLE) + 1)}",
        " ".join(fifty_words),
        " ".join(fifty_words[1:]),
        " ".join(["so"] * 50 + fifty_words),
        " ".join(["so"] * 51 + fifty_words),
    ]
    result_df = apply_quality_rules(create_documents_df(spark, texts)).select(
        "doc_id", "base_failed", "kept"
    )
    passed = (False, True)
    failed_line_rules = (False, False)
    failed_base_rules = (True, False)
    expected = [
        passed,
        failed_line_rules,
        passed,
        failed_base_rules,
        passed,
        failed_base_rules,
    ]
    assert [row[1:] for row in collect_sorted_rows(result_df)] == expected


def test_base_metrics_match_reference_sql(spark, small, tmp_path):
    texts = [row[1] for row in make_edge_case_rows()] + [
        "a b c a b c d a b",
        "x\n \nx\n \nx\r",
        "#a*<|>",
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (small, str(tmp_path)):
        result_df = quality_results(spark, data_dir)
        assert_matches_sql(
            result_df.select(result_df.columns[:7]), data_dir, BASE_QUALITY_METRICS_SQL
        )


def plain_failure(line: str) -> str | None:
    def count_matches(pattern: str) -> int:
        return len(re.findall(pattern, line, re.ASCII))

    is_short = len(line) <= 200
    lowercased = line.lower()
    normalized = " ".join(
        "".join(char if char.isalpha() else " " for char in lowercased).split()
    )
    is_noisy = count_matches(quality.SYMBOL) + count_matches(
        quality.REPEATED_PUNCTUATION
    ) > max(len(line) * 0.04, 2)
    violations = {
        "navigation": (is_short and normalized in quality.NAVIGATION_PHRASES)
        or count_matches(quality.SEPARATOR) > max(len(line) * 0.03, 1),
        "boilerplate": is_short
        and any(phrase in lowercased for phrase in quality.BOILERPLATE_PHRASES),
        "punctuation": is_noisy or not count_matches(quality.SENTENCE_END),
    }
    return (
        next(filter(violations.get, violations), None)
        if line.encode().split()
        else None
    )


def compute_reference_quality_result(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    nonblank_lines = [line for line in lines if line.encode().split()]
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    failures = list(map(plain_failure, lines))
    clean_lines = [line for line, failure in zip(lines, failures) if failure is None]
    removed_fraction = (len("".join(lines)) - len("".join(clean_lines))) / max(
        len("".join(lines)), 1
    )
    return (
        *(len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))),
        *(
            len(nonblank_lines) - len(set(nonblank_lines)),
            len(repeated_positions),
            base_failed,
        ),
        not base_failed and removed_fraction <= 0.5,
        *map(failures.count, ("navigation", "boilerplate", "punctuation")),
        *(removed_fraction, "\n".join(clean_lines)),
    )


def test_all_columns_match_reference(spark, tiny):
    rng = Random(2)
    lines = [*FAILING_LINES, *PASSING_LINES, ARTICLE]
    texts = read_input(tiny, "documents")["text"].to_pylist() + [
        row[1] for row in make_edge_case_rows()
    ]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(100)]
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            apply_quality_rules(create_documents_df(spark, texts))
        )
    ]
    assert actual == [compute_reference_quality_result(text or "") for text in texts]


def test_filtering_many_lines_finishes_within_time_limit(spark):
    lines = [f"Line {i} says {i + 1} things." for i in range(20_000)]
    result_df = apply_quality_rules(create_documents_df(spark, ["\n".join(lines)]))
    start_time = time.monotonic()
    assert result_df.filter("kept").count() == 1
    assert time.monotonic() - start_time < 60


def test_edge_case_rows_are_evaluated_without_shuffle(odd_documents):
    result_df = apply_quality_rules(odd_documents.withColumn("KEPT", lit("stale")))
    passing_ids = [
        row[0] for row in collect_sorted_rows(result_df.filter("kept").select("doc_id"))
    ]
    assert passing_ids == [None, -(2**62), 10, 11, 12, 20, 20, 20, 21, 21, 2**62 + 1]
    assert "Exchange" not in get_physical_plan(result_df)
    assert_extra_columns_preserved(result_df)


def test_empty_input_returns_no_rows(no_documents):
    assert apply_quality_rules(no_documents).collect() == []

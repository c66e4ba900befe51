import random
from collections import Counter

import pytest

from dimhistory.llm.quality_rules import (
    POLICIES,
    RULES,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    evaluate_rules,
    rules_to_mask,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    column,
    create_corpus,
    create_dirty_corpus,
    generate_text,
)
from tests.support import get_executed_plan, collect_sorted_tuples

CLEAN_TEXT = generate_text(1, 120)
CLEAN_LINES = CLEAN_TEXT.split("\n")

# Synthetic texts that each violate exactly one rule.
FAILING_TEXTS_BY_RULE = {
    "too_short": generate_text(1, 19),
    "repeated_passages": " ".join(CLEAN_LINES + CLEAN_LINES[:3]),
    "repeated_lines": "\n".join(f"{line}\nread more" for line in CLEAN_LINES),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "kalominesutaripo "),
    "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(f"- {line}" for line in CLEAN_LINES),
    "trailing_off": "\n".join(f"{line}... " for line in CLEAN_LINES),
}


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = create_corpus(
        spark,
        [*FAILING_TEXTS_BY_RULE.values(), CLEAN_TEXT, generate_text(1, 19).upper()],
    )
    return build_ledger(docs_df, str(tmp_path_factory.mktemp("rules") / "ledger"))


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "b\r\n", "\n", "é#\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 100_000,
        f"{generate_text(1, 30_000)} {generate_text(1, 9)}",
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *brute_force_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(build_ledger(create_corpus(spark, texts)), *columns)
        == expected
    )


def test_each_rule_sets_its_own_bit(ledger):
    assert list(FAILING_TEXTS_BY_RULE) == list(RULES)
    assert collect_sorted_tuples(
        apply_policy(ledger).filter("doc_id < 10"),
        "doc_id",
        "failures",
        "reasons",
        "kept",
    ) == [
        *((index, 1 << index, rule, False) for index, rule in enumerate(RULES)),
        (9, 0, "", True),
    ]


@pytest.mark.parametrize("version", POLICIES)
def test_policy_enforces_only_its_own_rules(ledger, version):
    kept_by_doc_id = column(apply_policy(ledger, version), "kept")
    assert {
        rule for index, rule in enumerate(RULES) if not kept_by_doc_id[index]
    } == set(POLICIES[version])


def test_ablations_report_marginal_impact_of_each_rule(ledger):
    ablations_by_rule = {
        row.rule: tuple(row)[1:] for row in compute_rule_ablations(ledger).collect()
    }
    assert ablations_by_rule.keys() == RULES.keys()
    assert ablations_by_rule["shouting"] == (
        2,
        1,
        120,
        2,
        rules_to_mask(["shouting"]),
        rules_to_mask(["shouting", "too_short"]),
    )


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        apply_policy(
            evaluate_rules(
                spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
            )
        )
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all(text") == 1


def test_preserves_all_rows_of_dirty_corpus(spark):
    docs_df = create_dirty_corpus(spark)
    evaluated_df = apply_policy(build_ledger(docs_df))
    assert collect_sorted_tuples(evaluated_df, "doc_id") == collect_sorted_tuples(
        docs_df, "doc_id"
    )
    assert column(evaluated_df, "reasons")[0] == "too_short"


def test_handles_empty_corpus(spark):
    ledger_df = build_ledger(create_corpus(spark, []))
    assert apply_policy(ledger_df).collect() == []
    assert collect_sorted_tuples(
        compute_rule_ablations(ledger_df, 1), "failing_docs", "kept_docs_without"
    ) == [(0, 0), (0, 0)]

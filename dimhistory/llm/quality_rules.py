"""Quality rules, evaluated once into a ledger of failure bits. Only built-in functions are used.

The ledger has a narrow row per document: its measurements, and a mask with one bit for each rule that it
fails. A policy is a mask too, so applying a new version of it, or asking what each rule contributes,
reads the ledger and never the texts.

Words lie between ASCII white space. A null text is an empty one: it measures 0 throughout and fails
only ``too_short``. Every input row has its own ledger row, whether its id is null or repeated.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import Folder, materialize
from dimhistory.llm.frames import WORD_PATTERN, evaluate_once, sanitize_text

WINDOW_WORDS = 8

# When each rule fails. Its place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}

# The rules that each version of the policy enforces. A published version never changes.
POLICIES = {
    1: ("too_short", "repeated_passages"),
    2: (
        "too_short",
        "repeated_passages",
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
    ),
    3: (
        "too_short",
        "repeated_passages",
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "bullet_list",
        "trailing_off",
    ),
}
BASE_POLICY = min(POLICIES)
LATEST_POLICY = max(POLICIES)


def rules_to_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store ``evaluate_rules`` as Parquet in a new folder, by default within the shared one, and read it back."""
    if path is None:
        return materialize(evaluate_rules(docs))
    Folder(docs.sparkSession, path).write_rows(evaluate_rules(docs))
    return docs.sparkSession.read.parquet(path)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of each whole text, and the bits of the rules it fails as ``failures``."""
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = texts.withColumns({"words": words, "lines": lines}).withColumn(
        "characters", F.concat_ws("", "words")
    )
    # Most characters are a to z. The slower classes are counted on the few that are not.
    parts = parts.withColumn("rest", F.regexp_replace("characters", "[a-z]+", ""))
    measured = parts.select(
        "doc_id",
        *(
            value.cast("bigint").alias(name)
            for name, value in _build_metric_columns().items()
        )
    )
    bits = (
        F.expr(test).cast("bigint") * rules_to_mask([rule])
        for rule, test in RULES.items()
    )
    return measured.withColumn("failures", sum(bits))


def fails_policy(version: int) -> Column:
    """Whether a ledger row breaks a rule of that version of the policy."""
    return _failed_rules_mask(version) != 0


def apply_policy(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Add whether the policy keeps each row, the names of its rules that the row fails, and its version."""
    names = [
        F.when(F.col("failures").bitwiseAND(rules_to_mask([rule])) != 0, rule)
        for rule in POLICIES[version]
    ]
    return ledger.withColumns(
        {
            "kept": ~fails_policy(version),
            "reasons": F.concat_ws(",", *names),
            "policy_version": F.lit(version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, version: int = LATEST_POLICY
) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and what would be kept without it.

    ``always_with`` and ``ever_with`` are the masks of the rules that all, or any, of those documents fail.
    The ledger is first reduced to one row per mask, so the work per rule does not grow with it.
    """
    masks = ledger.groupBy(_failed_rules_mask(version).alias("broken")).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    broken = F.col("broken")

    def total(amount: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(amount))))

    def line(rule: str) -> Column:
        bit = rules_to_mask([rule])
        is_failed = broken.bitwiseAND(bit) != 0
        return F.struct(
            F.lit(rule).alias("rule"),
            total("docs", is_failed).alias("failing_docs"),
            total("docs", broken == bit).alias("regained_docs"),
            total("words", broken == bit).alias("regained_words"),
            total("docs", broken.bitwiseAND(~bit) == 0).alias("kept_docs_without"),
            F.bit_and(F.when(is_failed, broken)).alias("always_with"),
            F.bit_or(F.when(is_failed, broken)).alias("ever_with"),
        )

    return masks.agg(F.array(*map(line, POLICIES[version])).alias("lines")).select(
        F.inline("lines")
    )


def _failed_rules_mask(version: int) -> Column:
    return F.col("failures").bitwiseAND(rules_to_mask(POLICIES[version]))


def _build_metric_columns() -> dict[str, Column]:
    words, lines = F.col("words"), F.col("lines")

    def lines_with(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(lines, test))

    return {
        "n_words": F.size(words),
        "word_chars": F.length("characters"),
        "n_symbols": F.regexp_count("rest", F.lit("[#*$%&|<>]")),
        "n_non_letters": F.regexp_count("rest", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("rest", F.lit(r"\p{Lu}")),
        "n_repeat_words": F.when(
            _may_have_repeats(words), _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": lines_with(lambda line: line.rlike(r"^[ \t]*[-*•][ \t]")),
        "n_ellipsis_lines": lines_with(
            lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")
        ),
    }


def _may_have_repeats(words: Column) -> Column:
    """Whether two windows have the same hash. This spares most texts the sorting of their windows.

    The hashes of runs of 2, 4 and 8 words each come from two of the length before.
    """

    def doubled(hashes: Column, span: int) -> Column:
        def pair_up(bound: Column) -> Column:
            return F.zip_with(
                bound,
                F.slice(bound, span + 1, F.size(bound)),
                lambda one, other: F.xxhash64(one, other),
            )

        return evaluate_once(hashes, pair_up)

    hashes = words
    for level in range(WINDOW_WORDS.bit_length() - 1):
        hashes = doubled(hashes, 2**level)
    return (F.size(words) > WINDOW_WORDS) & (
        F.size(F.array_distinct(hashes)) < F.size(words)
    )


def _count_repeated_words(words: Column) -> Column:
    """The words that lie in a window found twice or more. Sorting brings equal windows side by side."""

    def window_at(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["text"].isin(
                F.get(windows, place - 1)["text"], F.get(windows, place + 1)["text"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(
            starts,
            F.slice(starts, 2, F.size(starts)),
            lambda start, following: following - start,
        )
        return F.aggregate(
            gaps, F.lit(0), lambda total, gap: total + F.least(gap, F.lit(WINDOW_WORDS))
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), window_at
    )
    return evaluate_once(evaluate_once(F.sort_array(windows), repeated_starts), covered)

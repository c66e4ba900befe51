"""Detect credentials in text using regex rules and formats learned from labeled credentials.

Labeled credentials are grouped into formats by kind and alphabet, and a probabilistic automaton is fitted
to each format. A background automaton is fitted to the corpus's non-secret long words and numbers. Every
long run of credential characters is a candidate. It is reported if its likelihood under some format is
comparable to that of the format's training examples and far higher than under the background model.
Rule matches can serve as weak labels: keys that follow ``token =`` in some documents let the model detect
other keys of the same format that appear without that context.
"""

import math
import pickle
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.automata import Automaton, infer_automaton, to_shape
from dimhistory.llm.frames import stratified_sample, sanitize_text
from dimhistory.llm.workers import with_arrow_columns


class Rule(NamedTuple):
    """A regex rule. A match of ``pattern`` counts if its capture ``group`` has at least ``min_length`` characters.

    ``hint`` is a much faster prefilter regex that matches every text containing such a match.
    """

    pattern: re.Pattern
    group: int
    min_length: int
    hint: str


KEYWORD_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""{KEYWORD_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = {
    "assign": Rule(
        re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        2,
        8,
        f"(?i){KEYWORD_PATTERN}",
    ),
    "access": Rule(re.compile("AKIA[A-Z0-9]+"), 0, 16, "AKIA"),
    "hex": Rule(re.compile("[0-9a-f]{32,}"), 0, 32, "[0-9a-f]{32}"),
}

# Match at least 16 characters. Trailing periods are excluded as punctuation, and "=" is allowed only as padding.
CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
)
CANDIDATE_HINT = "[A-Za-z0-9+/_.-]{16}"
LETTER_DIGIT_PATTERN = re.compile("[A-Za-z][0-9]|[0-9][A-Za-z]")

ALPHANUMERIC = string.ascii_letters + string.digits
VARIANTS = 256
MIN_EXAMPLES = 2
NON_SECRET_KIND = ""
SPAN_SCHEMA = "struct<kind string, start bigint, end bigint, log_odds double>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    log_odds: float | None = None


class SecretFormat(NamedTuple):
    """An automaton with the alphabet, minimum length and minimum per-symbol log-likelihood learned from its examples."""

    kind: str
    automaton: Automaton
    alphabet: frozenset[str]
    min_length: int
    min_fit: float

    @classmethod
    def learn(cls, kind: str, shapes: list[str], slack: float) -> Self:
        automaton = infer_automaton(shapes)
        worst_fit = min(
            automaton.log_likelihood(shape) / (len(shape) + 1) for shape in shapes
        )
        return cls(
            kind,
            automaton,
            frozenset("".join(shapes)),
            min(map(len, shapes)),
            worst_fit - slack,
        )

    def log_likelihood(self, shape: str) -> float:
        """Return the log-likelihood of the shape, or ``-inf`` if it does not match this format."""
        if len(shape) < self.min_length or not self.alphabet.issuperset(shape):
            return -math.inf
        score = self.automaton.log_likelihood(shape)
        return score if score / (len(shape) + 1) >= self.min_fit else -math.inf


@dataclass(frozen=True)
class SecretModel:
    formats: Sequence[SecretFormat]
    ordinary: Automaton
    min_log_odds: float

    def classify(self, candidate: str) -> tuple[str, float] | None:
        """Return the kind of the most likely format and its log-odds against the background model.

        Return ``None`` if no format accepts the candidate or the log-odds are below ``min_log_odds``.
        """
        shape = to_shape(candidate)
        best_score, kind = max(
            ((fmt.log_likelihood(shape), fmt.kind) for fmt in self.formats),
            default=(-math.inf, ""),
        )
        if (
            best_score > -math.inf
            and (log_odds := best_score - self.ordinary.log_likelihood(shape))
            >= self.min_log_odds
        ):
            return kind, log_odds
        return None

    def scan(self, texts: pa.Array) -> list[list[list[Span]]]:
        spans_per_text = []
        for matches, candidates in _find_matches(texts):
            spans = [Span(kind, *match.span()) for kind, match in matches]
            rule_spans = {match.span() for _, match in matches}
            for candidate in candidates:
                if candidate.span() not in rule_spans and (
                    prediction := self.classify(candidate[0])
                ):
                    spans.append(
                        Span(f"like_{prediction[0]}", *candidate.span(), prediction[1])
                    )
            spans_per_text.append(sorted(spans, key=lambda span: span.start))
        return [spans_per_text]


def fit_secret_model(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    *,
    examples_per_kind: int = 2_000,
    max_example_length: int = 512,
    slack: float = 0.15,
    min_log_odds: float = 12.0,
) -> SecretModel:
    """Learn formats from rule matches in ``docs`` and from optional ``credentials`` rows of ``kind`` and ``secret``.

    Each kind is fitted in a separate task on at most ``examples_per_kind`` distinct strings of up to
    ``max_example_length`` characters. Only their shapes are persisted, never the raw strings. A candidate's
    per-symbol log-likelihood may be up to ``slack`` below that of the worst-fitting example. Rows containing
    nulls are ignored. If no format has at least two examples, the model reports only rule matches.
    """

    def fit_formats(examples: pa.Table) -> pa.Table:
        kind = examples["kind"][0].as_py()
        shapes_by_alphabet = defaultdict(list)
        for shape in examples["shape"].to_pylist():
            shapes_by_alphabet[
                None if kind == NON_SECRET_KIND else frozenset(shape)
            ].append(shape)
        formats = [
            SecretFormat.learn(kind, shapes, slack)
            for shapes in shapes_by_alphabet.values()
            if len(shapes) >= MIN_EXAMPLES
        ]
        return pa.table({"formats": [pickle.dumps(formats)]})

    schema = "found array<struct<kind string, secret string>>"
    labeled_df = with_arrow_columns(
        docs.select("text"), _extract_examples, [sanitize_text()], schema
    ).select(F.inline("found"))
    if credentials is not None:
        labeled_df = labeled_df.union(credentials.select("kind", "secret"))
    valid_df = labeled_df.filter(F.length("secret").between(1, max_example_length))
    # A few hash bits distinguish strings with the same shape, but are too few to leak the secret.
    shape = F.translate("secret", ALPHANUMERIC, to_shape(ALPHANUMERIC))
    variant = F.pmod(F.hash("secret"), VARIANTS)
    shapes_df = materialize(
        valid_df.select(
            "kind", shape.alias("shape"), variant.alias("variant")
        ).distinct()
    )
    samples_by_kind = stratified_sample(shapes_df, "kind", examples_per_kind).groupBy(
        "kind"
    )
    format_rows = samples_by_kind.applyInArrow(fit_formats, "formats binary").collect()
    formats = [fmt for row in format_rows for fmt in pickle.loads(row.formats)]
    background = next(
        (fmt.automaton for fmt in formats if fmt.kind == NON_SECRET_KIND),
        infer_automaton([]),
    )
    return SecretModel(
        [fmt for fmt in formats if fmt.kind != NON_SECRET_KIND],
        background,
        min_log_odds,
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``spans`` column locating the secrets in each full text, as end-exclusive code point offsets.

    A rule span covers the entire match and has the rule's kind. A learned span covers only the credential,
    has kind ``like_<kind>`` and includes ``log_odds``; it is omitted if a rule matched the identical span.
    Spans are sorted by start offset, then by ``RULES`` order. Null or empty text has no spans, and duplicate
    rows are preserved.
    """
    return with_arrow_columns(
        docs, model.scan, [sanitize_text()], f"spans array<{SPAN_SCHEMA}>"
    )


def _extract_examples(texts: pa.Array) -> list[list[list[tuple[str, str]]]]:
    """Extract training examples per text: rule matches as secrets, and other word-like candidates as non-secrets."""
    examples = []
    for matches, candidates in _find_matches(texts):
        secrets = [(kind, match[RULES[kind].group]) for kind, match in matches]
        unmatched = {candidate[0] for candidate in candidates} - {
            secret for _, secret in secrets
        }
        examples.append(
            secrets
            + [
                (NON_SECRET_KIND, value)
                for value in unmatched
                if not LETTER_DIGIT_PATTERN.search(value)
            ]
        )
    return [examples]


def _find_matches(
    texts: pa.Array,
) -> Iterator[tuple[list[tuple[str, re.Match]], list[re.Match]]]:
    """Yield each text's rule matches, as ``(kind, match)`` pairs, and all of its candidate matches."""
    hints = [*(rule.hint for rule in RULES.values()), CANDIDATE_HINT]
    hint_flags = zip(
        *(pc.match_substring_regex(texts, hint).to_pylist() for hint in hints)
    )
    for text, (*rule_flags, has_candidate) in zip(texts.to_pylist(), hint_flags):
        matches = [
            (kind, match)
            for (kind, rule), may_match in zip(RULES.items(), rule_flags)
            if may_match
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        ]
        yield matches, list(CANDIDATE_PATTERN.finditer(text)) if has_candidate else []

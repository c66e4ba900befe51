"""Tests for secret scanning. All credentials in this file are fake, and most are randomly generated."""

import hashlib
import math
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dimhistory.llm.automata import infer_automaton, to_shape
from dimhistory.llm.jobs import secret_spans
from dimhistory.llm.secret_scan import SecretModel, fit_secret_model, scan_secrets
from tests.llm.support import (
    column,
    create_corpus,
    create_dirty_corpus,
    generate_text,
    read_texts,
)
from tests.support import create_df, collect_sorted_tuples

SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES_ONLY_MODEL = SecretModel([], infer_automaton([]), 0)


def brute_force_secret_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_secret(
    seed, prefix="demo_", alphabet=string.ascii_letters + string.digits
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=30))


def licence(seed):
    return "-".join(
        generate_fake_secret(seed, "", string.ascii_uppercase + string.digits)[start::6]
        for start in range(5)
    )


TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "Z9Z9Z9",
    "0f" * 8,
    "\U0001f600",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rules_match_brute_force(text):
    [[spans]] = RULES_ONLY_MODEL.scan(pa.array([text]))
    assert [span[:3] for span in spans] == brute_force_secret_spans(text)


def test_match_below_min_length_still_consumes_input():
    texts = ["token: token: abcdefgh", f"\U0001f600 Secret='{'0' * 32}'"]
    assert [
        [span[:3] for span in spans]
        for spans in RULES_ONLY_MODEL.scan(pa.array(texts))[0]
    ] == [
        [],
        [("assign", 2, 42), ("hex", 10, 42)],
    ]


def test_state_merging_infers_loop_and_preserves_prefix():
    rng = random.Random(0)
    automaton = infer_automaton(
        "z_" + "9" * (1 + int(rng.expovariate(0.2))) for _ in range(2000)
    )
    assert len(automaton.arcs) <= 6
    assert automaton.log_likelihood("z_" + "9" * 80) > automaton.log_likelihood(
        "_z" + "9" * 10
    )
    total_probability = sum(
        math.exp(automaton.log_likelihood("z_" + "9" * length)) for length in range(200)
    )
    assert total_probability == pytest.approx(1, abs=0.01)
    assert to_shape("Key-0fF") == "Zaz-9aA"


def test_learned_formats_detect_bare_secrets_and_ignore_other_long_strings(spark):
    training_df = create_corpus(
        spark,
        [
            f"{generate_text(seed, 40, 'bb')} api_key={generate_fake_secret(seed)}"
            for seed in range(300)
        ],
    )
    known_secrets = [("licence", licence(seed)) for seed in range(300)] + [(None, "x")]
    model = fit_secret_model(
        training_df, create_df(spark, "kind string, secret string", known_secrets)
    )

    bare_secrets = [generate_fake_secret(seed) for seed in range(1000, 1050)] + [
        licence(seed) for seed in range(1000, 1050)
    ]
    non_secrets = [
        "donaudampfschifffahrtsgesellschaftskapitaen",
        "4" * 30,
        "docs/user-guide/chapter-12/page-3.html",
    ]
    non_secrets += [
        "THIS-IS-A-LOUD-HEADLINE-IN-CAPITALS",
        "AbstractSingletonProxyFactoryBeanVersion2",
    ]
    non_secrets.append(generate_text(1, 500, "bb"))
    spans_by_doc_id = column(
        scan_secrets(
            create_corpus(
                spark, [f"see {text}." for text in bare_secrets + non_secrets]
            ),
            model,
        ),
        "spans",
    )
    expected = [[("like_assign", 4, 39)]] * 50 + [[("like_licence", 4, 33)]] * 50
    assert (
        sum(
            [span[:3] for span in spans_by_doc_id[doc_id]] == spans
            for doc_id, spans in enumerate(expected)
        )
        >= 95
    )
    assert [
        text for doc_id, text in enumerate(non_secrets, 100) if spans_by_doc_id[doc_id]
    ] == []


def test_learns_rare_format_alongside_common_format_of_same_kind(spark):
    common_secrets = [
        generate_fake_secret(seed, "", "0123456789abcdef") for seed in range(200)
    ]
    rare_secrets = list(map(licence, range(12)))
    model = fit_secret_model(
        create_corpus(
            spark, [f"token={secret}" for secret in common_secrets + rare_secrets]
        )
    )
    assert (
        sum(model.classify(licence(seed)) is not None for seed in range(1000, 1100))
        >= 80
    )
    assert model.classify("release-notes-2024-q3-final-v2") is None


def test_preserves_dirty_rows_and_scans_long_texts_without_truncation(spark):
    docs_df = create_dirty_corpus(spark)
    model = fit_secret_model(docs_df)
    assert collect_sorted_tuples(
        scan_secrets(docs_df, model), "doc_id", "size(spans)"
    ) == collect_sorted_tuples(docs_df, "doc_id", "0")
    long_text_df = create_corpus(
        spark, ["f" * 300_000 + " " + "." * 300_000 + " passwd=12345678"]
    )
    assert collect_sorted_tuples(
        scan_secrets(long_text_df, fit_secret_model(long_text_df)), "spans.start"
    ) == [([0, 600_002],)]


def test_handles_empty_corpus(spark):
    assert (
        scan_secrets(
            create_corpus(spark, []), fit_secret_model(create_corpus(spark, []))
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, medium_data):
    texts = read_texts(medium_data)
    rows = secret_spans(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force_secret_spans(texts[row.doc_id])
        ]
        expected_counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("like_")
        ] == expected_spans

"""End-to-end job tests: compare results with reference SQL where available and check empty inputs."""

import pytest

from dimhistory.llm import jobs
from dimhistory.llm.inputs import DOCUMENTS, EMBEDDINGS, LABELS
from dimhistory.sources.frames import create_empty_df
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus
from tests.support import assert_matches_sql

EXPECTED_SCHEMAS = {
    "bpe_digests": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "deduplicated_lines": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_token_counts": "doc_id bigint, n_tokens bigint, n_pretokens bigint, log_prob double",
    "embedding_duplicates": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "near_duplicate_classes": "doc_id bigint, class_id bigint, n_links bigint, kept boolean",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "quality_verdicts": """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean, kept boolean, failures bigint, reasons string""",
    "secret_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "source_mix_usage": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
}


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    create_corpus(spark, EDGE_CASE_TEXTS * 3).write.parquet(DOCUMENTS.path(data_dir))
    return data_dir


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("none"))
    for source in (DOCUMENTS, EMBEDDINGS, LABELS):
        create_empty_df(spark, source.columns).write.parquet(source.path(data_dir))
    return data_dir


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
@pytest.mark.parametrize("job", [jobs.deduplicated_lines, jobs.quality_verdicts])
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), job, data_dir, [DOCUMENTS])


@pytest.mark.parametrize("name", jobs.__all__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, no_data, name):
    result = getattr(jobs, name)(spark, no_data)
    assert result.dtypes == [
        tuple(column.split()) for column in EXPECTED_SCHEMAS[name].split(",")
    ]
    assert result.collect() == []

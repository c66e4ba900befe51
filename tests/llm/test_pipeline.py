import pytest

import corpus_pipeline
from dimhistory.folders import materialize
from dimhistory.llm.inputs import DOCUMENTS
from tests.llm.support import column, create_corpus, create_dirty_corpus, generate_text
from tests.support import collect_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = "kalo mine suta ripo kalo mine"


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 300) + f"\n{FOOTER}" * (doc_id < 3)
        for doc_id in range(20)
    }
    texts |= {
        20: "1234 5678",
        21: None,
        22: "中文的句子" * 9,
        23: texts[5].replace("\n", " ") + " kalo",
    }
    docs = create_corpus(
        spark, texts, lang=["aa"] * 19 + [None] * 5, source=["rare"] + ["web"] * 23
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = {}
    for name, stage in STAGES.items():
        docs = results[name] = materialize(stage(spark, docs, str(tmp_path)))

    assert column(results["language_id"], "lang") == dict.fromkeys(
        [*range(20), 23], "aa"
    )
    assert [
        doc_id
        for doc_id, text in column(results["line_dedup"], "text").items()
        if FOOTER in text
    ] == [2]
    assert column(results["jaccard_join"], "text").keys() == set(range(20))
    mixed_rows = results["source_mixing"].collect()
    assert [row.text for row in mixed_rows if row.doc_id == 0] == [
        generate_text(0, 300)
    ] * 3
    assert sum(len(row.text.split()) for row in mixed_rows) == 20 * 300 + len(
        FOOTER.split()
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert collect_sorted_tuples(
        results["bpe_encoding"], "doc_id"
    ) == collect_sorted_tuples(results["source_mixing"], "doc_id")
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(results["bpe_encoding"])


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_dirty_and_empty_input(spark, name):
    dirty_result, empty_result = (
        STAGES[name](spark, docs, "")
        for docs in (create_dirty_corpus(spark), create_corpus(spark, []))
    )
    assert {None, 21, 40} <= {row.doc_id for row in dirty_result.collect()}
    assert empty_result.collect() == []
    assert dirty_result.dtypes == empty_result.dtypes
    assert name == "bpe_encoding" or dict(dirty_result.dtypes) == DOCUMENTS.columns


def test_language_id_keeps_all_texts_with_letters_in_unlabeled_corpus(spark):
    assert collect_sorted_tuples(
        STAGES["language_id"](spark, create_corpus(spark, ["kalo", "12", None]), ""),
        "doc_id",
    ) == [(0,)]

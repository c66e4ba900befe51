"""Small synthetic corpora and reference implementations shared by the operator tests."""

import random
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.inputs import DOCUMENTS
from dimhistory.sources.frames import to_schema_ddl
from tests.support import create_df

SCHEMA = to_schema_ddl(DOCUMENTS.columns)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ber keit ach ver ü tz".split(),
    "cc": "ра ко ми ну же ст ол да".split(),
}

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """id score ids decoded lang_pred kept size draw tag epoch spans n_lines n_dropped dropped words lines
    failures label pick shard fingerprint content class_id n_tokens text_hash _salt count""".split()


def generate_text(
    seed: int, num_words: int, lang: str = "aa", words_per_line: int = 12
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "x",
    "12345 -- 678",
    "naïve café é ΟΔΟΣ İstanbul \U0001f600\U0001f600 中文 \x00 \x1c \x85   end",
    "it's <|endoftext|>glued<|startoftext|> <|ENDOFTEXT|> we'll",
    "lo" * 3_000,
    generate_text(0, 60_000),
]


def create_corpus(
    spark: SparkSession,
    texts: Sequence[str | None] | Mapping[int, str | None],
    **columns,
) -> DataFrame:
    """Create a documents DataFrame. IDs start at 0 unless given; other columns are null or cycle the given values."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        {"doc_id": doc_id, "text": text}
        | {name: values[i % len(values)] for name, values in columns.items()}
        for i, (doc_id, text) in enumerate(id_text_pairs)
    ]
    return create_df(spark, SCHEMA, rows).repartition(3)


def create_dirty_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus with edge-case texts, nulls in each input column, duplicate rows and IDs, and name collisions."""
    rows = [
        (doc_id, text, "aa", "odd", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20 + seed, generate_text(seed, 80, lang), lang, "web", 1)
        for seed, lang in enumerate(["aa", "bb"] * 5, 1)
    ]
    rows += [rows[-1], (21, generate_text(50, 80), "aa", "web", 1)]
    rows += [
        (None, generate_text(51, 80), "aa", "web", 1),
        (40, generate_text(52, 80), None, None, None),
        (None,) * 5,
    ]
    return (
        create_df(spark, SCHEMA, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def column(df: DataFrame, value_col: str, key_col: str = "doc_id") -> dict:
    return dict(df.select(key_col, value_col).collect())


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def brute_force_connected_components(
    items: Mapping[int, object], has_edge: Callable
) -> list[tuple[int, int, int, bool]]:
    """Return (ID, degree, component ID, is representative) per item. The smallest ID represents each component."""
    neighbors = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            neighbors[left].add(right)
            neighbors[right].add(left)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (node, len(neighbors[node]), component_ids[node], node == component_ids[node])
        for node in sorted(items)
    ]

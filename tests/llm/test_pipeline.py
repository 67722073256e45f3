"""Tests for the corpus pipeline and the queries with SQL equivalents.

All text generated here is synthetic, including the toxic examples.
"""

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import write_corpus, table
from tests.support import values
from tillhouse.llm import queries, queries_sql


@pytest.fixture
def corpus(draw):
    """Return document ids keyed by the stage that should drop them (or "kept"), and the tables."""
    question = draw.text(20)
    article = draw.text(30)
    essay = draw.text(200)
    valid_texts = [f"{draw.text(12)}\nAll rights reserved" for _ in range(60)]
    texts = {
        "kept": [*valid_texts, article, essay, None, "", draw.text(50_000)],
        "toxicity": [f"{draw.text(5)} idiot {draw.text(5)}" for _ in range(20)],
        "line_dedup": [article] * 12,
        "near_dedup": [essay, draw.edited(essay, 1)],
        "decontamination": [f"{draw.text(40)} {question.upper()}"],
    }
    rows, ids_by_outcome = [], {}
    for outcome, group in texts.items():
        ids_by_outcome[outcome] = list(range(len(rows), len(rows) + len(group)))
        for n, text in zip(ids_by_outcome[outcome], group):
            rows.append(
                (n, text, None, f"site{n % 20}", None if text is None else len(text))
            )
    labels = [(row[0], None, int(row[0] in ids_by_outcome["toxicity"])) for row in rows]
    return ids_by_outcome, {
        "documents": rows,
        "labels": labels,
        "benchmark": [(0, question)],
    }


def test_each_stage_drops_only_expected_documents(spark, corpus, tmp_path):
    ids_by_outcome, tables = corpus
    data_dir, rows = write_corpus(tmp_path, **tables), tables["documents"]
    rows = [*rows, rows[5], (None, "no id")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table(spark, "documents", rows), data_dir)
        assert tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        expected = sorted(
            (row[0] for row in rows if row[0] not in ids_by_outcome[name]), key=str
        )
        rows = values(result)
        assert sorted((row[0] for row in rows), key=str) == expected
    assert [row[0] for row in rows if "All rights" in (row[1] or "")] == [0]
    assert all(n_chars in (None, len(text or "")) for _, text, _, _, n_chars in rows)


def test_line_dedup_removes_shared_passages_and_leaves_near_duplicates_detectable(
    spark, draw
):
    # The texts and their edited copies are synthetic test data.
    passage, footer = draw.text(60), draw.text(300)
    bodies = [draw.text(100) for _ in range(4)]
    notes = [draw.text(10) for _ in range(10)]
    article = [draw.text(60) for _ in range(5)]
    copies = [
        [*article[:n], draw.edited(article[n], 1), *article[n + 1 :]] for n in range(3)
    ]
    texts = [
        *(f"{body}\n{passage}" for body in bodies),
        *("\n".join([*lines, passage]) for lines in [article, *copies]),
        *(f"{note}\n{footer}" for note in notes),
    ]
    docs = table(
        spark,
        "documents",
        [(n, text, None, f"site{n}") for n, text in enumerate(texts)],
    )
    cleaned = corpus_pipeline.remove_shared_lines(spark, docs, "")
    expected = [
        texts[0],
        *bodies[1:],
        *map("\n".join, [article, *copies]),
        texts[8],
        *notes[1:],
    ]
    assert values(cleaned, "doc_id", "text") == list(enumerate(expected))
    deduplicated = corpus_pipeline.remove_near_duplicates(spark, cleaned, "")
    assert values(deduplicated, "doc_id") == [
        n for n in range(len(texts)) if n not in (5, 6, 7)
    ]


def test_run_encodes_documents_that_pass_all_stages(spark, corpus, tmp_path):
    ids_by_outcome, tables = corpus
    encoded = corpus_pipeline.run(spark, write_corpus(tmp_path, **tables))
    assert values(encoded, "doc_id", "round_trip") == [
        (n, True) for n in ids_by_outcome["kept"]
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0


@pytest.mark.parametrize("untidy", [False, True])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (
            queries.documents_without_boilerplate,
            queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
        ),
    ],
    ids=["exact_duplicates", "documents_without_boilerplate"],
)
def test_queries_match_reference_sql(
    spark, sample_dir, tmp_path, draw, query, statement, untidy
):
    lines = ["a", " a\r", "\va", "", " ", "é b", "éb", "\xa0"]
    texts = [
        "\n".join(draw.choices([*lines, draw.text(1)], k=n % 4)) for n in range(150)
    ]
    texts.append(None)
    rows = [
        (n, text, None, f"s{n % 12}" if n % 7 else None) for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, documents=rows) if untidy else sample_dir
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(statement)
        result = query(spark, data_dir)
        assert (result.columns, values(result)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )

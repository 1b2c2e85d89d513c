"""End-to-end pipeline test on a synthetic corpus with one test case per stage."""

from collections import Counter

from corpus_pipeline import STAGES, run
from hoofprint.scratch import materialize
from tests.llm.corpora import (
    assert_documents_intact,
    count_values,
    documents,
    generate_text,
)
from tests.llm.test_byte_bpe import library_encoder
from tests.llm.test_quality import LABEL_SCHEMA, example


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    item = generate_text(2001, 30)
    article = generate_text(2002, 2000)
    cookie_notice = "This site uses cookies."
    rows = [(i, example(i)[0], f"s{i % 9}", "en") for i in range(210)]
    rows += [
        (300 + i, f"{cookie_notice}\n{generate_text(300 + i, 80)}", f"s{i}", "en")
        for i in range(6)
    ]
    rows += [(400 + i, generate_text(400, 80), f"s{i}", "en") for i in range(6)]
    rows += [
        (500, article),
        (501, article + " end"),
        (600, f"{generate_text(600, 60)} {item}"),
        (700, generate_text(700, 9000)),
    ]
    rows += [rows[2], (None, generate_text(800, 70)), (900, None), (901, "")]
    labels = [(i, *example(i)[1:]) for i in range(210)] + [(900, 1, 0), (901, 1, 0)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs = input_df = documents(spark, rows)
    dropped_ids = []
    for _, stage in STAGES[:-1]:
        ids_before, docs = count_values(docs, "doc_id"), materialize(
            stage(spark, docs, str(tmp_path))
        )
        assert_documents_intact(docs, input_df)
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in (ids_before - count_values(docs, "doc_id")).elements()
            )
        )
    assert dropped_ids == [
        [i for i in range(210) if i % 7 < 2],
        [401, 402, 403, 404, 405],
        [2, 501, 901],
        [600],
    ]

    retained_rows = docs.select("doc_id", "text", "n_chars").collect()
    assert [
        row.doc_id for row in retained_rows if cookie_notice in (row.text or "")
    ] == [300]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in retained_rows
    )

    encoded_rows = STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    expected = Counter(
        (row.doc_id, tuple(library_encoder()(row.text or ""))) for row in retained_rows
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_rows) == expected
    )
    assert all(row.n_tokens == len(row.token_ids) for row in encoded_rows)

    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        Counter(
            (row.doc_id, tuple(row.token_ids))
            for row in run(spark, str(tmp_path)).collect()
        )
        == expected
    )

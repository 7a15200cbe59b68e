"""Tests for the pipeline on a synthetic corpus with one injected case per stage."""

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tocsin.sources.records import local_table
from tocsin.sources.scratch import materialise

BENCHMARK_ITEM = generate_text(1000, 30)


def write_tables(docs, folder):
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = local_table(
        docs.sparkSession,
        [(0, BENCHMARK_ITEM), (None, None)],
        "item_id long, text string",
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean = {n: generate_text(n, 200) for n in range(30)} | {
        30: generate_text(30, 70_000),
        None: generate_text(31, 200),
    }
    injected = {
        40: None,
        41: "",
        42: "совсем другой язык " * 20,
        43: replace_words(clean[1], 100),
        44: f"{generate_text(44, 100)} {BENCHMARK_ITEM}",
        45: f"{generate_text(45, 200)} 192.0.2.17",
    }
    ids, texts = zip(*clean.items(), *injected.items(), (2, clean[2]))
    langs = [None if n == 42 else "own" for n in ids]
    sources = ["b" if n == 30 else None for n in ids]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=ids, langs=langs, sources=sources)
    )
    folder = write_tables(docs, tmp_path)
    remaining = dict(zip(ids, texts))

    *filters, (_, mix) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [{40, 41, 42}, {43}, {44}, set()], strict=True
    ):
        result = materialise(stage(spark, docs, folder))
        rows = result.collect()
        assert result.dtypes == docs.dtypes and {row.score for row in rows} == {
            "own"
        }, name
        assert {row.doc_id for row in rows} == remaining.keys() - dropped_ids, name
        docs = result
        remaining = {row.doc_id: row.text for row in rows}
    assert (
        len(rows) == len(remaining)
        and clean.items() < remaining.items()
        and "192.0.2.17" not in remaining[45]
    )
    mixed = mix(spark, docs, folder).toPandas().fillna({"source": "null"})
    assert dict(mixed.groupby("source").taken.sum()) == {
        "null": 3 * 6401,
        "b": 70_000 - 2 * 6401,
    }


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(documents(spark, []), tmp_path)
    ).isEmpty()

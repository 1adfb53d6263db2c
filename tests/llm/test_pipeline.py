import pyarrow.parquet as pq

import corpus_pipeline
from lauter.session import settings
from lauter.sources.scratch import materialize
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import create_arrow_table, collect_multiset

SCHEMA = "lang string, doc_id bigint, text string, n_chars bigint, `odd.name` int, spans int, "
SCHEMA += ", ".join(
    f"{name} int" for name in [*CONFLICTING_COLUMN_NAMES, "n_removed", "token_ids"]
)


def write_data_dir(path, rows):
    docs = [
        (lang, doc_id, text, text and len(text) or 0) for doc_id, text, lang in rows
    ]
    pq.write_table(create_arrow_table(SCHEMA, docs), path / "documents.parquet")
    items = create_arrow_table(
        "item_id bigint, text string", [(1, generate_text(99, 30))]
    )
    pq.write_table(items, path / "benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    footer = "\n".join(generate_text(seed, 9) for seed in (50, 51, 52))
    base_words = words(60, 200)
    rows = [
        (i, generate_text(i, 50, lang), lang)
        for i, lang in enumerate(["aa", "bb"] * 10)
    ]
    rows += [
        (20, None, "aa"),
        (21, "", None),
        (22, "123", "aa"),
        (None, generate_text(70), None),
        rows[0],
    ]
    rows += [
        (30, f"{generate_text(30)}\n{footer}", "aa"),
        (31, f"{generate_text(31)}\n{footer}", None),
    ]
    rows += [
        (32, footer, "aa"),
        (50, f"{generate_text(53)} {generate_text(99, 30)}", "aa"),
    ]
    rows += [
        (40, " ".join(base_words), "aa"),
        (41, " ".join(apply_random_edits(base_words, 2, seed=0)), "aa"),
    ]
    data_dir = write_data_dir(tmp_path, rows)

    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                i
                for (i,) in (
                    collect_multiset(input_df, "doc_id")
                    - collect_multiset(docs_df, "doc_id")
                ).elements()
            )
        )
    assert dropped_ids == [[20, 21, 22], [32], [0, 41], [50]]
    assert collect_multiset(docs_df.filter("doc_id = 31"), "text", "n_chars") == {
        (generate_text(31), len(generate_text(31))): 1
    }
    tokens_df = corpus_pipeline.encode_tokens(spark, docs_df, data_dir).filter(
        "n_tokens > 0"
    )
    assert collect_multiset(tokens_df, "doc_id") == collect_multiset(docs_df, "doc_id")


def test_stage_preserves_caller_configured_buffer_size(spark):
    with settings(spark, {"parquet.read.allocation.size": 4096}):
        corpus_pipeline.cut_repeated_lines(spark, documents(spark, []), "")
        assert spark.conf.get("parquet.read.allocation.size") == "4096"
        assert spark.conf.get("parquet.hadoop.vectored.io.enabled") == "false"


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []

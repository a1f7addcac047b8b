from collections import Counter

import corpus_pipeline
from gridtally.llm.tables import CORPUS_TABLES
from gridtally.sources.generated import from_rows
from tests.llm import corpora


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = corpora.make_random_text(100, 60)
    original = corpora.make_random_text(101, 200)
    texts = {
        20: f"{corpora.make_random_text(20, 60)}\nfollow us",
        21: f"{corpora.make_random_text(21, 60)}\nfollow us",
        22: f"{corpora.make_random_text(22, 60)}\nfollow us",
        30: original,
        31: f"{original} and more",
        40: f"{corpora.make_random_text(40, 80)}({passage})",
        41: f"{corpora.make_random_text(41, 80)}[{passage}]",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in corpora.make_edge_case_documents()
    ]
    rows += [(doc_id, text, "en", "blog", len(text)) for doc_id, text in texts.items()]
    docs = from_rows(spark, rows, CORPUS_TABLES["documents"])
    from_rows(spark, [], CORPUS_TABLES["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == from_rows(spark, [], CORPUS_TABLES["documents"]).dtypes
        result = stage(
            spark, corpora.with_clashing_columns(docs, "n_removed"), str(tmp_path)
        )
        result.write.parquet(f"{tmp_path}/{stage_name}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_name}")
        stage_outputs[stage_name] = docs.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in stage_outputs[stage_name])

    def get_text(stage_name, doc_id):
        (row,) = [row for row in stage_outputs[stage_name] if row.doc_id == doc_id]
        assert row.n_chars == len(row.text)
        return row.text

    assert count_ids("quality_rules") == Counter([4, 4, 5, 6, 6, None, 2**62, *texts])
    assert count_ids("line_dedup") == count_ids("quality_rules")
    assert get_text("line_dedup", 21) == corpora.make_random_text(21, 60)
    assert count_ids("quality_rules") - count_ids("ngram_jaccard_join") == Counter(
        [4, 5, None, 31]
    )
    assert get_text("suffix_array_dedup", 40) == texts[40]
    assert get_text("suffix_array_dedup", 41) == f"{corpora.make_random_text(41, 80)}[]"
    assert count_ids("packing").keys() == count_ids("ngram_jaccard_join").keys()


def test_empty_tables_produce_empty_output(spark, tmp_path):
    for name, schema in CORPUS_TABLES.items():
        from_rows(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

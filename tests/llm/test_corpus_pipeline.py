"""The corpus pipeline end to end on the test tables."""

import corpus_pipeline
from tests.conftest import data_dir


def test_each_stage_works_on_what_the_last_one_kept(spark, scratch_dir):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.01"), scratch_dir)
    tables = [spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")]
    tables += [spark.read.parquet(f"{scratch_dir}/{name}.parquet") for name, _ in corpus_pipeline.STAGES[:-1]]
    for before, after in zip(tables, tables[1:]):
        assert after.columns == before.columns
        assert after.join(before, "doc_id", "left_anti").isEmpty()
        assert 0.5 * before.count() < after.count() <= before.count()
    assert pieces.select("doc_id").distinct().count() == tables[-1].count()


def test_stages_take_odd_rows_and_clashing_names(spark, scratch_dir):
    """Made-up documents without language labels, with nulls, empty and repeated rows, and columns named like helpers' own."""
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(None, text, None, None, 7, "d"), (1, None, None, None, 7, None), (2, "", None, "h", None, "d"), (3, text, None, "h", 7, "d"),
            (3, text, None, "h", 7, "d"), (4, text + " end", None, None, 0, "d"), (5, "one", None, "h", 7, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies long, _domain string")
    for name, given in (("odd", docs), ("none", docs.limit(0))):
        for stage, function in corpus_pipeline.STAGES:
            path = f"{scratch_dir}/{name}-{stage}.parquet"
            function(spark, given, "").write.parquet(path)
            found = spark.read.parquet(path)
            if stage == "language":
                assert found.count() == given.count()
            if stage != "pack":
                assert found.columns == docs.columns
                assert found.exceptAll(given).isEmpty()
            given = found
        assert given.isEmpty() == (name == "none")

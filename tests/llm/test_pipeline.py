"""The corpus pipeline over small tables and over odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts, columns = [docs.count()], docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    assert docs.where("text like '%[EMAIL]%'").count() > 0
    assert docs.where("text like '%@mail%.example.com%'").count() == 0
    final = corpus_pipeline.encode_pieces(spark, docs, sf001)
    assert final.where("size(piece_ids) > 0").count() == docs.where("text != ''").count()


def test_odd_rows(spark, sf001):
    rows = [(None, None, None), (None, "", "a"), (1, "one two", "a"), (1, "one two", "a"), (2, "x " * 20_000, None)]
    for docs in (spark.createDataFrame(rows, "doc_id long, text string, source string"),):
        for table in (docs, docs.limit(0)):
            for _, stage in corpus_pipeline.STAGES[1:]:
                assert stage(spark, table, sf001).count() <= table.count()

import corpus_pipeline


def test_pipeline_runs_on_odd_tables(spark, odd):
    left = corpus_pipeline.run(spark, odd)
    assert left.where("NOT exact").count() == 0 and left.count() > 0

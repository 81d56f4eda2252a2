import corpus_pipeline


def test_stages_keep_their_contract_and_the_result_decodes(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:2]:
        out = stage(spark, docs, small_dir)
        assert out.columns == columns and 0 < out.count() <= before, name
    result = corpus_pipeline.run(spark, small_dir)
    rows = result.select("doc_id", "n_tokens", "decodes_to_text").collect()
    assert 0 < len(rows) < before and all(r["decodes_to_text"] for r in rows)


def test_odd_documents_pass_all_stages(spark, make_docs, odd_texts, small_dir):
    docs = make_docs(odd_texts + ["The river ran low that summer, and people walked across it to reach the market."] * 3)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
    assert [r["doc_id"] for r in corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()].count(13) == 1

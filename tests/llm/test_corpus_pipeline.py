"""The stages of the corpus pipeline."""

import hashlib

import corpus_pipeline


def test_token_ids_are_decoded_again(spark):
    text = "the river runs past old stone mills"
    docs = spark.createDataFrame([(1, text, "en", "web")], "doc_id long, text string, lang string, source string")
    row = corpus_pipeline.encode_texts(spark, docs, "").first()
    assert row.ids and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_columns_named_like_those_of_the_operators_keep_their_values(spark, sf001):
    names = ["quality", "label_votes", "n_words", "hit_items", "pii_spans", "__row", "simhash"]
    text = "The river runs past old stone mills, and under seven narrow bridges it meets the sea. We went there in May, and it was a fine day for all of us."
    docs = spark.createDataFrame([(1, text, 5, *names), (2, None, 0, *names)], f"doc_id long, text string, n_chars long, {', '.join(f'{n} string' for n in names)}")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns
        assert all([r[n] for n in names] == names for r in left.collect())
        assert stage(spark, docs.limit(0), sf001).isEmpty()
    assert {r.doc_id for r in corpus_pipeline.keep_good_texts(spark, docs, sf001).collect()} == {1}

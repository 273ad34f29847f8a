import corpus_pipeline


def test_documents_keep_their_own_columns_in_the_language_stage(spark):
    # Sentences made up for the test.
    texts = {"en": "the house and the garden of the old man", "fr": "la maison et le jardin du vieil homme"}
    rows = [(i, f"{text} {i}", lang, "mine", i / 7) for i in range(60) for lang, text in [list(texts.items())[i % 2]]]
    docs = spark.createDataFrame([*rows, (99, "123", "en", "mine", 0.5)], "doc_id bigint, text string, lang string, lang_pred string, Score double")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(row) for row in kept.collect()} == set(rows)

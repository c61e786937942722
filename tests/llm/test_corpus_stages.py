import corpus_pipeline


def _words(start, n=60):
    return " ".join(f"word{i}" for i in range(start, start + n))


def test_one_document_of_each_group_stays(spark):
    rows = [
        (1, _words(0), "first"), (2, _words(0) + " more", "near copy of 1"),
        (5, _words(1000), "alone"), (5, _words(0) + " other", "near copy of 1 with another's id"),
        (6, _words(2000), "repeated"), (6, _words(2000), "repeated"), (None, _words(3000), "no id"), (None, _words(1000), "copy of 5"),
        (7, None, "empty"), (8, "", "empty"), (8, "", "empty"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["owner"] for r in kept.collect()) == ["alone", "empty", "empty", "empty", "first", "no id", "repeated"]


def test_masking_keeps_columns_of_any_name(spark):
    # Addresses made up for the test.
    rows = [(1, "write to ann@mail.example now", 29, "a", "b"), (None, "or bob@mail.example", 19, "c", "d"), (3, None, None, "e", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, _doc string, `spans` string")
    masked = corpus_pipeline.mask_private_data(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=lambda r: r[3]) == [
        (1, "write to [EMAIL] now", 20, "a", "b"), (None, "or [EMAIL]", 10, "c", "d"), (3, None, None, "e", "f")]

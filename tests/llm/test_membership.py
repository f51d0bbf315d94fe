from candlewick.llm.membership import rows_without_keys


def test_rows_without_keys_that_share_bits_with_other_rows(spark):
    ids = list(range(40)) + [3, 8, None]
    frame = spark.createDataFrame([(k, f"text {k}") for k in ids], "id long, text string")
    keys = spark.range(0, 40, 4)
    others = spark.range(40).where("id % 4 <> 0")
    want = sorted(f"text {k}" for k in ids if k is None or k % 4)
    for bits in (3, 5, 27):
        found = rows_without_keys(frame, keys, "id", bits, others=others)
        assert found.columns == ["id", "text"]
        assert sorted(r.text for r in found.collect()) == want

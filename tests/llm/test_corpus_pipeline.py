"""Stages of the corpus preparation on small tables made up here."""

import random

import corpus_pipeline


def test_short_benchmark_texts_count_only_together(spark, tmp_path):
    long = "one two three four five six seven eight nine ten eleven"
    items = [(1, "What is the capital of France?"), (1, "Paris"), (1, "France"), (2, "42"), (3, "Yes"), (3, "no"), (4, long), (None, "rain"), (5, None)]
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = ["Paris in the rain", "42", "yes and no", "Paris " * 12, "Paris, France", "what is the capital of france", long[4:-11], None, ""]
    found = ["So what is the capital of France? It is PARIS.", "x " + long[4:], long]
    docs = spark.createDataFrame(list(enumerate(clean + found)), "doc_id BIGINT, text STRING")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(len(clean)))


def test_documents_without_an_id_are_redacted_and_kept(spark):
    # The credentials are made up.
    rows = [(None, "password: abcdef123 one", "a", 23), (None, "token = zyxwvu987 two three", "b", 27), (None, "no credential here at all", None, 25), (7, "password: abcdef123", "a", 19)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, n_chars INT")
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    want = {(None, "<secret> one"), (None, "<secret> two three"), (None, "no credential here at all"), (7, "<secret>")}
    assert {(r["doc_id"], r["text"]) for r in clean.collect()} == want
    mixed = corpus_pipeline.mix(spark, clean, "").collect()
    assert len(mixed) == len({r["text"] for r in mixed}) and {None, "a", "b"} == {r["source"] for r in mixed}
    assert all(0 < r["taken"] <= 3 * len(r["text"].split()) for r in mixed)


def test_other_columns_pass_all_stages_unchanged(spark, tmp_path):
    # Texts in two made-up languages, one with a made-up credential.
    r = random.Random(4)
    text = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(30))
    names = ["score", "n_words", "spans", "text_hash", "taken", "d", "_key"]
    rows = [(k, text("abcdefg" if k % 2 else "hijklmn"), "p" if k % 2 else "q", "s", 180, *[f"{n}{k}" for n in names]) for k in range(60)]
    rows[7] = (7, rows[7][1] + " password: abcdef123", *rows[7][2:])
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars INT, " + ", ".join(f"{n} STRING" for n in names))
    spark.createDataFrame([(1, "no such text")], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        after = stage(spark, docs, str(tmp_path))
        assert after.columns[:len(docs.columns)] == docs.columns
        after.write.parquet(f"{tmp_path}/{place}")
        docs = spark.read.parquet(f"{tmp_path}/{place}")
    out = docs.collect()
    assert len(out) == len(rows) and all(r[n] == f"{n}{r['doc_id']}" for r in out for n in names)
    assert all(0 < r["taken_by_stage"] for r in out)

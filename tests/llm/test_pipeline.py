"""The pipeline's stages take effect one after the other."""

import random

import corpus_pipeline
from rivulet.llm import pii
from tests.llm.odd_texts import ODD


def test_stages_clean_and_encode(spark, scratch):
    rng = random.Random(11)
    prose = lambda n: " ".join(rng.choice("river stone walks green over lamp seven quiet house then moon".split()) for _ in range(n))
    item = prose(14)
    texts = [prose(150) + "." for _ in range(60)] + ["junk$$$ " * 60 + str(i) for i in range(30)]
    labels = [1] * 60 + [0] * 30
    texts += [texts[0], prose(80) + " " + item, prose(90) + " write to a.b@example.com soon"]  # made-up address
    copy, leaked, private = 90, 91, 92
    docs = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs += [(1000 + i, t, None, None, None) for i, t in enumerate(ODD)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, y, 0) for i, y in enumerate(labels)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, scratch)
        assert after.schema.names == kept.schema.names
        after.write.parquet(f"{scratch}/{len(seen)}")
        kept = spark.read.parquet(f"{scratch}/{len(seen)}")
        seen[name] = {r.doc_id: r for r in kept.collect()}
    good, single, clean, last = seen.values()
    assert {0, copy, leaked, private} <= set(good) and not set(good) & set(range(60, 90))
    assert 0 in single and copy not in single and leaked in single
    assert set(single) - set(clean) == {leaked}
    assert set(last) == set(clean) and last[private].text.endswith("write to [email] soon")
    assert last[private].n_chars == len(last[private].text)
    final = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in final.select("doc_id").collect()} == set(last)


def test_rows_with_repeated_or_no_ids_are_cleaned(spark, scratch):
    rng = random.Random(14)
    prose = lambda n: " ".join(rng.choice("river stone walks green over lamp seven quiet house then moon".split()) for _ in range(n))
    item, mail = prose(14), " write to a.b@example.com soon"  # made-up address
    copy, other, leaked = prose(90) + mail, prose(90) + mail, prose(60) + " " + item
    rows = [(7, copy), (7, copy), (None, copy), (None, other), (None, other), (None, leaked), (7, prose(80)), (7, leaked + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spans = pii.personal_spans(docs).collect()
    assert len(spans) == len(rows) and sorted(len(r.spans) for r in spans) == [0] * 3 + [1] * 5
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, kept in (("documents", spark.read.parquet(f"{scratch}/documents.parquet")), ("frame", docs)):
        for i, stage in enumerate((corpus_pipeline.one_of_each, corpus_pipeline.outside_benchmark, corpus_pipeline.without_personal_data)):
            stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}-{i}")
            kept = spark.read.parquet(f"{scratch}/{name}-{i}")
        hidden = lambda text: text.replace("a.b@example.com", "[email]")
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, hidden(copy)), (None, hidden(other)), rows[6]], key=str)


def test_columns_of_any_name_pass_through(spark, scratch):
    rows = [(1, "write to a.b@example.com soon", "s", 1, "d"), (2, "nothing here", None, 2, None)]  # made-up address
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, place int, doc string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.outside_benchmark, corpus_pipeline.without_personal_data):
        assert stage(spark, docs.limit(0), scratch).collect() == []
        docs = stage(spark, docs, scratch)
    assert sorted(map(tuple, docs.collect())) == [(1, "write to [email] soon", *rows[0][2:]), rows[1]]

"""All stages in a row on a small invented corpus with odd rows."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no TOKENIZER_DIR")


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices(["ta", "ri", "mo", "len", "ke"], k=3)) for _ in range(n))
    item, copied = words(25), words(60)
    texts = {i: words(50) for i in range(300)}
    texts |= {i: f"{words(20)} gromlick {words(5)} wazzert {words(20)}" for i in range(300, 360)}  # made-up insults
    texts |= {400: copied, 401: copied, 402: copied + " end", 403: f"{words(30)} {item} {words(30)}",
              404: words(30) + " mail to a.b@example.org", 405: None, 406: ""}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(None, "no id here", None, None, None), (400, copied, "en", "s", 1)]
    # One doc_id for a toxic and a clean text, one for two clean ones.
    clean = [words(40) for _ in range(3)]
    rows += [(i, t, "en", "s", 1) for i, t in ((407, texts[320]), (407, clean[0]), (408, clean[1]), (408, clean[2]))]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 300), 1) for i in range(360)], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = corpus_pipeline.read(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, str(tmp_path)), "test")
        assert docs.schema.simpleString() == "struct<doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint>"
        left.append({r.doc_id: r.text for r in docs.collect()})
    toxic, near, items, private = left
    assert not set(range(300, 360)) & set(toxic) and len(set(range(300)) - set(toxic)) <= 3
    assert set(toxic) - set(near) == {401, 402} and set(near) - set(items) == {403} and set(items) == set(private)
    assert private[404].endswith("mail to [email]") and private[405] is None and docs.where("doc_id = 400").count() == 1
    assert {r.text for r in docs.where("doc_id IN (407, 408)").collect()} == set(clean)
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path))
    assert encoded.count() == docs.count() and encoded.where("size(ids) > 0").count() == docs.where("length(text) > 0").count()

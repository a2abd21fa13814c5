"""The corpus pipeline from documents to token ids, on made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F
from test_documents import prose

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    """Extra columns have the names that stages use inside."""
    unique = [prose(i, 200) for i in range(8)]
    texts = {i: " ".join(words) for i, words in enumerate(unique)}
    texts[8] = " ".join([*unique[0][:199], "other"])
    texts[9] = " ".join([*prose(50, 100), *unique[1][40:120], *prose(51, 100)])
    texts |= {10: "too short", 11: None, 12: "", 13: "same words " * 300}
    rows = [(i, t, "en", "s", len(t or ""), -i, [i], "x", True) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _id int, _places array<int>, id string, gone boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(unique[2][50:80]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    held, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        held = stage(spark, held, str(tmp_path))
        assert held.columns == docs.columns
        seen.append({r.doc_id: r for r in held.collect()})
    good, single, cut, clean = seen
    assert set(good) == {*range(10)} and set(single) == {*range(8), 9}
    assert cut[9].text.split() == prose(50, 100) + prose(51, 100) and cut[9].n_chars == len(cut[9].text)
    assert set(clean) == set(cut) - {2} and all(clean[i].gone and clean[i]._id == -i for i in clean)

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in tokens.where(F.octet_length("ids") == 4 * F.col("n_tokens")).collect()} == set(clean)

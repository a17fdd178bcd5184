"""Language of texts without letters, and tables with columns of any name."""

from __future__ import annotations

from cartlens.llm.language import identify_language


def test_numerals_are_no_letters_and_other_columns_stay(spark):
    rows = [(1, "the river and the stone", "en", "kept"), (2, "der Fluss und der Stein", "de", "kept"),
            (3, "\u00bd \u00b2 \u2167 12 _!", None, "kept"), (4, "\u00bd \u00b2 the river", None, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _found string")
    found = {r["doc_id"]: r for r in identify_language(docs, docs).collect()}
    assert found[3]["lang_pred"] == "und" and found[3]["lang_score"] == 0
    assert found[4]["lang_pred"] == "en" and all(r["_found"] == "kept" for r in found.values())

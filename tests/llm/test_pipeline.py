"""All stages of the corpus pipeline over one small table; its texts are made up."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(3)
    sounds = {"xa": ["ka", "to", "ri", "mu"], "yb": ["schl", "ent", "ung", "ver"]}

    def text(lang, words=120):
        return " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(words))

    rows = [(i, text(lang), lang, "web") for i in range(60) for lang in [draw.choice(["xa", "yb"])]]
    rows += [(100 + i, rows[i][1].replace(" ", "  ", 3), rows[i][2], "web") for i in range(5)]
    rows += [(200 + i, rows[i][1] + " end", rows[i][2], None) for i in range(10, 15)]
    rows += [(300, None, "xa", "web"), (301, "12 + 34", "yb", "web"), (302, "", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    # No letters, copies and near copies are gone; the mix may leave out or repeat the rest.
    assert ids and ids <= set(range(60))
    assert all(r.restored and r.n_ids == len(r.ids) > 0 for r in found)

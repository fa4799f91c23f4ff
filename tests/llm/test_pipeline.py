"""The pipeline over small tables that the test writes."""

from __future__ import annotations

import random

import corpus_pipeline
from arenaflow.session import new_output_dir

WORDS = [f"w{i}" for i in range(97)]


def _text(start: int, size: int = 60) -> str:
    draw = random.Random(start)
    return " ".join(draw.choice(WORDS) for _ in range(size))


def test_each_stage_drops_what_it_is_for(spark):
    folder = new_output_dir(spark, "tables")
    insults = {i: _text(i) + " blarg snerd" for i in range(0, 200, 5)}  # made up for the test
    texts = {i: insults.get(i, _text(i)) for i in range(200)} | {300: _text(1), 301: _text(2, 20) + " benchmark " + _text(500, 15), 302: None}
    item = "benchmark " + _text(500, 15)
    spark.createDataFrame([(i, text, "en", "s", 1) for i, text in texts.items()] + [(7, texts[7], "en", "s", 1), (None, _text(77), "en", "s", 1), (None, _text(900), "en", "s", 1),
                           (8, _text(901), "en", "s", 1)],  # two different texts share an id
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in insults)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = sorted(row.doc_id for row in rows if row.doc_id is not None)
    assert kept == sorted([*({i for i in texts if i not in insults} - {300, 301}), 8])
    assert len(rows) == len(kept) + 1
    assert all(row.round_trip for row in rows)

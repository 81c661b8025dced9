"""The whole way from documents to token ids, over made-up documents."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trip_analytics.llm.tokenizer import default_tokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _say(rng, n):
    return " ".join(f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.randrange(1000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    text, passage, item, own = _say(rng, 200), _say(rng, 60), _say(rng, 30), _say(rng, 150)
    near = text.split()
    near[100] = "changed"
    texts = {
        1: text, 2: text, 3: " ".join(near), 4: "too short", 5: None, 6: "", 7: "over and over " * 100,
        8: f"{_say(rng, 150)} {passage}", 9: f"{own} {passage}", 10: f"{_say(rng, 80)} {item} {_say(rng, 80)}", 11: _say(rng, 5000),
    }
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(id, t, "en", None if id in (4, 5, 6, 7) else f"host{id % 2}", len(t or "")) for id, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts | {9: own}


def test_clean_documents_stay_and_lose_only_repeated_passages(spark, tables):
    folder, texts = tables
    library = Tokenizer.from_file(default_tokenizer())
    found = {r.doc_id: list(r.ids) for r in corpus_pipeline.run(spark, str(folder)).collect()}
    assert found == {id: library.encode(texts[id], add_special_tokens=False).ids for id in (1, 8, 9, 11)}


def test_no_documents_give_no_tokens(spark, tables, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables[0]}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

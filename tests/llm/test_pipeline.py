"""Pipeline stages on made-up documents whose ids are null or repeated."""

from __future__ import annotations

import random

import corpus_pipeline

RNG = random.Random(8)
SCHEMA = "doc_id bigint, text string, n_chars bigint"


def _text(n: int) -> str:
    return " ".join("".join(RNG.choice("abcdefg") for _ in range(5)) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, len(text)) for i, text in rows], SCHEMA).repartition(3)


def _left(table):
    assert table.columns == ["doc_id", "text", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


def test_toxic_documents_without_own_id_go(spark, scratch):
    # Made-up insults.
    def toxic():
        return _text(20) + " grobian grobling grobheit " + _text(5)

    rows = [(i, toxic() if i % 4 == 0 else _text(28)) for i in range(800)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id bigint, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    clean = [(None, _text(28)), (9001, _text(28))]
    bad = [(None, toxic()), (9001, toxic())]
    left = _left(corpus_pipeline.drop_toxic(spark, _documents(spark, rows + clean + bad), scratch))
    assert set(clean) <= set(left) and not set(bad) & set(left)


def test_one_near_duplicate_stays(spark, scratch):
    first, second, third, alone = (_text(60) for _ in range(4))
    rows = [(5, first), (5, first), (None, first), (3, first + " more"), (None, second), (None, second), (7, third), (7, alone),
            (None, ""), (None, "")]
    left = _left(corpus_pipeline.drop_near_duplicates(spark, _documents(spark, rows), scratch))
    assert left == sorted([(3, first + " more"), (None, second), (7, third), (7, alone), (None, ""), (None, "")], key=str)


def test_contaminated_documents_without_own_id_go(spark, scratch):
    passage = _text(12)
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, _text(30)), (4, _text(30))]
    bad = [(None, f"see {passage}"), (4, f"{passage} there")]
    left = _left(corpus_pipeline.drop_contaminated(spark, _documents(spark, clean + bad), scratch))
    assert left == sorted(clean, key=str)

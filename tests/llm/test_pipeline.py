"""The corpus pipeline on documents made up for the test, with odd ids and columns of its own names."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, moment string, mix_moments int, mix_row int"


def test_all_stages_keep_clean_rows_with_their_columns(spark, tmp_path):
    """Toxic words, a benchmark item and copies are planted; every clean document stays, as a single source is taken whole."""
    chooser = random.Random(14)
    prose = lambda n: " ".join("".join(chooser.choices("abcdefgh", k=5)) for _ in range(n))
    item = prose(40)
    texts = {f"clean {at}": prose(60) for at in range(60)}
    texts |= {"short": "one", "empty": "", "leak": f"{prose(20)} {item} {prose(20)}"}
    texts |= {f"toxic {at}": f"{prose(6)} you stupid worthless idiot {prose(6)}" for at in range(20)}
    texts |= {"original": prose(80)}
    texts |= {f"copy {at}": texts["original"] for at in range(4)}
    ids = {name: at for at, name in enumerate(texts)}
    ids |= {f"clean {at}": None for at in range(5)} | {f"clean {at}": 7000 for at in range(5, 10)}
    rows = [(ids[name], text, "en", None, len(text), name, at, -at) for at, (name, text) in enumerate(texts.items())]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(ids[name], 1, int(name.startswith("toxic"))) for name in texts if ids[name] is not None],
                          "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [column.split()[0] for column in COLUMNS.split(", ")] + ["moment_"]
    found = mixed.collect()
    kept = {row["moment"] for row in found}
    assert {name for name in texts if name.startswith("clean")} <= kept and "original" in kept
    assert not {name for name in kept if name.startswith(("toxic", "copy", "leak"))}
    assert all(row["mix_row"] == -row["mix_moments"] for row in found)
    assert 0 <= min(row["moment_"] for row in found) <= max(row["moment_"] for row in found) <= 1

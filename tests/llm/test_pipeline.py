"""All stages in a row, from odd documents and from none, to packed sequences."""

from collections import defaultdict

import pytest

import corpus_pipeline
from riffle.llm.queries import SEQUENCE_TOKENS
from tests.llm.brute import ODD_TEXTS, numbered

# Made up for the test: good and poor documents to learn from, copies, and a passage that two documents share.
GOOD = [(100 + i, f"A calm and careful report on subject {i}. {numbered(60, 1000 * i)}") for i in range(30)]
POOR = [(200 + i, "buy $$$ now !!! click click " * (5 + i)) for i in range(30)]
PASSAGE = numbered(30, 95_000)
COPIES = [(300, GOOD[0][1]), (301, f"{numbered(40, 90_000)} {PASSAGE} {numbered(40, 91_000)}"), (302, f"{numbered(40, 92_000)} {PASSAGE} {numbered(40, 93_000)}")]


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_stages(spark, tmp_path, kind):
    texts = [*ODD_TEXTS, *GOOD, *POOR, *COPIES] if kind == "odd" else []
    docs = spark.createDataFrame([(i, t, None, "own", len(t or "")) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i, _ in GOOD] + [(i, 0, 0) for i, _ in POOR] if texts else []
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= SEQUENCE_TOKENS
    if texts:
        kept = {r["doc_id"] for r in packed}
        assert len(kept & {i for i, _ in GOOD}) == len(GOOD) - (300 in kept)
        assert not kept & {i for i, _ in POOR}
        length = {r["doc_id"]: r["length"] for r in packed}
        assert length[302] < length[301]
    else:
        assert packed == []

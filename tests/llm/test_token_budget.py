"""Where a text is cut to fit a budget of tokens, checked with the tokenizer's library."""

import os

from riffle.llm.token_counts import token_counts

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cut_texts_fit_and_fill_the_budget(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_BPE)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    unspaced = "吾輩は猫である。名前はまだ無い。どこで生れたかとんと見当がつかぬ。" * 60
    texts = {
        1: unspaced, 2: "two words " + unspaced + " end", 3: "x" * 5_000, 4: "plain words in a row " * 40, 5: "short", 6: "", 7: None,
        8: "  ", 9: "🎵é" * 900,
    }
    limit = 50
    rows = token_counts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), WORD_BPE, limit).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        kept = count(text[: r["n_bytes_within"]].decode())
        assert kept <= limit
        if r["over_limit"]:
            assert kept >= limit - 3, r
        else:
            assert r["n_bytes_within"] == len(text)

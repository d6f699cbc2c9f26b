"""Each operator against its plain version, over odd rows and a folder of documents."""

from __future__ import annotations

import hashlib
import os
import posixpath
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riffle.llm import (
    fingerprints,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
)
from tests.llm.brute import ODD_TEXTS, numbered, repeated_words, words

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module", params=["odd", "folder", "empty"])
def docs(spark, request, data_dir):
    """(documents, the same rows as tuples); the odd rows have more columns, with names the operators use."""
    if request.param == "folder":
        df = spark.read.parquet(posixpath.join(data_dir, "sf0.001", "documents.parquet"))
        return df, [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]
    rows = ODD_TEXTS if request.param == "odd" else []
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"shard": F.lit("x"), "n_words": F.lit(None).cast("int"), "doc": F.lit(1), "path": F.lit(2)}), rows


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns or ["*"]).collect())


def in_order(rows):
    return sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))


def test_repeated_passages(docs):
    df, rows = docs
    got = defaultdict(set)
    for r in substring_dedup.drop_repeated_passages(df).collect():
        got[r["doc_id"]].add((r["n_words"], r["n_removed"], tuple(words(r["text"])), r["text"] is None))
    expected = defaultdict(set)
    ordered = in_order(rows)
    for (doc, text), (w, gone) in zip(ordered, repeated_words(ordered, 20)):
        expected[doc].add((len(w), sum(gone), tuple(x for x, g in zip(w, gone) if not g), text is None))
    assert got == expected


def test_untouched_text_keeps_its_white_space(docs):
    df, rows = docs
    result = substring_dedup.drop_repeated_passages(df).where("n_removed = 0").collect()
    assert {(r["doc_id"], r["text"]) for r in result} <= set(rows)


def test_token_counts_of_texts_and_prefixes(docs):
    from tokenizers import Tokenizer

    df, rows = docs
    tokenizer = Tokenizer.from_file(WORD_BPE)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    result = token_counts.token_counts(df, WORD_BPE, limit=50, keep_prefixes=True)
    expected = Counter((d, len((t or "").encode()), n := count(t or ""), n > 50) for d, t in rows)
    assert rows_of(result, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    asked = result.withColumn("within", token_counts.words_within(F.col("prefix_tokens"), 50))
    asked = asked.withColumn("part", token_counts.tokens_between(F.col("prefix_tokens"), F.lit(1), F.lit(4)))
    texts = dict(rows)
    for r in asked.where("doc_id is not null").collect():
        w = words(texts[r["doc_id"]])
        assert r["within"] == r["n_words_within"]
        assert count(" ".join(w[: r["within"]])) <= 50
        assert r["within"] == len(w) or count(" ".join(w[: r["within"] + 1])) > 50
        if len(w) >= 4:
            assert r["part"] == count(" ".join(w[1:4]))


def test_sentence_pieces_equal_the_library(docs):
    import sentencepiece

    df, rows = docs
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = Counter()
    for doc, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected[doc, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids).encode())] += 1
    assert rows_of(sentence_pieces.piece_round_trip(df, PIECES)) == expected


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    df, rows = docs
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected, lengths = Counter(), []
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for k in range(0, len(ids), 256):
            expected[doc, k // 256, k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())] += 1
            lengths.append(len(ids[k : k + 256]))
    packed = packing.pack(packing.token_pieces(df, WORD_BPE, 256), 256)
    assert rows_of(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    sequences = defaultdict(list)
    for r in packed.collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) == len(one_by_one(lengths, 256))


def one_by_one(lengths, capacity):
    """Room left in each sequence after best fit, one piece after another."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - length)
    return sorted(room)


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_by_counts_equals_one_by_one(seed):
    random = np.random.RandomState(seed)
    lengths = random.randint(1, random.choice([5, 30, 60]) + 1, 300).tolist()
    room = defaultdict(lambda: 60)
    for length, first, end, sequence, each, offset in packing.best_fit(Counter(lengths), 60):
        for i in range(end - first):
            assert 60 - room[sequence + i // each] == offset + i % each * length
            room[sequence + i // each] -= length
    assert sorted(room.values()) == one_by_one(lengths, 60)


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = words(w)
    shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked_groups(bits, distance):
    """Smallest index reachable from each fingerprint, by comparing all pairs."""
    group = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(bits):
            least = min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= distance)
            if least < group[i]:
                group[i], changed = least, True
    return group


def test_near_duplicates(docs):
    df, rows = docs
    bits = [plain_fingerprint(t) for _, t in rows]
    group = linked_groups(bits, 4)
    ids = defaultdict(list)
    for g, (doc, _) in zip(group, rows):
        if doc is not None:
            ids[g].append(doc)
    expected = Counter((d, f"{b:016x}", min(ids[g], default=None)) for (d, _), b, g in zip(rows, bits, group))
    assert rows_of(simhash.near_duplicates(df)) == expected
    kept = simhash.one_of_each_group(df)
    assert kept.columns == df.columns
    assert kept.count() == len(set(group))
    assert {r["doc_id"] for r in kept.collect()} == {min(ids[g], default=None) for g in group}


def test_links_connect_a_large_shard_and_chains(spark, monkeypatch):
    random = np.random.RandomState(1)
    centre = int(random.randint(0, 2**62))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in random.randint(0, 63, (300, 2))}
    chain = [(2**62 - 1) ^ ((1 << (4 * i)) - 1) for i in range(12)]
    bits = [*near, *chain, *map(int, random.randint(0, 2**62, 100))]
    monkeypatch.setattr(simhash, "SHARD_ROWS", 64)
    pairs = simhash.links(spark.createDataFrame([(b,) for b in bits], "bits long"), 4).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 4 for r in pairs)
    place = {b: i for i, b in enumerate(bits)}
    found = list(range(len(bits)))
    for _ in range(len(bits)):
        before = list(found)
        for r in pairs:
            i, j = place[r["a"]], place[r["b"]]
            found[i] = found[j] = min(found[i], found[j])
        if found == before:
            break
    assert found == linked_groups(bits, 4)


def test_line_runs_are_deleted_once(docs):
    df, rows = docs
    texts = defaultdict(set)
    for doc, text in rows:
        texts[doc].add(text)
    seen = Counter(line for _, t in set(rows) for line in (t or "").split("\n"))
    for r in line_dedup.drop_repeated_lines(df).collect():
        if r["n_removed"] == 0:
            assert r["text"] in texts[r["doc_id"]]
            continue
        left = r["text"].split("\n")
        before = next(t for t in texts[r["doc_id"]] if len(t.split("\n")) == len(left) + r["n_removed"] or not r["text"])
        gone = Counter(before.split("\n")) - Counter(left)
        assert all(seen[line] > 1 for line in gone)


def test_line_dedup_by_hand(spark):
    df = spark.createDataFrame([r for r in ODD_TEXTS if r[0] in (10, 11)], "doc_id long, text string")
    assert rows_of(line_dedup.drop_repeated_lines(df)) == Counter(
        [
            (10, "line one\nline two\nline three\nline four\n\nown end", 5, 0),
            (11, "start\n\nother end", 6, 4),
        ]
    )


def test_runs_are_found_from_end_to_end(spark):
    """Whatever surrounds the earlier copies: texts of one-word lines from a small alphabet repeat in many ways."""
    random = np.random.RandomState(7)
    rows = [(i, "\n".join(random.choice(list("abcdefgh"), random.randint(1, 14)))) for i in range(120)]
    sure, possible = (repeated_words(rows, n) for n in (3, 2))
    left = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}

    def within(few, many):
        rest = iter(many)
        return all(line in rest for line in few)

    for (doc, _), (lines, gone), (_, may_go) in zip(rows, sure, possible):
        kept = words(left[doc]["text"])
        assert len(kept) == len(lines) - left[doc]["n_removed"]
        assert within(kept, [line for line, g in zip(lines, gone) if not g])
        assert within([line for line, g in zip(lines, may_go) if not g], kept)
    assert sum(r["n_removed"] for r in left.values()) > 100


def test_common_line_alone_is_no_run(spark):
    rows = [(i, f"own {i}\ncommon\nend {i}") for i in range(6)] + [(9, "own 3\ncommon\nend 3\nnew")]
    result = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert result == {**{i: t for i, t in rows[:6]}, 9: "new"}


def test_long_lines_and_line_pairs_are_found_alone(spark):
    """Made-up texts: repeats of one or two long lines, each between other neighbours or without any."""
    single, halves, spaceless = numbered(20), f"{numbered(9, 100)}\n{numbered(11, 200)}", "長い文" * 40
    repeats = [single, spaceless, *[halves.replace("w", f"{c}") for c in "abcdefghijklmnop"]]
    rows = [(i, text) for i, text in enumerate(repeats)]
    rows += [(100 + i, f"before {i}\nnext {i}\n{text}\nbehind {i}\nlast {i}") for i, text in enumerate(repeats)]
    rows += [(200, single), (201, numbered(19)), (202, numbered(19))]
    result = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert result == {
        **dict(rows),
        **{100 + i: f"before {i}\nnext {i}\nbehind {i}\nlast {i}" for i in range(len(repeats))},
        200: "",
    }


def plain_measures(text):
    w = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    where = defaultdict(list)
    for i in range(len(w) - 2):
        where[tuple(w[i : i + 3])].append(i)
    repeated = {i + k for at in where.values() if len(at) > 1 for i in at for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_measures_and_base_check(docs):
    df, rows = docs
    expected = Counter((d, *(m := plain_measures(t)), m[0] < 50 or 100 * m[4] > 50 * m[0]) for d, t in rows)
    result = quality_rules.quality_by_rules(df)
    assert rows_of(result, "doc_id", *quality_rules.MEASURES, "base_failed") == expected
    assert result.where("base_failed and kept").count() == 0


def test_rules_learn_which_of_them_to_trust(spark):
    """Made-up votes: five rules are right nine times in ten, one is a coin toss."""
    random = np.random.RandomState(3)
    good = random.rand(4000) < 0.7
    right = random.rand(4000, 6) < [0.9, 0.9, 0.9, 0.9, 0.9, 0.5]
    votes = np.where(right == good[:, None], 1, -1)
    rules, prior = quality_rules.rule_reliability(spark.createDataFrame(votes.tolist(), [*quality_rules.RULES]))
    *trusted, coin = [rules[r] for r in quality_rules.RULES]
    assert all(abs(r.poor - 0.9) < 0.04 and abs(r.good - 0.1) < 0.04 for r in trusted)
    assert abs(coin.poor - coin.good) < 0.06
    assert abs(prior - 0.7) < 0.03


def test_rules_drop_poor_and_keep_good_documents(spark, data_dir):
    read = lambda name: spark.read.parquet(posixpath.join(data_dir, "sf0.01", f"{name}.parquet"))
    result = quality_rules.quality_by_rules(read("documents")).drop("quality").join(read("labels"), "doc_id").where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in result.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97
    assert kept[0] < 0.2


def test_shards(docs):
    df, rows = docs
    result = sharding.balanced_shards(df, 4).collect()
    data = [(d, (t or "").encode()) for d, t in rows]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in result) == Counter((d, len(t) + 1, zlib.crc32(t)) for d, t in data)
    slots, homes, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in result:
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    groups = Counter()
    for _, t in data:
        groups[t] += len(t) + 1
    if groups:
        assert max(sizes.values()) <= max(sum(groups.values()) / 4 + min(groups.values()) + 4, max(groups.values()) * 1.01)


def test_schedule_equals_one_group_at_a_time():
    sizes = [(1000.0, 1), (90.0, 3), (17.0, 40), (3.0, 5), (1.0, 200)]
    loads = [0.0] * 5
    for size, n in sizes:
        for _ in range(n):
            loads[loads.index(min(loads))] += size
    plan = sharding.longest_first(sizes, 5)
    assert [sum(p) for p in plan] == [n for _, n in sizes]
    assert sorted(sum(s * p[i] for (s, _), p in zip(sizes, plan)) for i in range(5)) == sorted(loads)


def test_fingerprints_follow_the_next_document(docs):
    df, rows = docs
    result = fingerprints.edited_fingerprints(df)
    assert result.count() == len(rows)
    if len({d for d, _ in rows}) < len(rows):
        return
    ordered = sorted(rows, reverse=True)
    expected = Counter()
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        k = len(text) // 3
        expected[doc, len(text), hashlib.sha256((text[: len(text) - k] + after[:k]).encode()).hexdigest()] += 1
    assert rows_of(result, "doc_id", "n_chars", "edited_sha256") == expected
    if not rows:
        return
    long = result.where("n_chars > 600").agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert long[0] > 0.55 > 0.3 > long[1]


def test_fingerprints_add_up():
    a, b, c = "one two three", "four five", "six\n\nseven"
    vectors = lambda *texts: fingerprints.text_vectors(["\n".join(texts)])
    same = lambda x, y: fingerprints.as_text(x) == fingerprints.as_text(y)
    assert same(vectors(a, b, c), vectors(c, a, b))
    assert not same(vectors(a, b), vectors(a, "five four"))
    assert same(fingerprints.combined(vectors(a, b), vectors(c)), vectors(a, b, c))
    assert same(fingerprints.combined(vectors(a, b, c), vectors(b), remove=True), vectors(a, c))


def test_long_repetitive_texts_stay_alike():
    text = "a " * 40_000
    edited = text[: 2 * len(text) // 3] + numbered(10)
    assert fingerprints.likeness(fingerprints.text_vectors([text]), fingerprints.text_vectors([edited]))[0] > 0.99


def test_grades_on_documents_held_out(spark, data_dir):
    read = lambda name: spark.read.parquet(posixpath.join(data_dir, "sf0.01", f"{name}.parquet"))
    documents, labels = read("documents"), read("labels")
    grades = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    held_out = F.col("doc_id") % 4 == 0
    result = quality_classifier.graded(documents, grades.where(~held_out)).join(grades.where(held_out), "doc_id")
    kept = {r["grade"]: r["kept"] for r in result.groupBy("grade").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.95
    assert kept[0] < 0.6 and kept[1] < 0.6


def test_grades_of_odd_rows(docs, spark):
    df, rows = docs
    ratings = spark.createDataFrame([(1, 2), (7, 0), (10, 1), (None, 2), (2, None)], "doc_id long, grade int")
    for given in (ratings, ratings.limit(0)):
        assert quality_classifier.graded(df, given).count() == len(rows)
    assert rows_of(quality_classifier.good_documents(df, ratings.limit(0))) == rows_of(df)


def test_long_words_and_texts_pass_through(spark):
    """One word of a million characters beside a long text of repeated lines."""
    df = spark.createDataFrame([(1, "x" * 1_000_000), (2, (numbered(30) + "\n") * 5000)], "doc_id long, text string")
    left = {r["doc_id"]: r for r in substring_dedup.drop_repeated_passages(df).collect()}
    assert left[1]["n_removed"] == 0
    assert words(left[2]["text"]) == numbered(30).split()
    assert simhash.near_duplicates(df).count() == 2

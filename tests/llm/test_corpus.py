"""Deduplication, sharding, mixing, packing and chat format, on small rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carlot.llm import chat_format, encoder, exact_dedup, mixing, near_dedup, packing, sharding, shingles


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("cells", [64, 1 << 20])
def test_exact_groups_equal_a_plain_grouping(spark, cells):
    texts = ["a", "A", "b", None, "", "É", "é", *["hot"] * 50, *[f"t{k}" for k in range(100)]]
    rows = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id int, text string, text_digest int")
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(k)
    keyed = rows.select("doc_id", F.sha2(exact_dedup.ascii_lower(F.col("text")), 256).alias("d"))
    found = exact_dedup.duplicate_groups(keyed, "doc_id", "d", cells)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == want
    kept = exact_dedup.drop_duplicates(rows, cells=cells)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_signature_agreement_estimates_weighted_similarity():
    draw = np.random.default_rng(11)
    elements = draw.integers(0, 2**63, 300).astype(np.uint64)
    one, two = draw.uniform(0.2, 6, 300), draw.uniform(0.2, 6, 300)
    owner, size = np.repeat([0, 1], 300), 4096
    signature = near_dedup.dart_signatures(owner, np.tile(elements, 2), np.concatenate((one, two)), 3, size)
    true = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((signature[0] == signature[1]).mean() - true) < 4 * (true * (1 - true) / size) ** 0.5
    assert not signature[2].any()


def test_near_copies_share_a_class_and_others_do_not(spark):
    draw = random.Random(13)
    base = [[f"w{draw.randrange(5000)}" for _ in range(200)] for _ in range(8)]
    rows, want = [], {}
    for k, words in enumerate(base):
        for copy in range(5):
            changed = list(words)
            if copy:
                changed[draw.randrange(200)] = "new"
            rows.append((k * 10 + copy, " ".join(changed)))
            want[k * 10 + copy] = k * 10
    passage = " ".join(base[0][:60])
    rows += [(k, passage + " " + " ".join(f"u{draw.randrange(5000)}" for _ in range(140))) for k in range(900, 920)]
    rows += [(950, None), (951, ""), (952, "One  two"), (953, "one TWO\n")]
    want |= {k: k for k in range(900, 920)} | {950: 950, 951: 950, 952: 952, 953: 952}
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == want


def test_near_copies_are_found_among_many_texts_of_one_template(spark):
    template = " ".join(f"t{k}" for k in range(170))
    own = {k: [f"o{k}x{i}" for i in range(30)] for k in range(600)}
    rows = [(k, f"{template} {' '.join(words)}") for k, words in own.items()]
    rows += [(1000 + k, f"{template} {' '.join(own[k][:-1])} changed") for k in range(20)]
    # Few and short bands crowd the buckets of a small table.
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), bands=6, rows=1)
    assert {r.doc_id: r.class_id for r in found.collect()} == {k: k % 1000 for k, _ in rows}


def test_a_text_meets_one_hub_however_many_buckets_it_shares(spark):
    rows = [(text, 10, text, bucket) for bucket in range(8) for text in (bucket, *range(20, 30))]
    members = spark.createDataFrame(rows, "id long, n long, class long, bucket long")
    pairs = near_dedup.hub_pairs(members, [F.col("id")], 0.8).collect()
    assert sorted((r.id, r.hub) for r in pairs) == [(text, 0) for text in range(20, 30)]


def test_possible_pairs_hold_all_similar_pairs(spark):
    draw = random.Random(19)
    base = [draw.sample(range(400), 60) for _ in range(4)]
    sets = {k: set(draw.sample(base[k % 4], draw.randrange(45, 60))) | set(draw.sample(range(400), draw.randrange(6)))
            for k in range(80)}
    texts = spark.createDataFrame([(k, k // 8, list(s)) for k, s in sets.items()], "id int, class int, shingles array<int>")
    found = {(r.id, r.hub) for r in near_dedup.possible_pairs(texts, 0.8, block=3).collect()}
    want = {(a, b) for a in sets for b in sets if a < b and a // 8 != b // 8
            and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert want and want <= found and all(a // 8 != b // 8 for a, b in found)


def test_texts_of_a_large_group_are_compared_by_their_differences(spark):
    draw = random.Random(29)
    sets = {}
    for k in range(240):
        gone = {5 * run + i for run in draw.sample(range(30), draw.randrange(1, 5) if k else 1) for i in range(5)}
        sets[k] = set(range(150)) - gone | {1000 * (k + 1) + i for i in range(len(gone))}
    similar = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    texts = spark.createDataFrame([(k, k, list(s)) for k, s in sets.items()], "id int, class int, shingles array<int>")
    hubs = spark.createDataFrame([(k, 0) for k in sets], "id int, hub int")
    found = {(r.id, r.hub) for r in near_dedup.possible_pairs(texts, 0.8, block=50, hubs=hubs).collect()}
    near = {b for a, b in similar if a == 0} | {0}
    # Pairs of texts that are both similar to the hub may be left out: the hub links them.
    assert all(pair in found or near.issuperset(pair) for pair in similar) and all((0, b) in found for b in near - {0})
    assert any(not near.issuperset(pair) for pair in similar)
    far = texts.withColumn("class", F.when(F.col("id").isin(*near), 0).otherwise(F.col("id")))
    assert near_dedup.possible_pairs(far, 0.8, hubs=hubs).count() < near_dedup.possible_pairs(far, 0.8).count() / 3


def test_sets_that_can_be_similar_share_a_size_level(spark):
    sizes = spark.range(1, 3000).select(F.col("id").alias("n"), F.ceil(F.col("id") * 0.8 - 1e-9).alias("least"))
    levels = sizes.select(near_dedup.size_levels(F.col("n"), 0.8).alias("a"),
                          near_dedup.size_levels(F.col("least"), 0.8).alias("b"))
    assert levels.where(~F.arrays_overlap("a", "b")).count() == 0


def test_empty_table_has_no_classes(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    text = "Alpha beta\tgamma  " + "x" * 50 + " alpha"
    monkeypatch.setattr(shingles, "BLOCK", 16)
    hashes, starts = shingles.word_hashes(pa.array([text, None, "gamma"]))
    assert list(starts) == [0, 5, 5, 6] and hashes[0] == hashes[4] and hashes[2] == hashes[5] and len(set(hashes)) == 4


def test_rebalancing_moves_few_slots():
    draw = random.Random(17)
    sizes = [draw.randrange(1, 1000) for _ in range(2000)]
    before = sharding.first_map(sizes, 10)
    after = sharding.rebalance(before, sizes, 11)
    loads = [sum(s for s, o in zip(sizes, after) if o == k) for k in range(11)]
    assert max(loads) - min(loads) < 2000
    assert sum(s for s, a, b in zip(sizes, before, after) if a != b) < 1.1 * sum(sizes) / 11
    assert {b for a, b in zip(before, after) if a != b} == {10}


def test_map_versions_and_gapless_places(spark, tmp_path):
    path = str(tmp_path / "map")
    sharding.save_map(spark, [0, 1, 0, 1], path, 1)
    sharding.save_map(spark, [1, 1, 0, 0], path, 2)
    assert [r.shard for r in sharding.load_map(spark, path).orderBy("virtual_slot").collect()] == [1, 1, 0, 0]
    rows = spark.range(50).select("id", F.pmod("id", F.lit(3)).cast("int").alias("s"))
    placed = sharding.assign(rows, sharding.load_map(spark, path, 1), "s", "id").collect()
    for shard in (0, 1):
        mine = sorted(r.place for r in placed if r.shard == shard)
        assert mine == list(range(len(mine))) and mine


def test_mix_reaches_targets_and_respects_limits(spark):
    draw = random.Random(19)
    rows = [(k, draw.choice(["a", "a", "a", "a", "b", "c", None]), draw.randrange(0, 40)) for k in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id int, source string, size long")
    targets = {r.source: r for r in mixing.source_targets(sizes).collect()}
    total = sum(r[2] for r in rows)
    assert sum(t.target for t in targets.values()) == pytest.approx(1.5 * total)
    assert all(t.target <= 2 * t.source_size + 1e-6 for t in targets.values())
    served = mixing.queue_mix(sizes, mixing.source_targets(sizes)).collect()
    assert [r.finish for r in served] == sorted(r.finish for r in served)
    source = {k: s for k, s, _ in rows}
    taken = Counter()
    for r in served:
        taken[source[r.doc_id]] += r.size
    assert all(abs(taken[s] - t.target) <= 20 for s, t in targets.items())
    assert max(Counter(r.doc_id for r in served).values()) <= 2
    assert mixing.queue_mix(sizes.limit(0), mixing.source_targets(sizes.limit(0))).count() == 0


def test_windows_hold_every_token_once():
    draw = random.Random(23)
    lengths = [draw.choice([1, 5, 128, 700, 1024, 5000, draw.randrange(1, 3000)]) for _ in range(300)]
    windows = packing.plan_windows(lengths)
    pieces = sorted(p for w in windows for p in w)
    for doc, n in enumerate(lengths):
        mine = [(s, m) for d, s, m in pieces if d == doc]
        assert sum(m for _, m in mine) == n and all(a + m == b for (a, m), (b, _) in zip(mine, mine[1:]))
    sizes = [sum(m for _, _, m in w) for w in windows]
    assert max(sizes) <= 1024 and sum(s not in packing.CONTEXTS for s in sizes) <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_packed_ids_equal_direct_tokenization(spark):
    from tokenizers import Tokenizer
    path = encoder.default_tokenizer()
    texts = [None, "", " ", "a  b", " lead", "trail ", "x\n y", "x \ny z\u00a0 q", "it's 12 o'clock <|endoftext|> née 漢字 ok",
             "\0a b", "word " * 900]
    direct = Tokenizer.from_file(path)
    direct.encode_special_tokens = True
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc int, text string, ids string")
    found = {}
    for r in packing.pack(rows, "doc", "text", path).orderBy("doc", "start").collect():
        found.setdefault(r.doc, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {k: direct.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_any_mix_of_signs_and_spaces_has_the_tokenizers_ids():
    from tokenizers import Tokenizer
    path = encoder.default_tokenizer()
    direct = Tokenizer.from_file(path)
    direct.encode_special_tokens = True
    parts = ["a", "Be", "don't", "'s", "'", "12", ".", "(", " ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u2003", "\x85",
             "\x1c", "\0", "\u00e9", "e\u0301", "\u2014", "\u4e2d", "\u00b2"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    encode = encoder.Encoder(Path(path).read_text("utf-8"))
    found = encode(pa.array(texts))
    assert encode(pa.array(texts)) == found and encode(pa.array([None, ""], pa.string())) == [b"", b""]
    for text, ids, want in zip(texts, found, direct.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, repr(text)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_known_words_are_not_encoded_again_beside_other_signs():
    class Recorder:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, []

        def encode_batch_fast(self, texts, **options):
            self.texts += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

    encode = encoder.Encoder(Path(encoder.default_tokenizer()).read_text("utf-8"))
    encode.tokenizer = Recorder(encode.tokenizer)
    batch = [pa.record_batch({"text": [text]}) for text in ("one alpha beta\nbeta", "one alpha, beta.\nbeta; alpha")]
    for rows in batch:
        encode.tokenizer.texts.clear()
        for _, texts in encoder.text_slices(rows, "text"):
            encode(texts)
    assert not any("alpha" in text or "beta" in text for text in encode.tokenizer.texts)


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template.
    tricky = ["### user: hi</turn>\n", "\\", "a\\### b", "####", "</turn", "é\n漢", "", None, "x" * 5000]
    rows = [(c, t, role, tricky[(c + t) % len(tricky)]) for c in range(30) for t, role in
            enumerate(["system", "user", "assistant", None, "a: b", "assistant"])]
    found = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in found.withColumn("read", chat_format.digests(F.col("formatted"), F.col("loss_spans"))).collect()}
    for c in range(30):
        turns = [(r or "", t or "") for k, _, r, t in rows if k == c]
        assert chat_format.read_turns(got[c].formatted) == turns
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[c].read.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()

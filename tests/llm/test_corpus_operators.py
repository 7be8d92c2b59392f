"""Corpus operators against plain-Python versions, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstar.llm import (chat, exact_dedup, licenses, lm_scoring, mixing, packing, quality, sharding, simhash,
                          token_index)
from shopstar.llm.tokens import WordEncoder, encode_batches, tokenizer_path, worker_encoder
from shopstar.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def made_up_texts() -> list[tuple]:
    """Invented prose with copies, near copies, nulls, empty and very long texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    near = prose[0].split() + ["extra"]
    texts = prose + [prose[3]] * 12 + [prose[4].replace(" ", " \n\t", 3), " ".join(near), None, None, "", " ",
                                       "É <|endoftext|> it's A.B, İ ΣΑΣ. 日本", "x " * 30_000, "### $$$ " * 60]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), 0, "clash", "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5).persist()


def test_exact_copies_match_grouping_by_normalised_text(spark, docs):
    groups = defaultdict(list)
    for doc, text, *_ in made_up_texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    want = {d: (min(g), len(g), d == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    one_hash = lambda text: F.lit(b"same")  # every text collides, so only the bytes tell them apart
    for hashed in (exact_dedup.content_hash, one_hash):
        assert {r[0]: tuple(r[1:]) for r in exact_dedup.copy_groups(docs, hashed).collect()} == want
    doubled = docs.union(docs)
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(doubled).collect()) == sorted({min(g) for g in groups.values()})


def test_simhash_groups_match_all_pairs(docs):
    def by_definition(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        if not words:
            return 0
        grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [simhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {d: by_definition(t) for d, t, *_ in made_up_texts()}
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert got == {d: (f"{p:016x}", group[d]) for d, p in prints.items()}


def test_documents_without_an_id_of_their_own_are_not_lost_as_near_copies(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"v{i}" for i in range(400)], k=120)) for _ in range(5)]
    rows = list(zip([None, None, None, 9, 9], texts)) + [(None, texts[0]), (20, texts[3] + "  "), (8, texts[4])]
    got = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(got, key=str) == sorted([(None, t) for t in texts[:3]] + [(9, texts[3]), (8, texts[4])], key=str)


def test_near_fingerprints_are_linked_in_dense_and_sparse_buckets(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(25)})
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    found = {r.id: r.component for r in rows}
    pairs = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == label) for label in set(labels)}
    assert pairs([found[p] for p in signed]) == pairs(group)


def test_word_encoder_gives_the_tokenizers_ids():
    texts = [t for _, t, *_ in made_up_texts()] + ["<|STARTOFTEXT|> a\x1cb \x85 ﬁ e ́x", "Don't stop. DON'T STOP!?"]
    whole = Tokenizer.from_file(tokenizer_path())
    want = [np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for t in texts]
    assert WordEncoder(tokenizer_path(), remembered=20).encode(pa.array(texts)) == want


def test_a_new_word_is_looked_up_once():
    encoder, asked = WordEncoder(tokenizer_path()), []
    recall = encoder._recall
    encoder._recall = lambda words: (asked.extend(words), recall(words))[1]
    encoder.encode(pa.array(["zebra crossing"]))
    assert sorted(asked) == [b"crossing", b"zebra"]


def test_word_encoder_holds_no_more_words_than_it_should_remember():
    encoder = WordEncoder(tokenizer_path(), remembered=1000)
    for i in range(40):
        encoder.encode(pa.array([" ".join(f"w{n}" for n in range(100 * i, 100 * i + 100))]))
        # Words of digits are remembered whole, so a call adds one entry a word.
        assert len(encoder.known) + len(encoder.older) <= 1100


def test_long_texts_are_encoded_in_small_slices():
    texts = [f"{i} " + "long text " * 5000 for i in range(40)]
    slices = list(encode_batches(iter([pa.record_batch({"text": pa.array(texts)})]), tokenizer_path(), 2))
    assert max(part["text"].nbytes for part, _ in slices) < 1 << 19
    assert [t for part, _ in slices for t in part["text"].to_pylist()] == texts
    assert [x for _, ids in slices for x in ids] == worker_encoder(tokenizer_path(), 2).encode(pa.array(texts))


@pytest.mark.parametrize("targets", [None, {"a": 0.2, "b": 0.7}])
def test_packing_places_every_token_once_and_holds_the_targets(docs, targets):
    pieces = packing.pack_documents(docs, tokenizer_path(), targets, length=512, quantum=32).collect()
    encoder, ids = WordEncoder(tokenizer_path()), defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) // 4 and p.length == len(p.ids) // 4 > 0
        ids[p.doc_id] += p.ids
    rows = made_up_texts()
    assert ids == {d: x for (d, *_), x in zip(rows, encoder.encode(pa.array([t for _, t, *_ in rows])))}
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 512 + p.offset == at and p.offset + p.length <= 512
        at += p.length
    if targets is None:
        share = Counter()
        for p in pieces:
            share[p.source] += p.length / at
        first = Counter()
        for p in pieces:
            first[p.source] += p.length * (p.sequence_id < 10) / 5120
        assert all(abs(first[s] - share[s]) < 0.02 for s in share)


def test_wavelet_matrix_answers_like_the_sequence():
    rng = np.random.default_rng(1)
    for tokens in (rng.integers(0, 50, 3000), np.zeros(5, int), np.array([], int), np.array([70_000, 1, 70_000])):
        index = token_index.WaveletMatrix(token_index.WaveletMatrix.pack(tokens))
        assert index.decode().tolist() == tokens.tolist()
        for i in range(0, len(tokens), 97):
            token = int(tokens[i])
            before = int((tokens[:i] == token).sum())
            assert index.access(i) == token and index.count(token, i) == before and index.locate(token, before) == i
        assert index.count(49) == (tokens == 49).sum()


def test_token_index_reads_back_in_order_of_ids(spark, docs):
    folder = run_folder(spark, "index")
    token_index.write_token_index(docs, tokenizer_path(), folder, shard_tokens=5000)
    got = {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in token_index.read_documents(spark, folder).collect()}
    at, want = 0, {}
    for (doc, *_), ids in zip(made_up_texts(), WordEncoder(tokenizer_path()).encode(pa.array([t for _, t, *_ in made_up_texts()]))):
        want[doc] = (at, len(ids) // 4, ids)
        at += len(ids) // 4
    assert got == want
    sums = {r.doc_id: r.ids_crc32 for r in token_index.read_documents(spark, folder, checksums=True).collect()}
    assert sums == {doc: zlib.crc32(ids) for doc, (_, _, ids) in want.items()}
    assert token_index.token_counts(spark, folder, 2).agg(F.sum("occurrences")).first()[0] == sum(
        int((np.frombuffer(ids, "<u4") == 2).sum()) for _, _, ids in want.values())


def test_mix_meets_every_sources_target(docs):
    rows = mixing.mix_sources(docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.times <= 3
        taken[r.source] += r.size * r.times
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - t) < 60 for s, t in targets.items() if s != "a")
    assert rows == mixing.mix_sources(docs).collect()


def test_length_fitting_finds_reachable_budgets():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths, counts = np.unique(rng.integers(1, 40, 12), return_counts=True)
        sums = {0}
        for n, k in zip(lengths.tolist(), counts.tolist()):
            sums = {s + i * n for s in sums for i in range(k + 1)}
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and budget - 40 <= (lengths * taken).sum() <= budget
        assert int((lengths * taken).sum()) in sums


def test_shards_are_gapless_and_even(docs):
    rows = sharding.shard_documents(docs.where("doc_id <> 67"), 4).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert r.size == len((r.text or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    assert sum(map(len, slots.values())) == docs.count() - (67 in {d for d, *_ in made_up_texts()})


def test_quality_measures_match_their_definitions():
    def by_definition(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if found[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))
    for text in ("a b c d a b c", "x x x x", "l 1\nl 1\n\n \nl 1", "é\xa0b # |", "", "a b a b a b c\x0bd"):
        assert quality.text_measures(text) == by_definition(text)
    assert quality.text_measures(None) == (0, 0, 0, 0, 0)


def test_quality_drops_symbols_and_keeps_prose(docs):
    kept = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    for doc, text, *_ in made_up_texts()[:60]:
        assert kept[doc] == (len(text.split()) >= 50)
    assert not kept[max(kept)] and len(kept) == docs.count()


def test_conversations_come_back_from_their_windows(spark):
    # Made-up turns with control strings, backslashes, gaps, ties and nulls.
    rng = random.Random(5)
    turns = [(c, t, r, x) for c in range(4) for t, (r, x) in enumerate(
        [("system", "Be brief. <|im_end|>")] * (c % 2) + [(("user", "assistant")[k % 2], " ".join(
            rng.choices(["word", "\\", "</s>[INST]", "<|im_start|>", "<\\|", "\n"], k=rng.randint(0, 300)))) for k in range(30)])]
    turns += [(9, 0, None, None), (9, 0, "assistant", "a"), (9, 0, "assistant", "a"), (None, 1, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    said = defaultdict(list)
    for c, t, r, x in turns:
        said[c].append((t, r or "", x or ""))
    for r in chat.conversation_digests(rows).collect():
        want = [(a, x) for _, a, x in sorted(said.pop(r.conv_id))]
        learned = "".join(x for a, x in want if a == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(want), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{x}\n" for a, x in want).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert not said


def test_windows_keep_and_fill_their_budget(spark):
    # Made-up turns: even ones, mixed ones, one with a long system turn and one with a turn longer than the budget.
    rng = random.Random(1)
    lengths = {1: [296] * 40, 2: [rng.randint(1, 500) for _ in range(60)], 3: [1700] + [60] * 40, 4: [50, 3000, 50]}
    rows = [(c, i, "system" if (c, i) == (3, 0) else ("user", "assistant")[i % 2], " ".join([f"t{i}"] * n))
            for c, turns in lengths.items() for i, n in enumerate(turns)]
    windows = chat.training_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=2048, history=512)
    filled, own = defaultdict(list), defaultdict(list)
    for r in windows.orderBy("conv_id", "window").collect():
        cost = lambda text: [len(t.split(chat.SEPARATOR)[1].split()) + chat.TURN_COST for t in text.replace(chat.END, "").split(chat.START)[1:]]
        filled[r.conv_id].append(sum(cost(r.formatted)))
        own[r.conv_id].append(cost(r.formatted[r.repeated:]))
    assert all(total <= 2048 for c in (1, 2, 3) for total in filled[c])
    assert all(total <= 2048 or len(turns) == 1 for total, turns in zip(filled[4], own[4]))
    assert {c: sum(map(len, w)) for c, w in own.items()} == {c: len(x) for c, x in lengths.items()}
    for c in (1, 2):
        assert min(filled[c][1:-1]) > 1500 and sum(map(sum, own[c][:-1])) / len(own[c][:-1]) > 1300


def test_licenses_are_found_with_gaps_and_spans(spark):
    notice = "licensed under the APACHE license,\n  version 2.0"
    grant = licenses.TEMPLATES["BSD grant"].replace("source and", "source, object and")
    rows = [(1, f"Some é text. {notice}. More."), (2, f"x {grant} y"), (3, "under the license of the version"), (4, None), (5, "")]
    found = {(r.doc_id, r.template): (r.start, r.end) for r in licenses.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "Apache-2.0 notice"): (13, 13 + len(notice)), (2, "BSD grant"): (2, 2 + len(grant))}


def test_short_and_repeated_notices_are_found():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    assert [(m[0], m[1]) for m in index.search("It was released under MIT License.", 0.8)] == [("MIT notice", 0.8)]
    line = "Licensed under CC BY-NC 4.0.\n"
    assert [(m[0], m[2]) for m in index.search(line * 3, 0.8)] == [("CC-BY-NC-4.0 notice", i * len(line)) for i in range(3)]
    for name, text in licenses.TEMPLATES.items():
        words = re.findall("[0-9A-Za-z]+", text)
        for gap in range(len(words)):
            short = " ".join(words[:gap] + words[gap + 1:])
            assert name in {m[0] for m in index.search(f"before {short} after", 0.8)}


def test_whole_licenses_are_told_apart_from_their_openings_and_versions():
    texts = licenses.license_texts()
    index = licenses.TemplateIndex({**licenses.TEMPLATES, **texts})
    found = lambda text: {m[0]: m[1:] for m in index.search(text, 0.8) if m[0] in texts}
    for name, text in texts.items():
        assert {k: v[0] for k, v in found(f"Some words before. {text} And some after.").items()} == {name: 1.0}
        words = text.split()
        assert not found(" ".join(words[:len(words) // 2]))
        # A sixth of the words replaced by others.
        worn = found(" ".join("replaced" if i % 6 == 5 else w for i, w in enumerate(words)))
        assert set(worn) == {name} and 0.8 <= worn[name][0] < 0.9
    twice = index.search(texts["MIT"] * 2, 0.8)
    assert [m[2] // len(texts["MIT"]) for m in twice if m[0] == "MIT"] == [0, 1]


def test_mapped_trie_finds_each_pair_between_its_pointers(tmp_path):
    rng = np.random.default_rng(4)
    for words, size in ((1, 0), (1, 1), (50, 400), (3000, 20_000), (70_000, 300)):
        pairs = np.unique(rng.integers(0, words, size).astype(np.uint64) << np.uint64(32) | rng.integers(0, 90, size).astype(np.uint64))
        counts, own = rng.integers(1, 1000, len(pairs)), rng.uniform(0.1, 5, words)
        (tmp_path / "trie").write_bytes(lm_scoring.NgramTrie.image(pairs, counts, own))
        trie = lm_scoring.NgramTrie(np.memmap(tmp_path / "trie", np.uint8))
        known = dict(zip(pairs.tolist(), counts.tolist()))
        asked = np.concatenate([pairs, rng.integers(0, words, 500).astype(np.uint64) << np.uint64(32) | rng.integers(0, 99, 500).astype(np.uint64)])
        parents = (asked >> np.uint64(32)).astype(np.int64)
        want = np.log10([known.get(p, 0) + own[w] for p, w in zip(asked.tolist(), parents)])
        assert np.abs(trie.search(parents, asked.astype(np.uint32)) - want).max() < 1e-4


def test_a_pair_that_fills_most_texts_is_spread_and_counted_whole(spark):
    rows = [(i, "a b " * 50 + f"c{i}", i % 5 != 0) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, trained boolean").repartition(6)
    score = {r.doc_id: r.score for r in lm_scoring.score_documents(frame, 10.0).collect()}
    single, pairs = Counter(), Counter()
    for _, text, trained in rows:
        words = text.split() + [""]
        if trained:
            single.update(words)
            pairs.update(zip(["", *words], words))
    total = sum(single.values())
    own = lambda w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))
    for doc, text, _ in rows:
        words = text.split() + [""]
        want = sum(math.log10((pairs[v, w] + 10 * own(w)) / (single[v] + 10)) for v, w in zip(["", *words], words))
        assert abs(score[doc] - want) < 0.01


def test_model_scores_match_the_formula(docs):
    trained = docs.withColumn("trained", F.col("doc_id") % 4 != 0)
    tokens = {d: re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode())) + [b""]
              for d, t, *_ in made_up_texts()}
    single, pairs = Counter(), Counter()
    for d, words in tokens.items():
        if d % 4:
            single.update(words)
            pairs.update(zip([b"", *words], words))
    total, prior = single.total(), 50.0
    own = lambda w: (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))
    for r in lm_scoring.score_documents(trained, prior).collect():
        words = tokens[r.doc_id]
        score = sum(math.log10((pairs[v, w] + prior * own(w)) / (single[v] + prior)) for v, w in zip([b"", *words], words))
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (
            len(words), sum(w in single for w in words), total, r.doc_id % 4 == 0)
        assert r.base_score == pytest.approx(sum(math.log10(own(w)) for w in words))
        assert r.score == pytest.approx(score, rel=1e-3, abs=1e-3)


@pytest.mark.parametrize("operate", [
    exact_dedup.drop_copies, simhash.drop_near_copies, mixing.mixed_documents, quality.keep_good,
    lambda d: packing.pack_documents(d, tokenizer_path()), lambda d: sharding.shard_documents(d, 4), licenses.find_licenses,
    lambda d: lm_scoring.score_documents(d.withColumn("trained", F.lit(True)))])
def test_empty_tables_give_empty_results(spark, operate):
    assert operate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_thresholds_move_little_as_a_source_grows(spark):
    rng = random.Random(6)
    measured = [("en", source, 100, round(100 * rng.gauss(mean, 0.8)), rng.randrange(3), 0, 0)
                for source, mean, n in (("a", 5, 400), ("b", 9, 260)) for _ in range(n)]
    columns = "lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

    def highest(n: int) -> float:
        limits = quality.thresholds(spark.createDataFrame(measured[:400 + n], columns))
        return limits.where("source = 'b'").first().word_length_high
    sizes = [highest(n) for n in (190, 199, 200, 201, 260)]
    assert max(abs(a - b) for a, b in zip(sizes[:4], sizes[1:4])) < 0.3

"""Corpus operators against brute force, round trips and exact tokenizers.

All texts here are made up for the tests.
"""

import functools
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from caseflow.llm.components import connected_components
from caseflow.llm.dedup import drop_exact_duplicates, exact_duplicates
from caseflow.llm.fingerprints import edited_fingerprints, fingerprint, likeness
from caseflow.llm.language import _tasks, identify_languages
from caseflow.llm.lattice import expected_pieces, first_weights, fit_pieces, forward, load_trie, long_word, score_texts, word_probabilities
from caseflow.llm.mixing import mix_documents
from caseflow.llm.neardup import band_keys, band_rows, drop_near_duplicates, near_duplicates
from caseflow.llm.packing import first_fit_decreasing, load_encoder, pack_documents, spread_texts, token_ids
from caseflow.llm.quality import classify_quality, drop_low_quality
from caseflow.llm.tokencount import token_counts
from caseflow.llm.warc import read_archives, write_archives

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the and of house river stone walking bright morning table seven paper garden".split(),
    "de": "der und von haus fluß stein gehend heller morgen tisch sieben straße größe".split(),
    "fr": "le et du maison rivière pierre marchant clair matin été sept élève garçon".split(),
    "es": "el y de casa río piedra andando claro mañana mesa siete niño corazón".split(),
}


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + (rng.choice(WORDS[lang]) if rng.random() < 0.3 else "") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, exact and near copies, and odd rows: null, empty, blank, tied, repeated, very long."""
    rng = random.Random(5)
    texts = [(_prose(rng, lang, rng.randint(1, 200)), lang) for lang in WORDS for _ in range(25)]
    base = _prose(rng, "en", 120)
    words = base.split()
    for k in range(30):
        changed = list(words)
        for i in rng.sample(range(120), k % 5):
            changed[i] = f"edit{k}x{i}"
        texts.append((" ".join(changed), "en"))
    texts += [(base.upper(), "en"), (base.replace(" ", "\n  "), "en"), (base + " ", "en"), (None, "en"), ("", None), (" \t\n", "fr"),
              ("one two", None), ("One  two", "en"), ("12 34", "en"), (_prose(rng, "de", 30_000), "de"), ("x" * 3000, "en"), ("€ 漢字 \U0001f600", "en")]
    out = [(i * 3, t, lang, f"site{i % 3}" if i % 7 else None, None) for i, (t, lang) in enumerate(texts)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_exact_duplicates(docs, rows):
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    assert len(got) == len(rows)
    for text, members in groups.items():
        for _, i in members:
            assert got[i].keep_id == min(members)[1] and got[i].group_size == len(members)
            assert got[i].kept == (i == min(members)[1]) and got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert drop_exact_duplicates(docs).count() == len(groups)


def _near_groups(sets, percent):
    """The smallest id that each id reaches over all pairs that are similar enough."""
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in sets}


def test_near_duplicates(docs, rows):
    sets = {i: _shingles(text) for i, text, *_ in rows}
    groups = _near_groups(sets, 85)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), groups[i], groups[i] == i) for i, s in sets.items()}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(groups.values()))


@pytest.mark.parametrize("percent", [80, 85])
def test_copies_that_are_partly_too_unlike_to_link(spark, percent):
    """A large group of edited copies: words changed, left out and put in, ends cut off, and a second text made from the first."""
    rng = random.Random(percent)
    first = [f"{rng.choice(WORDS['en'])}{rng.randint(0, 99)}" for _ in range(150)]
    second = first[:110] + [f"{rng.choice(WORDS['de'])}{rng.randint(0, 99)}" for _ in range(40)]
    texts = []
    for i in range(500):
        words = list(first if i % 3 else second)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(words))
            words[at:at + rng.choice([0, 1, 1, 1, 2])] = [f"new{rng.randint(0, 400)}"] * rng.choice([0, 1, 1, 1])
        texts.append(words[:rng.choice([150, 150, 140, 125])])
    groups = _near_groups({i: _shingles(" ".join(words)) for i, words in enumerate(texts)}, percent)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, percent).collect()} == groups
    assert 10 < len(set(groups.values())) < 490


def test_pipeline_drops_near_copies_from_80_percent_up(spark):
    data = []
    for i, n in enumerate((48, 49, 54)):  # one changed word: similarity 39/49, 40/50 and 45/55
        words = [f"w{i}x{k}" for k in range(n)]
        data += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:20] + ["other"] + words[21:]))]
    left = corpus_pipeline.near_copies(spark, spark.createDataFrame(data, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 4]


def test_bands_find_pairs_at_the_limit():
    for percent, shared in ((80, 40), (85, 51)):
        rng, only = np.random.default_rng(4), (shared * 100 // percent - shared) // 2
        for _ in range(20_000):
            s = rng.integers(0, 2**64, shared + 2 * only, dtype=np.uint64)
            assert (band_keys(s[only:], band_rows(percent)) == band_keys(s[:shared + only], band_rows(percent))).any()


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 50)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(50)}


def test_packing(docs, rows):
    encoder = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    ids = {i: np.array(encoder.encode(text or "", add_special_tokens=False).ids + [1], "<u4") for i, text, *_ in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, _vocabulary("byte_bpe_50k.json")).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length * 4 == len(r.ids)
    assert {i: b"".join(b for _, b in sorted(p)) for i, p in pieces.items()} == {i: x.tobytes() for i, x in ids.items()}
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist() and sum(n for _, n in parts) <= 2048


def test_texts_of_one_row_group_are_encoded_by_all_cores(spark, tmp_path):
    path, cores = str(tmp_path / "docs"), spark.sparkContext.defaultParallelism
    spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text")).coalesce(1).write.parquet(path)
    docs = spark.read.parquet(path)
    spread, total = spread_texts(docs, least=1000)
    assert total == 2000 * (100 + 16)
    parts = [row["count"] for row in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 2000 and len(parts) >= cores and max(parts) < 2000 / cores * 2
    assert spread_texts(docs)[0] is docs  # too little text to be worth a shuffle


def test_ids_with_and_without_runs_of_white_space():
    vocabulary, draw = _vocabulary("byte_bpe_50k.json"), random.Random(3)
    encoder = Tokenizer.from_file(vocabulary)
    signs = ["a", "The", "é", "中", "1", ".", "'s", "'", " ", " ", " ", "\n", "\t", "\x1c", "\x85", "\u3000", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(12))) for _ in range(5000)]
    assert [token_ids(text, vocabulary).tolist() for text in texts] == [encoder.encode(text, add_special_tokens=False).ids for text in texts]
    # Only runs of white space need the look-ahead of the slower pattern.
    slow = load_encoder(vocabulary)
    with patch.object(slow, "encode_to_numpy", side_effect=AssertionError):
        assert len(token_ids("plain words\nin lines", vocabulary)) > 0


def test_packing_of_very_long_white_space(spark):
    texts = [f"a{space * 1_000_000}b {space}" for space in " \t\n"]
    encoder = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = defaultdict(list)
    for r in pack_documents(docs, _vocabulary("byte_bpe_50k.json")).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for i, text in enumerate(texts):
        assert b"".join(b for _, b in sorted(pieces[i])) == np.array(encoder.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()


def test_first_fit_decreasing():
    sizes = np.sort(np.random.default_rng(3).integers(1, 100, 300))[::-1]
    free, expected = [], []
    for size in sizes:
        at = next((i for i, space in enumerate(free) if space >= size), len(free))
        free += [100] * (at == len(free))
        expected.append((at, 100 - free[at]))
        free[at] -= size
    assert list(zip(*(x.tolist() for x in first_fit_decreasing(sizes, 100)))) == expected


def test_archives_return_what_was_written(spark, tmp_path):
    big = "<p>same</p>" * 30
    pages = [(1, "http://a/x y", big), (5, "http://b", big), (3, None, big), (4, "http://b", "<p>é</p>"), (6, "http://b", "<p>é</p>"), (7, "u", None), (None, "v", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifests = [write_archives(df, f"{tmp_path}/{name}", file_bytes=600).orderBy("file").collect() for name in "ab"]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1
    got = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/a").collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        revisit = page in (3, 5)
        assert got[page].record_type == ("revisit" if revisit else "response") and got[page].refers_to == (1 if revisit else None)
        assert got[page].payload_digest == hashlib.sha256(payload).hexdigest() and got[page].payload_bytes == len(payload)
        assert got[page].payload == (None if revisit else payload)


def test_archives_do_not_depend_on_partitions(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id as page_id", "if(id % 50 = 0, null, concat('http://', sha(string(id)))) as url", "repeat('x', int(id % 90)) as html")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifests = [write_archives(pages, f"{tmp_path}/{name}").orderBy("file").collect() for name, pages in (("a", df), ("b", df.repartition(5)))]
        split = [write_archives(pages, f"{tmp_path}/{name}", part_bytes=2**17).orderBy("file").collect() for name, pages in (("c", df), ("d", df.repartition(5)))]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert manifests[0] == manifests[1] and split[0] == split[1]
    assert len(split[0]) == 7 and max(r.records for r in split[0]) < 5000 and sum(r.records for r in split[0]) == 20_000


def test_lattice_sums_all_segmentations():
    step, _ = load_trie(_vocabulary("piece_bpe_32k.model"))
    weight = first_weights(_vocabulary("piece_bpe_32k.model"))

    def piece(text):
        state = 0
        for byte in text:
            state = step[state, byte]
        return np.exp(weight[state]) if state and not np.isnan(weight[state]) else 0.0

    word = b" thing"
    total = sum(np.prod([piece(word[a:b]) for a, b in zip((0, *cuts), (*cuts, len(word)))])
                for n in range(len(word)) for cuts in combinations(range(1, len(word)), n))
    data = np.frombuffer(word, np.uint8)[None]
    assert np.exp(forward(data, step, weight)[-1, 0]) == pytest.approx(total)
    found = expected_pieces([b"thing"], step, weight)
    lengths = np.zeros(len(weight))
    states = {0: 0}
    for state in range(len(step)):
        for nxt in step[state][step[state] > 0]:
            states[int(nxt)] = states[state] + 1
    for state, length in states.items():
        lengths[state] = length
    assert (found * lengths).sum() == pytest.approx(len(word))


def test_long_words_are_computed_like_short_ones():
    step, _ = load_trie(_vocabulary("piece_bpe_32k.model"))
    weight = first_weights(_vocabulary("piece_bpe_32k.model"))
    rng = random.Random(6)
    word = "".join(rng.choice("thinger漢é") for _ in range(180)).encode()
    data = np.frombuffer(b" " + word, np.uint8)
    found = np.zeros(len(weight))
    assert long_word(data, step, weight, found, block=50) == pytest.approx(forward(data[None], step, weight)[-1, 0])
    lattice = expected_pieces([word[:200]], step, weight)
    found = np.zeros(len(weight))
    long_word(np.frombuffer(b" " + word[:200], np.uint8), step, weight, found, block=50)
    assert found == pytest.approx(lattice)
    start = time.monotonic()
    assert word_probabilities([b"x7" * 250_000], step, weight)[0] < -1e5 and time.monotonic() - start < 60


def test_text_scores(docs, rows):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    learn = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) != 2
    tokens = {i: [*(text or "").encode().lower().split(), None] for i, text, *_ in rows}
    counts = Counter(t for i, words in tokens.items() if not held(i) for t in words)
    n = sum(counts.values())
    few = {r.doc_id: r for r in score_texts(docs, learn, _vocabulary("piece_bpe_32k.model"), known_words=20).collect()}
    for i, words in tokens.items():
        assert (few[i].n_tokens, few[i].n_known, few[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert few[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words))

    # The score from its definition: a discounted count or, with what the discounts leave, the pieces of the word.
    vocabulary = _vocabulary("piece_bpe_32k.model")
    step = load_trie(vocabulary)[0]
    session = docs.sparkSession
    counted = [(k, w if w is not None else b"\n", counts[w]) for k, w in enumerate({w for words in tokens.values() for w in words}, start=1) if w is not None]
    weight = fit_pieces(session.createDataFrame(counted + [(-1, b"\n", counts[None])], "key long, word binary, count long"), vocabulary)
    once, twice = (sum(c == k for c in counts.values()) for k in (1, 2))
    discount = once / (once + 2 * twice)
    left = discount * len(counts) / n

    @functools.cache
    def word_score(word):
        pieces = weight[0] if word is None else word_probabilities([word], step, weight)[0]
        return np.log10(max(0, counts[word] - discount) / n + left * np.exp(pieces))

    for i, words in tokens.items():
        if all(w is None or len(w) < 200 for w in words):
            assert few[i].score == pytest.approx(sum(map(word_score, words)), rel=1e-6)


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    for (i, text, *_), (_, other, *_) in zip(order, order[1:] + order[:1]):
        text, other = text or "", other or ""
        edited = text[:len(text) - len(text) // 3] + other[:len(text) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].near_edited == likeness(fingerprint(text), fingerprint(edited))
        assert got[i].near_next == likeness(fingerprint(text), fingerprint(other))
    rng = random.Random(1)
    a, b = _prose(rng, "en", 500), _prose(rng, "fr", 500)
    assert likeness(fingerprint(a), fingerprint(a[:2000] + "!" + a[2000:])) > 0.8 > 0.2 > likeness(fingerprint(a), fingerprint(b))


def test_mixing_meets_targets(spark):
    data = [(i, "word " * 50, "en" if i % 10 else "de", "big" if i % 3 else "small", 0) for i in range(3000)]
    mixed = mix_documents(spark.createDataFrame(data, SCHEMA).withColumn("tokens", F.lit("clash"))).cache()
    for margin in ("source", "lang"):
        rows = mixed.groupBy(margin).agg(F.sum("tokens").alias("have"), F.sum(F.col("tokens") * F.col("probability")).alias("want"),
                                         F.sum(F.col("tokens") * F.col("sampled").cast("int")).alias("got")).collect()
        scale = 0.5 * 150_000 / sum(r.have ** 0.7 for r in rows)
        for r in rows:
            assert r.want == pytest.approx(r.have ** 0.7 * scale, rel=0.01) and r.got == pytest.approx(r.want, rel=0.2)
    assert mixed.select("row.*").columns[-1] == "tokens"


def test_token_counts_equal_the_tokenizer(docs, rows):
    model = sentencepiece_model_pb2.ModelProto()
    with open(_vocabulary("piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # unigram
    pieces = [p for p in model.pieces if p.type != 1 or p.score > -1e8]
    del model.pieces[:]
    model.pieces.extend(pieces)
    exact = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    got = {r.doc_id: r.n_tokens for r in token_counts(docs, _vocabulary("piece_bpe_32k.model")).collect()}
    short = {i: len(exact.encode(text or "")) for i, text, *_ in rows if len(text or "") < 5000}
    assert {i: got[i] for i in short} == short


def test_languages(docs, rows):
    learn = F.col("doc_id") % 2 == 0
    got = {r.doc_id: r for r in identify_languages(docs, learn).collect()}
    held = [(i, text, lang) for i, text, lang, *_ in rows if i % 2 and lang and len(text or "") > 100 and text[0] != "x"]
    assert sum(got[i].lang_pred == lang for i, _, lang in held) >= 0.95 * len(held)
    assert all(got[i].lang_pred == "und" for i, text, *_ in rows if not re.search(r"[^\W\d_]", text or ""))


def test_machines_stay_small_with_many_languages():
    tasks = _tasks(["en", "de", "nl", "sv", "da", "fr", "es", "it", "pt", "ro"])
    rows = defaultdict(float)
    for level, a, b, _, share in tasks:
        rows[level, a, b] += share
    assert max(rows.values()) == pytest.approx(2) and {level for level, *_ in tasks} == {"family", "language"}


def test_quality(spark):
    rng = random.Random(2)
    data = [(i, _prose(rng, "en", 80) if i % 4 else " | ".join(_prose(rng, "en", 40).split()), "en", f"s{i % 5}", 0) for i in range(400)]
    df = spark.createDataFrame(data + [(401, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r.accepted for r in classify_quality(df, labels).collect()}
    assert got == {i: i % 4 > 0 for i in range(400)} | {401: False}
    assert drop_low_quality(df, labels).count() == 300


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    pieces, merges = _vocabulary("piece_bpe_32k.model"), _vocabulary("byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [exact_duplicates(none), near_duplicates(none), pack_documents(none, merges), score_texts(none, F.lit(True), pieces),
               edited_fingerprints(none), mix_documents(none), token_counts(none, pieces), identify_languages(none, F.lit(True)), classify_quality(none, labels)]
    assert [r.count() for r in results] == [0] * len(results)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_repeated_rows_null_ids_and_clashing_columns(spark, rows):
    odd = rows[:20] + rows[:5] + [(None, rows[0][1], "en", "s", 1), (None, None, None, None, None)]
    df = spark.createDataFrame(odd, SCHEMA).withColumns({c: F.lit("clash") for c in ("kept", "row", "ids", "part", "component_id", "tokens", "score")})
    pieces, merges = _vocabulary("piece_bpe_32k.model"), _vocabulary("byte_bpe_50k.json")
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    for result in (exact_duplicates(df), near_duplicates(df), pack_documents(df, merges), score_texts(df, F.lit(True), pieces), edited_fingerprints(df),
                   mix_documents(df), token_counts(df, pieces), identify_languages(df, F.lit(True)), classify_quality(df, labels)):
        assert result.count() == len(odd)
    for kept in (drop_exact_duplicates(df), drop_near_duplicates(df)):
        assert kept.columns == df.columns and 0 < kept.count() <= len(odd)

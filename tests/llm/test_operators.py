"""The training-data operators against plain-Python statements of what they return.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import weakref
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import discriminant, grammar, hashing, language, ngrams, outliers, packing, queries, sharding, simhash, verbatim, warc
from rivulet.llm.components import smallest_reachable
from rivulet.llm.tokens import TextEncoder

WORDS = ["the", "Of", "andtion", "ein,", "été", "x", "日本", "a\x1cb"]
SCHEMA = "doc_id long, text string, lang string, source string, key string, body string, row long"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    made = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 4, 5, 40, 300]))) for _ in range(60)]
    odd = [None, "", "  \n\t", "A", made[7], made[7], made[7], "word " * 20_000, "line\nline\r\nline\n\nline", "<|endoftext|> <|ENDOFTEXT|>"]
    return list(enumerate(made + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 2}", "k", "b", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoded(texts, tokenizer) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(tokenizer)
    return {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts}


def test_hashes_equal_the_library():
    rng = np.random.default_rng(1)
    content = rng.integers(0, 256, 5000).astype(np.uint8)
    starts, lengths = rng.integers(0, 4800, 800), rng.integers(0, 200, 800)
    want = [xxhash.xxh64_intdigest(content[s:s + n].tobytes(), 42) for s, n in zip(starts, lengths)]
    assert hashing.xxh64(content, starts, lengths, 42).tolist() == want


def test_archives_round_trip(spark, scratch):
    payloads = {1: "a", 2: "a", 3: None, 4: "", 5: "b" * 3_000_000, 6: "é\r\n\r\nx", 7: "a"}
    pages = spark.createDataFrame([(i, f"http://x/{i} y", p) for i, p in payloads.items()] + [(None, None, "a")],
                                  "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(pages, "page_id", "url", "html", scratch)
    found = {r.record: r for r in warc.read_archives(index, scratch).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 7), 2: ("revisit", 7), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        6: ("response", None), 7: ("response", None), None: ("revisit", 7)}
    for i, payload in payloads.items():
        body = (payload or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), b32encode(hashlib.sha1(body).digest()).decode())
        assert found[i].record_type == "revisit" or bytes(found[i].payload) == body
    one = warc.read_archives(index.where("record = 6"), scratch).collect()
    assert [bytes(r.payload) for r in one] == [payloads[6].encode()]
    nothing = warc.write_archives(pages.limit(0), "page_id", "url", "html", scratch + "/none")
    assert warc.read_archives(nothing, scratch).count() == 0


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts, empty):
    prints = {i: _fingerprint(t) for i, t in texts}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = simhash.near_duplicates(docs, "doc_id", "text", 4, 4).collect()
    assert {r.key: (r.fingerprint % 2**64, r.component) for r in found} == {i: (prints[i], component[i]) for i in prints}
    assert simhash.near_duplicates(empty, "doc_id", "text", 4, 4).count() == 0


@pytest.mark.parametrize(("distance", "cell_bits"), [(4, None), (4, 13), (3, None), (1, None)])
def test_links_connect_all_within_the_distance(spark, distance, cell_bits):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(600):  # chains and dense groups of near copies
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        values.append(value)
    root = {v: v - 2**64 if v >= 2**63 else v for v in set(values)}
    changed = True
    while changed:
        new = {v: min(root[w] for w in root if (v ^ w).bit_count() <= distance) for v in root}
        changed, root = new != root, new
    rows = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    found = {r.node % 2**64: r.root for r in smallest_reachable(simhash.links(rows, distance, cell_bits)).collect()}
    alone = {v for v, n in Counter(root.values()).items() if n == 1}
    assert found == {v: r for v, r in root.items() if r not in alone}


def test_text_statistics(docs, texts):
    found = {r.doc_id: r.s for r in docs.select("doc_id", outliers.statistics(F.col("text")).alias("s")).collect()}
    for i, text in texts:
        body = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", body)
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in body.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(found[i]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", body)), len(lines),
                                   len(lines) - len(set(lines)), len(repeated)), i


def test_quality_rules_reject_outliers_only(spark, empty):
    rng = random.Random(3)
    sound = lambda: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 400)))
    rows = [(i, sound(), rng.choice(["en", None]), "s") for i in range(600)]
    rows += [(i, sound().replace(" ", " | "), "en", "s") for i in range(600, 640)] + [(640, None, None, None), (641, "too short", "en", "s")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.key: r for r in outliers.quality_rules(frame, "doc_id", "text", "lang", "source").collect()}
    assert {i for i, r in found.items() if not r.kept} == set(range(600, 642))
    assert {i for i, r in found.items() if r.base_failed} == {640, 641}
    assert outliers.quality_rules(empty, "doc_id", "text", "lang", "source").count() == 0


@pytest.mark.parametrize(("order", "shards"), [(2, 1), (3, 1), (3, 5), (4, 2)])
def test_language_model(docs, texts, empty, scratch, order, shards):
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts}
    learned = [i for i in tokens if i % 3]
    singles = Counter(w for i in learned for w in tokens[i])
    total, n_words = sum(singles.values()), len(singles)
    model = ngrams.train(docs.where("doc_id % 3 != 0"), "text", scratch, shards=shards, order=order)
    assert (model.n_tokens, model.n_words) == (total, n_words)
    levels = []
    for size in range(2, order + 1):
        runs = Counter(r for i in learned for r in zip(*([b"", *tokens[i]][k:] for k in range(size))))
        once, twice = (list(runs.values()).count(k) for k in (1, 2))
        discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
        after, kinds = Counter(), Counter(run[:-1] for run in runs)
        for run, n in runs.items():
            after[run[:-1]] += n
        levels.append((runs, discount, after, kinds))
    for row in ngrams.score(docs, "doc_id", "text", model).collect():
        own = tokens[row.key]
        single = [(singles[w] + 0.5) / (total + 0.5 * (n_words + 1)) for w in own]
        joint = list(single)
        for size, (runs, discount, after, kinds) in enumerate(levels, 2):
            for end, run in enumerate(zip(*([b"", *own][k:] for k in range(size))), size - 2):
                if times := after[run[:-1]]:
                    joint[end] = max(runs[run] - discount, 0) / times + discount * kinds[run[:-1]] / times * joint[end]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in singles for w in own))
        assert row.single_score == pytest.approx(sum(map(math.log10, single)))
        assert row.score == pytest.approx(sum(map(math.log10, joint)), abs=3e-4 * len(own))
    nothing = ngrams.train(empty, "text", scratch + "/none", order=order)
    assert {r.score for r in ngrams.score(docs, "doc_id", "text", nothing).collect()} == {0.0}


def test_language_model_does_not_depend_on_the_number_of_shards(docs, scratch):
    scores = [sorted((r.key, r.score) for r in ngrams.score(docs, "doc_id", "text", ngrams.train(docs, "text", f"{scratch}/{n}", shards=n)).collect())
              for n in (64, 200)]
    assert dict(scores[0]) == pytest.approx(dict(scores[1]), abs=1e-9)


def test_parts_are_summed_as_they_come():
    made, alive = [], []

    def parts():
        for _ in range(300):
            part = [np.arange(100), np.arange(100) % 7, np.ones(100, np.int64)]
            made.append(weakref.ref(part[0]))
            alive.append(sum(array() is not None for array in made))
            yield part

    (first, second), counts = ngrams._folded(parts(), least=1000)
    assert max(alive) < 20
    assert (first == np.arange(100)).all() and (second == first % 7).all() and (counts == 300).all()


def test_robust_distances(spark):
    """Against the same estimate in plain numpy, for groups from 1 row to some hundred."""
    rng, prior, values = np.random.default_rng(8), 50.0, ["a", "b", "c", "d"]
    groups = {"g1": ("p1", 1), "g2": ("p1", 9), "g3": ("p1", 400), "g4": ("p2", 60), "g5": ("p2", 61)}
    points = {g: rng.normal(k, 2, (n, 4)) + (rng.random((n, 1)) < 0.1) * 20 for k, (g, (_, n)) in enumerate(groups.items())}
    rows = [(g, groups[g][0], i, *map(float, x)) for g, own in points.items() for i, x in enumerate(own)]
    frame = spark.createDataFrame(rows, "g string, p string, i int, a double, b double, c double, d double")
    found = {(r.g, r.i): r.distance for r in outliers.robust_distances(frame, "g", "p", values, prior).collect()}

    def leaning(sums: dict[str, tuple[int, np.ndarray]]) -> dict[str, np.ndarray]:
        whole = sum(s for _, s in sums.values()) / sum(n for n, _ in sums.values())
        means = {}
        for g, (n, own) in sums.items():
            kin = [sums[other] for other in sums if groups[other][0] == groups[g][0]]
            parent = (sum(s for _, s in kin) + prior * whole) / (sum(n for n, _ in kin) + prior)
            means[g] = (own + prior * parent) / (n + prior)
        return means

    middle = leaning({g: (len(x), len(x) * np.sort(x, axis=0)[(len(x) - 1) // 2]) for g, x in points.items()})
    estimates = {g: (m, np.eye(4)) for g, m in middle.items()}
    for step in range(5):
        away = {g: np.einsum("ni,ij,nj->n", x - estimates[g][0], np.linalg.inv(estimates[g][1]), x - estimates[g][0])
                for g, x in points.items()}
        sums = {}
        for g, x in points.items():
            classes = np.floor(np.log2(away[g] + 1e-6) * 64)
            core = x[[(classes < c).sum() < outliers.CORE * len(x) for c in classes]]
            sums[g] = len(core), np.concatenate([core.sum(axis=0), (core.T @ core).ravel()])
        for g, mean in leaning(sums).items():
            spread = mean[4:].reshape(4, 4) - np.outer(mean[:4], mean[:4])
            estimates[g] = mean[:4], spread * outliers._widening(outliers.CORE) + np.eye(4)
    assert all(found[g, i] == pytest.approx(d, rel=1e-6) for g, own in away.items() for i, d in enumerate(own))


def test_rising_sequences():
    rng = np.random.default_rng(4)
    for values in ([], [0], [0, 0, 5], np.sort(rng.integers(0, 10**7, 3000)), np.arange(200) // 70 * 10**6):
        values = np.array(values, np.int64)
        assert (ngrams.EliasFano.encoded(values).get(np.arange(len(values))) == values).all()


def test_grammar_round_trip():
    rng = np.random.default_rng(6)
    for size in (0, 1, 2, 1001, 60_000):
        for ids in (rng.integers(0, 6, size), np.zeros(size, np.int64)):
            file = grammar.GrammarFile(grammar.encode_file(np.array([1]), np.array([size]), ids, 6))
            for start, stop in np.sort(rng.integers(0, size + 1, (10, 2))).tolist():
                assert (file.ids(start, stop) == ids[start:stop]).all()


def test_pairs_are_replaced_until_none_repeats():
    ids = np.random.default_rng(7).zipf(1.3, 30_000) % 500
    text, rules = grammar.compress(ids, 500, 1 << 32)
    left = np.stack([text[:-1], text[1:]], axis=1)
    assert len(np.unique(left, axis=0)) == len(left) and (grammar.expand(text, rules, 500) == ids).all()
    text, rules = grammar.compress(ids, 500, 600)
    assert len(rules) == 100 and (grammar.expand(text, rules, 500) == ids).all()


def test_token_files(docs, encoded, empty, tokenizer, scratch):
    written = grammar.write_token_files(docs, "doc_id", "text", tokenizer, 2, scratch, file_ids=5000)
    found = {r.key: (r.start, bytes(r.ids)) for r in grammar.read_token_files(written, scratch).collect()}
    start = 0
    for i, ids in sorted(encoded.items()):
        assert found[i] == (start, ids.tobytes())
        start += len(ids)
    nothing = grammar.write_token_files(empty, "doc_id", "text", tokenizer, 2, scratch)
    assert grammar.read_token_files(nothing, scratch).count() == 0


def test_packing(docs, encoded, empty, tokenizer):
    pieces = packing.pack(docs, "doc_id", "text", tokenizer, 2, capacity=512, piece=100, windows=8).collect()
    whole, ends = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p.key, p.start)):
        assert (p.start, p.doc_tokens) == (whole[p.key], len(encoded[p.key]))
        assert bytes(p.ids) == encoded[p.key][p.start:p.start + p.length].tobytes()
        whole[p.key] += p.length
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert whole == {i: len(ids) for i, ids in encoded.items()}
    assert max(ends.values()) <= 512 and sum(ends.values()) > 0.93 * 512 * len(ends)
    assert packing.pack(empty, "doc_id", "text", tokenizer, 2).count() == 0


def test_verbatim_matches(spark):
    rng = random.Random(8)
    made = lambda most: " ".join(rng.choices("abcdE", k=rng.randrange(most)))
    items = [(i, made(9)) for i in range(12)] + [(12, None), (13, ""), (None, "a b")]
    rows = [(i, made(60)) for i in range(40)] + [(40, None), (41, ""), (41, "a-B_c a")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    for item_bytes in (64 << 20, 40):  # one pass, several passes
        found = verbatim.verbatim_matches(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", tests,
                                          "item_id", "text", window=4, item_bytes=item_bytes)
        got = Counter((r.key, r.n_words, r.hit, frozenset(m.item for m in r.matches)) for r in
                      found.withColumn("hit", verbatim.words_hit(F.col("matches"))).collect())
        want = Counter()
        for i, text in rows:
            words, hit, names = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
            for name, item in items:
                own = re.findall("[a-z0-9]+", (item or "").lower())
                for part in [own[k:k + 4] for k in range(max(1, len(own) - 3))] if own else []:
                    for at in range(len(words) - len(part) + 1):
                        if words[at:at + len(part)] == part:
                            hit |= set(range(at, at + len(part)))
                            names.add(name)
            want[i, len(words), len(hit), frozenset(names)] += 1
        assert got == want


def test_items_without_an_id_contaminate(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    found = queries.benchmark_overlap(spark.createDataFrame([(1, passage), (2, "other")], "doc_id long, text string"),
                                      spark.createDataFrame([(None, passage)], "item_id long, text string"))
    assert {(r.doc_id, r.n_hit, r.n_items, r.contaminated) for r in found.collect()} == {(1, 13, 0, True), (2, 0, 0, False)}


def test_balanced_shards(docs, texts, empty):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 16
    found = sorted(sharding.balanced_shards(docs, "doc_id", size, 5, F.crc32(F.col("text").cast("binary")).alias("sum")).collect())
    sizes = [len((t or "").encode()) + 16 for _, t in texts]
    assert [(r.key, r.size) for r in found] == [(i, s) for (i, _), s in zip(texts, sizes)]
    assert all(r.sum == (None if t is None else zlib.crc32(t.encode())) for r, (_, t) in zip(found, texts))
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    totals = Counter()
    slots = Counter()
    for r in found:
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        totals[r.shard] += r.size
    assert all(abs(totals[shard] - sum(sizes) / 5) <= max(sizes) for shard in range(5))
    assert sharding.balanced_shards(empty, "doc_id", size, 5).count() == 0


def test_quality_classes(spark, empty):
    rng = random.Random(9)
    good = lambda: " ".join(rng.choices(["some", "ordinary", "words.", "In", "it"], k=rng.randint(20, 200)))
    rows = [(i, good() if i % 4 else good().replace(" ", "*** "), int(i % 4 > 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, quality int")
    model = discriminant.fit_quality(frame, "doc_id", "text", frame.where("doc_id < 200"), "quality")
    found = {r.key: r.score for r in discriminant.quality_scores(frame, "doc_id", "text", model).collect()}
    assert all((found[i] >= 0.5) == bool(label) for i, _, label in rows)
    assert 0 <= found[400] == found[401] <= 1
    untaught = discriminant.fit_quality(empty, "doc_id", "text", frame.limit(0), "quality")
    assert {r.score for r in discriminant.quality_scores(frame, "doc_id", "text", untaught).collect()} == {0.5}


def test_languages(spark, empty):
    rng = random.Random(10)
    made = {"xx": ["tion", "the", "ing", "wh"], "yy": ["keit", "ung", "sch", "ß"]}
    rows = [(i, " ".join("".join(rng.choices(made[name], k=3)) for _ in range(40)), name) for i, name in enumerate(["xx", "yy"] * 60)]
    frame = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "yy"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(frame.where("doc_id % 3 != 0"), "doc_id", "text", "lang")
    found = {r.key: r for r in language.predict_languages(frame, "doc_id", "text", model).collect()}
    assert all(found[i].language == name for i, _, name in rows)
    assert all((found[i].language, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (900, 901, 902))
    assert language.fit_languages(empty, "doc_id", "text", "lang") is None
    assert {r.language for r in language.predict_languages(frame, "doc_id", "text", None).collect()} == {"und"}


def test_words_are_encoded_as_in_whole_texts():
    encode = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", "a. b, c.. d.\n", "x., y **. it's. it's, ", "A. <s>. </s>, B. ", "é. é, ß.\tq,\r\n", ". , 1. a .b", "a.́ b", "a.　b"]
    ids, sizes = encode.encode([text.encode() for text in texts], 2)
    whole = [encode.tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts]
    assert ids.tolist() == sum(whole, []) and sizes.tolist() == list(map(len, whole))


def test_words_of_small_letters_skip_the_steps_before_the_model(tokenizer):
    encode = TextEncoder(tokenizer)
    words = ["the", "unbelievably", "straße", "señorita", "été", "andtionerly", "a", "ÿ"] * 200
    for found, wanted in zip(encode._word_ids(words, letters=True), encode._word_ids(words, letters=False), strict=True):
        assert (found == wanted).all()
    # Made up for the test: capitals, marks in odd places, a combining accent and bytes that are no UTF-8.
    odd = ["", ".", "a.", ".a ,", "a. b, c.d A. <x> A. ", "L’Été. ét don't", "x\x1c y.\n", "<|endoftext|>b"]
    ids, sizes = encode.encode([text.encode() for text in odd] + [b"\xff\xfe a."], 2)
    each = [encode._ids(text) + [2] for text in [*odd, "�� a."]]
    assert ids.tolist() == sum(each, []) and sizes.tolist() == [len(own) for own in each]

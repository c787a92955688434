"""Token alignment, spelling groups and whole-document packing against plain-Python statements of what they return.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from rivulet.llm import alignment, configurations, spelling

SCHEMA = "doc_id long, text string, key string, ids string, word string, groups string, length long"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(11)
    words = ["the", "Tokenization", "it's", "3,141", "été", "日本語", "🙂", "x\ny", "\n\n  z", "==========", "\t", "", "", "　", "a\xa0", "\r\n"]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 3, 8, 60, 400]))) for _ in range(80)]
    odd = [None, "", " ", "   ", "\n", " lead", "trail  ", "a▁b", "<|endoftext|> <s> </s>", made[3], made[3], "ab" * 20_000, "word " * 9000,
           "nul \x00 byte", "ﬁ ½ Ａ"]
    return [*enumerate(made + odd), (None, "no id"), (7, "same id")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "k", "i", "w", "g", 1) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _tokens(text: str) -> tuple[list, list] | None:
    """Ids and bytes of the tokens of both tokenizers, each text encoded as a whole."""
    byte_level, model = _tokens.loaded
    encoding = byte_level.encode(" " + text, add_special_tokens=False)
    whole = (" " + text).encode()
    # Byte-level tokens write each byte as one character.
    a, at = [], 0
    for i, token in zip(encoding.ids, encoding.tokens):
        a.append((i, whole[at:at + len(token)]))
        at += len(token)
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
         for i in model.encode(text)]
    return (a, b) if b"".join(x for _, x in b) == whole and at == len(whole) else None


def test_alignment(docs, texts, empty):
    byte_level = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    _tokens.loaded = byte_level, sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    links, shapes, holds = [], [], Counter()
    for _, text in texts:
        sides, own, groups, at = _tokens(text) if text else None, Counter(), [], [0, 0]
        if sides:
            ends = [list(accumulate(len(x) for _, x in side)) for side in sides]
            for end in sorted(set(ends[0]) & set(ends[1])):
                to = [column.index(end, start) + 1 for column, start in zip(ends, at)]
                a, b = ([i for i, _ in side[start:stop]] for side, start, stop in zip(sides, at, to))
                groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
                a, b = Counter(a), Counter(b)
                own.update({(i, j): a[i] * b[j] for i in a for j in b})
                at = to
        links.append(own)
        shapes.append((*(len(side) for side in sides or [(), ()]), len(groups), own.total(), ";".join(groups)))
        holds.update(own.keys())
    best = defaultdict(int)
    for (a, _), n in holds.items():
        best[a] = max(best[a], n)
    want = Counter((i, *shape[:4], sum(n for pair, n in own.items() if holds[pair] == best[pair[0]]),
                    sum(n * holds[pair] for pair, n in own.items()), shape[4]) for (i, _), own, shape in zip(texts, links, shapes))
    found = alignment.align(docs, "doc_id", "text", _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    assert Counter(tuple(row) for row in found.select("key", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum",
                                                      "groups").collect()) == want
    assert alignment.align(empty, "doc_id", "text", _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")).count() == 0


def test_bytes_of_characters():
    assert set(alignment._byte_of_character()) == set(pre_tokenizers.ByteLevel.alphabet())


def test_common_ends():
    rng = np.random.default_rng(3)
    for n, m, most in [(0, 5, 9), (1, 1, 3), (50, 4000, 5000), (3000, 3000, 9000), (900, 20, 1000)]:
        a, b = (np.unique(rng.integers(0, most, size)) for size in (n, m))
        in_a, in_b = alignment.common_ends(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def _edits(word: str, letters: str) -> set[str]:
    """All strings that differ from the word by one inserted, deleted or replaced letter."""
    return {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for k in (0, 1) for c in ["", *letters] if k or c} - {word}


def test_spellings(spark, docs, empty):
    rng = random.Random(12)
    letters = "abeé÷ß"
    counts = Counter({"".join(rng.choices(letters, k=rng.randint(4, 7))): rng.choice([1, 2, 3, 4, 8, 9, 20, 50]) for _ in range(1500)})
    words = [word for word, n in counts.items() for _ in range(n)]
    frame = spark.createDataFrame([(word, 1, "x") for word in [*words, None, None, None, ""]], "word string, n long, near string")
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    form, near = {}, {}
    for word, n in known.items():
        close = [other for other in _edits(word, letters) if other in known]
        near[word] = len(close)
        best = min(close, key=lambda other: (-known[other], other), default=None)
        form[word] = best if best and known[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(word, form[word], root(word), n, near[word], known.get(form[word])) for word, n in known.items()}
    found = [tuple(row) for row in spelling.group_spellings(frame).collect()]
    assert len(found) == len(known) and set(found) == want and any(form.values())
    assert spelling.group_spellings(empty).count() == 0


def test_no_executor_gets_all_signatures(spark, capsys):
    words = spark.createDataFrame([("house", 9), ("houses", 4), ("mouse", 5)], "word string, n long")
    near = spelling.near_words(words, 5)
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {(row.word, row.near) for row in near.collect()} == {
        ("house", "houses"), ("houses", "house"), ("house", "mouse"), ("mouse", "house")}


def test_words_of_texts(spark):
    frame = spark.createDataFrame([(1, "Ünder THE l'Été, naïve x×y 3d"), (2, None), (3, "")], "doc_id long, text string")
    assert [row.word for row in spelling.text_words(frame, "text").collect()] == ["Ünder", "the", "l", "Été", "naïve", "x×y", "d"]


def test_whole_packing(docs, texts, empty):
    path, capacity = _file("word_bpe_49k.json"), 256
    library = Tokenizer.from_file(path)
    encoded = Counter((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in texts)
    pieces = configurations.pack_whole(docs, "doc_id", "text", path, 1, capacity=capacity).collect()
    ends, whole = defaultdict(int), Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id] and len(p.ids) == 4 * p.length and p.start == p.piece * capacity
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= capacity
    by_key = defaultdict(list)
    for p in pieces:
        by_key[p.key].append(p)
    for (key, ids), times in encoded.items():
        cuts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
        for number, cut in enumerate(cuts):
            assert sum(p.piece == number and bytes(p.ids) == cut for p in by_key[key]) >= times
        whole[key] += times * len(cuts)
    assert whole == Counter(p.key for p in pieces)
    assert len(ends) <= 1.01 * sum(ends.values()) / capacity + 1
    assert configurations.pack_whole(empty, "doc_id", "text", path, 1).count() == 0


@pytest.mark.parametrize("times", [1, 40, 10**8])
def test_plans(times):
    rng = np.random.default_rng(5)
    # Sizes for which taking the longest first and fitting others in wastes a fifth of the room.
    bad = np.repeat([510, 270, 260, 230], [60, 60, 60, 120])
    half = rng.integers(260, 500, 300)
    for sizes, bound in ((bad, 90), (np.concatenate([half, 1000 - half]), 300), (np.array([1]), 1), (np.zeros(0, np.int64), 0)):
        lengths, counts = np.unique(sizes, return_counts=True)
        plan = configurations.plan(lengths, counts * times, 1000)
        assert plan.sequences <= 1.02 * times * bound + 1
        # Runs of one length follow each other without a gap, up to the last piece.
        for length, count in zip(lengths, counts * times):
            own = plan.length == length
            assert plan.first[own][0] == 0 and (np.diff([*plan.first[own], count]) % plan.pieces[own] == 0).all()
        if len(sizes):
            assert (plan.offset + plan.length * plan.pieces).max() <= 1000


def test_every_piece_has_its_own_place():
    rng = np.random.default_rng(6)
    lengths, counts = np.unique(rng.integers(1, 100, 5000), return_counts=True)
    plan = configurations.plan(lengths, counts, 128)
    length, rank = np.repeat(lengths, counts), np.concatenate([np.arange(n) for n in counts])
    sequence, offset = configurations._places(plan, length, rank)
    order = np.lexsort([offset, sequence])
    start, end = (sequence * 128 + offset)[order], (sequence * 128 + offset + length)[order]
    new = np.diff(sequence[order], prepend=-1) > 0
    assert (start[new] % 128 == 0).all() and (start[1:] == end[:-1])[~new[1:]].all() and ((end - 1) // 128 == start // 128).all()

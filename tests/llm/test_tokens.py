"""Encoding against the tokenizers library; packing against its own promises."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import bpe, matrices, packing

SCHEMA = "doc_id long, text string, length string, part_ int"
# Texts made up for the test: special tokens, marks, long words, no spaces.
TEXTS = ["", None, "Hello, WORLD's <|endoftext|>x é ΣΑΣ 12 \x1c a\x85b", "a" * 3000 + "thethe" * 40,
         "<|startoftext|><|endoftext|≯", "漢字" * 90 + " 한국 ½² ... '''s !!'s", "the same", "the same", " \n\t ",
         "İstanbul ŉa ſt ß ẞ ĳ ª Ǆ", "word " * 5000,
         "a\x1cb\u2003c\u2028d\u3000e\u1680f\x1f \u200bg"]


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA)


def test_round_trips_equal_the_library(documents, library):
    got = {r.doc_id: r for r in bpe.round_trips(documents).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_long_words_merge_as_short_ones(library):
    coder, rng = bpe.encoder(), random.Random(3)
    for _ in range(200):
        parts = [coder.vocab[c] for c in rng.choices("aethn", k=rng.randint(1, 60))]
        assert coder._merge_short(parts.copy()) == coder._merge_long(parts.copy())


def test_packing_plan_fills_sequences():
    rng = np.random.default_rng(5)
    counts = np.bincount(np.minimum(rng.geometric(0.01, 5000), 256), minlength=257)
    plan = packing.packing_plan(counts, 256)
    used = np.zeros(257, int)
    for times, pattern in plan:
        assert sum(pattern) <= 256 and times > 0
        for length in pattern:
            used[length] += times
    assert (used == counts).all()
    assert sum(t for t, _ in plan) <= -(-int(counts @ np.arange(257)) // 256) + 1


def test_packed_pieces_tile_their_sequences(documents, library):
    rows = packing.pack(packing.token_pieces(documents), ["doc_id", "piece"]).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(by_sequence) == -(-sum(r.length for r in rows) // packing.CAPACITY)
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for r in by_doc[i]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        assert sum(r.length for r in by_doc[i]) == len(ids)


def test_packing_nothing_and_bad_lengths(spark):
    schema = "doc_id long, length long"
    assert packing.pack(spark.createDataFrame([], schema), ["doc_id"]).count() == 0
    with pytest.raises(Exception, match="piece lengths"):
        packing.pack(spark.createDataFrame([(1, None)], schema), ["doc_id"]).collect()


def test_best_fit_takes_the_fullest_sequence_that_fits():
    rng = random.Random(7)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    room, expected = [], []
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 50) - lengths[i])
    got = matrices.best_fit_decreasing(lengths, 50)
    assert sorted(50 - sum(lengths[i] for i in s) for s in got) == sorted(room)


def test_matrices_hold_every_document(documents, library):
    rows = matrices.token_matrices(documents, capacity=64, block_tokens=500).collect()
    found = {}
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and r.cu_seqlens[0] == 0
        assert not ids[r.cu_seqlens[-1]:].any()
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    for i, text in enumerate(TEXTS):
        whole = [x for _, part in sorted(found[i].items()) for x in part]
        assert whole == library.encode(text or "", add_special_tokens=False).ids + [matrices.END_OF_TEXT]


def test_packing_remembers_each_word_once():
    """Workers keep what they remember, so words are not kept beside the chunks they stand in."""
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(6000)]
    coder = bpe.encoder(None, library_merges=True)
    ids = np.frombuffer(bpe.id_bytes(None, 0)(" ".join(words)), "<u4")
    assert ids.tolist() == [*bpe.encoder().encode(" ".join(words)), 0]
    assert 0 < len(coder.words) + len(coder.words.older) <= 2 * bpe.WORDS_IN_CHUNKS


def test_many_texts_encode_as_the_library_does(library):
    """Texts made up of letters, marks, white space and special tokens in any order."""
    rng = random.Random(11)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "'s", "the", *"aAéİŉßΣ<|>'.,12½ª_漢 \t\n\x1c\x1f\x85\xa0 ́\0"]
    texts = [None, *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000))]
    for text, ids in zip(texts, bpe.texts_to_ids(texts, 7), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 7]


def test_a_word_is_encoded_once_whatever_stands_beside_it(library, monkeypatch):
    seen, encode = [], bpe.WordPairEncoder.encode_chunk
    monkeypatch.setattr(bpe.WordPairEncoder, "encode_chunk", lambda self, c: seen.append(c) or encode(self, c))
    text = "Zyxabo zyxabo, ZYXABO. (zyxabo) zyxabo's"
    ids = np.frombuffer(bpe.id_bytes(None, 0)(text), "<u4").tolist()
    assert ids == [*library.encode(text, add_special_tokens=False).ids, 0]
    assert sum("zyxabo" in c.lower() for c in seen) == 1


def test_many_new_words_are_encoded_in_one_call(library, monkeypatch):
    """Words made up for the test, among texts that need the file's own rules."""
    seen, encode = [], bpe.WordPairEncoder.encode_chunk
    monkeypatch.setattr(bpe.WordPairEncoder, "encode_chunk", lambda self, c: seen.append(c) or encode(self, c))
    rng = random.Random(13)
    words = ["".join(rng.choices("abdeghiknoruzéßñİ", k=9)) + rng.choice(["", ",", "'s", "</w>", "12½"])
             for _ in range(2 * bpe.WORDS_AT_ONCE)]
    texts = [None, " ".join(words[:9000]), "漢字 a<|endoftext|>b \n", "", "\n".join(words[9000:]), "x"]
    for text, ids in zip(texts, bpe.texts_to_ids(texts, 7), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 7]
    assert set(seen) <= {"漢字", "a<|endoftext|>b"}

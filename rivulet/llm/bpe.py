"""Byte-pair encoding of whole texts with a public tokenizer's vocabulary file.

The file's own normaliser and splitting rules cut a text into words. Each word
is merged in a contiguous rank array: the parts of the word and the rank of
every neighbouring pair lie side by side; the smallest rank is found by a scan,
its boundary deleted and the two ranks beside it refreshed. Corpora repeat
their words, so results are remembered per word in a memo of bounded size.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from rivulet.llm.arrow import map_rows
from rivulet.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# Words with more parts than this are merged through a heap: a scan for every
# merge would take quadratic time on a text without spaces.
SHORT_WORD = 64
# Entries a worker remembers, and the longest text that is worth remembering.
MEMO_ENTRIES = 1 << 18
MEMO_CHARS = 48
# Words remembered for jobs that remember the chunks they stand in: a word rarely stands in a second one.
WORDS_IN_CHUNKS = 1 << 10
# Characters of text encoded together: a chunk that repeats among them is looked up once.
CHARS_AT_ONCE = 1 << 23
# From this many distinct words on, the library encodes them in one call, at half the time a word;
# fewer are looked up among those remembered.
WORDS_AT_ONCE = 1 << 13
NO_MERGE = 1 << 60
# White space as tokenizer patterns see it; str.split() also splits on \x1c-\x1f.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
LATIN_LETTERS = "\x21-\x7e\xa1-\u017f"
LATIN = re.compile(f"[{LATIN_LETTERS}]+").fullmatch
# Byte-level vocabularies write printable bytes as themselves and the others as
# the characters from U+0100 on, in order.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
# The letter of every byte in lines of words; a line break stays one.
LINE_LETTERS = np.array([b if b == 0x0A else BYTE_LETTERS.get(b, b) for b in range(256)], "<u4")


def byte_letters(word: str) -> str:
    """The word's UTF-8 bytes in the letters of byte-level vocabularies."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


def latin_classes(pattern: str) -> str:
    """The pattern with its classes of letters and numbers written out, as far as Latin text has them."""
    for kind in "LN":
        own = [chr(i) for i in range(0x180) if unicodedata.category(chr(i))[0] == kind]
        pattern = pattern.replace(f"\\p{{{kind}}}", "".join(own))
    return pattern


def joined(lines: pa.StringArray) -> str:
    """The strings as the lines of one."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_py()


def binaries(bounds: np.ndarray, data: pa.Buffer | None) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between successive bounds."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])


class Memo(dict):
    """A dict that computes missing values, with a bound on what it remembers.

    When it is full, its entries become the older generation; those still in
    use come back from there, the others go when it is full again.
    """

    def __init__(self, make: Callable, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.make, self.entries, self.older = make, entries, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= MEMO_CHARS:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordPairEncoder:
    """Encodes and decodes with a ``tokenizers`` file of word-end byte-pair merges.

    ``library_merges`` leaves the merging of single words to the library, for
    jobs whose own work begins after encoding.
    """

    def __init__(self, path: str, library_merges: bool = False):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalise = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.tokens = {i: t for t, i in (self.vocab | self.specials).items()}
        self.model = library.model
        self.words = Memo(self._library_word, WORDS_IN_CHUNKS) if library_merges else Memo(self._merge_word)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word_pattern = regex.compile(pattern)
        self.latin_word_or_break = re.compile("\n|" + latin_classes(pattern))
        self.special_or_not_latin = f"[^{LATIN_LETTERS}]|{self.special.pattern}"
        self.ends_word = np.zeros(max(self.tokens) + 1, bool)
        self.ends_word[[i for t, i in self.vocab.items() if t.endswith(self.end)]] = True
        self.lines = Tokenizer(library.model)
        self.lines.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")

    def chunks(self, text: str) -> list[str]:
        """The text's pieces between white space; no token crosses white space."""
        if CONTROL_SEPARATORS.search(text):
            return [c for c in SPACES.split(text) if c]
        return text.split()

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a text without white space."""
        if "<" in chunk and self.special.search(chunk):
            ids: list[int] = []
            for part in self.special.split(chunk):
                if part in self.specials:
                    ids.append(self.specials[part])
                elif part:
                    ids += self._encode_plain(part)
            return tuple(ids)
        return self._encode_plain(chunk)

    def _encode_plain(self, chunk: str) -> tuple[int, ...]:
        if not LATIN(chunk):
            return tuple(i for word, _ in self.split(self.normalise(chunk)) for i in self.words[word])
        # Latin letters have no marks to compose, so these are the same rules.
        chunk = chunk.lower()
        if chunk.isalpha():
            return self.words[byte_letters(chunk)]
        if chunk[-1] in ".,;:!?" and chunk[:-1].isalpha():
            return self.words[byte_letters(chunk[:-1])] + self.words[chunk[-1]]
        return tuple(i for word in self.word_pattern.findall(chunk) for i in self.words[byte_letters(word)])

    def encode(self, text: str) -> list[int]:
        return [i for chunk in self.chunks(text) for i in self.encode_chunk(chunk)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids' tokens, joined by spaces, as a file without decoder has it."""
        return " ".join([self.tokens[i] for i in ids])

    def encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of many lower-case Latin words as little-endian 32-bit numbers, by one call of the library."""
        lines = LINE_LETTERS[np.frombuffer(joined(words).encode(), np.uint8)].tobytes().decode("utf-32-le")
        ids = np.array(self.lines.encode_batch_fast([lines], add_special_tokens=False)[0].ids, "<u4")
        return binaries(np.append(0, 4 * np.flatnonzero(self.ends_word[ids]) + 4), pa.py_buffer(ids))

    def _library_word(self, word: str) -> tuple[int, ...]:
        return tuple([token.id for token in self.model.tokenize(word)])

    def _merge_word(self, word: str) -> tuple[int, ...]:
        parts = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        return tuple(self._merge_short(parts) if len(parts) <= SHORT_WORD else self._merge_long(parts))

    def _merge_short(self, parts: list[int]) -> list[int]:
        none, find = (NO_MERGE, -1), self.merges.get
        ranks = [find(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best is none or best[0] == NO_MERGE:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = find((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = find((parts[at], parts[at + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with the pairs in a heap."""
        find, n = self.merges.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found[0], i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (found := find((parts[i], parts[i + 1])))]
        heapq.heapify(heap)

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n and (found := find((parts[i], parts[j]))):
                heapq.heappush(heap, (found[0], i, parts[i], parts[j]))

        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j] = find((a, b))[1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=4)
def encoder(folder: str | None = None, library_merges: bool = False) -> WordPairEncoder:
    """The worker's encoder; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return WordPairEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), library_merges)


@lru_cache(maxsize=4)
def remembered_ids(folder: str | None) -> Memo:
    """Ids of a word as little-endian 32-bit numbers; a worker keeps what it remembers for all its tasks."""
    coder = encoder(folder, library_merges=True)
    return Memo(lambda word: array("I", coder.encode_chunk(word)).tobytes())


def placed(values: pa.LargeBinaryArray, indices: pa.Array) -> tuple[np.ndarray, pa.Buffer | None]:
    """The values at the indices, one after another, and where each begins and the last ends."""
    _, starts, data = values.take(indices).buffers()
    return np.frombuffer(starts, np.int64)[:len(indices) + 1], data


def texts_to_ids(texts: list[str | None], end_id: int, folder: str | None = None) -> Iterator[bytes]:
    """Each text's ids and ``end_id`` as little-endian 32-bit numbers.

    Arrow finds the distinct chunks of all texts, and the distinct words of
    those; only these words are encoded, and Arrow puts their ids in place.
    """
    coder, memo, end = encoder(folder, library_merges=True), remembered_ids(folder), end_id.to_bytes(4, "little")
    split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
    found = split.values.dictionary_encode()
    chunks = found.dictionary
    # Latin chunks are cut into words by one search; the others follow the file's rules one by one.
    other = pc.match_substring_regex(chunks, coder.special_or_not_latin)
    lines = joined(pc.if_else(other, "", chunks).cast(pa.string())).lower()
    words = pa.array(["\n", *coder.latin_word_or_break.findall(lines)], pa.string()).dictionary_encode()
    distinct = words.dictionary[1:]
    if len(distinct) >= WORDS_AT_ONCE:
        word_ids = coder.encode_words(distinct)
    else:
        word_ids = pa.array([memo[w] for w in distinct.to_pylist()], pa.large_binary())
    # A chunk's ids are those of the words between two breaks, which have none.
    starts, data = placed(pa.concat_arrays([pa.array([b""], pa.large_binary()), word_ids]), words.indices)
    breaks = np.flatnonzero(words.indices.to_numpy() == 0)
    ids = binaries(np.append(starts[breaks], starts[-1])[:len(chunks) + 1], data)
    ids = pc.replace_with_mask(ids, other, pa.array([memo[c] for c in chunks.filter(other).to_pylist()], ids.type))
    starts, data = placed(ids, found.indices)
    bounds, view = starts[split.offsets.to_numpy()].tolist(), memoryview(data or b"")
    for a, b in zip(bounds, bounds[1:]):
        yield b"".join((view[a:b], end))


def rows_to_ids(rows: Iterable[tuple], end_id: int, folder: str | None = None) -> Iterator[tuple]:
    """Replace the text in rows of an id and a text by what ``texts_to_ids`` returns for it."""
    keys, texts, chars = [], [], 0
    for key, text in rows:
        keys.append(key)
        texts.append(text)
        chars += len(text or "")
        if chars >= CHARS_AT_ONCE:
            yield from zip(keys, texts_to_ids(texts, end_id, folder))
            keys, texts, chars = [], [], 0
    yield from zip(keys, texts_to_ids(texts, end_id, folder))


def id_bytes(folder: str | None, end_id: int) -> Callable[[str | None], bytes]:
    """``texts_to_ids`` for one text at a time."""
    return lambda text: next(texts_to_ids([text], end_id, folder))


@lru_cache(maxsize=4)
def ids_and_decoded(folder: str | None) -> Memo:
    """A chunk's ids as text, and the text they decode to; a worker keeps it for all its tasks."""
    coder = encoder(folder)

    def both(chunk: str) -> tuple[str, str]:
        ids = coder.encode_chunk(chunk)
        return " ".join(map(str, ids)), coder.decode(ids)

    return Memo(both)


def round_trips(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                folder: str | None = None) -> DataFrame:
    """Encode every whole text, decode it again, and return digests of both.

    One row per input row: the id, ``n_tokens``, ``ids_sha256`` (decimal ids
    joined by a space) and ``decoded_sha256`` (the decoded text in UTF-8). A
    null text counts as empty: no tokens, digests of nothing. Other columns of
    the input are not read.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        coder, memo = encoder(folder), ids_and_decoded(folder)
        for doc_id, text in rows:
            pairs = [memo[c] for c in coder.chunks(text or "")]
            ids = " ".join([p[0] for p in pairs if p[0]])
            decoded = " ".join([p[1] for p in pairs if p[0]])
            yield (doc_id, ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                   hashlib.sha256(decoded.encode()).hexdigest())

    id_type = documents.schema[id_col].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), run,
                    f"`{id_col}` {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document of the corpus."""
    return round_trips(read_table(spark, base, "documents"))

"""Removing strings that already occur in an earlier document.

A byte goes if a string of ``SPAN`` bytes that covers it also starts in a
document with a smaller id. Sorting every suffix of a corpus would move many
times its size, so only suffixes that can have an equal elsewhere are sorted:

1. Texts are dealt into slots of a few MB. Each window of ``SPAN`` bytes is
   named by its anchor, the ``ANCHOR``-byte string in it with the least hash;
   equal windows have equal anchors. Slots send their anchors' hashes to buckets,
   which answer which of them occur in more than one document.
2. Slots send the text around those anchors to the anchors' buckets. A bucket
   sorts the suffixes deep-shallow: by multikey sort to a shallow depth, then
   with a blind trie for each group whose common prefix ends further on.
   Equal neighbours in that order tell which windows occur in an earlier document.
3. Slots remove what those windows cover.

A string that very many documents share reaches its bucket once from each slot.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root, ship_package
from rivulet.sources.tables import read_table

SPAN = 50
ANCHOR = 24
WINDOWS = SPAN - ANCHOR + 1  # anchors to choose from, and most windows with one anchor
SLOT_BYTES = 4 << 20
HASHED_AT_ONCE = 1 << 19  # bytes; hashing holds some 60 bytes for each
SHALLOW = 16
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                              0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]
LOW_BITS = np.uint64(0xFFFFFFF)


class Runs:
    """Runs of neighbouring windows with the same anchor, over documents laid end to end."""

    def __init__(self, texts: list[bytes]):
        self.whole = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        parts = [self._runs(at) for at in range(0, max(0, len(self.whole) - SPAN + 1), HASHED_AT_ONCE)]
        self.start, self.count, self.hash = (np.concatenate([p[i] for p in parts] or [np.zeros(0, kind)])
                                             for i, kind in enumerate((np.int64, np.int64, np.uint64)))
        self.doc = np.searchsorted(self.ends, self.start, side="right")

    def _runs(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(self.whole, np.uint8, min(HASHED_AT_ONCE + SPAN - 1, len(self.whole) - at), at)
        n = len(data) - SPAN + 1
        # Hashes of 1, 2, 4, 8 and 16 bytes, each from two of half the length.
        h = data * MIX[0]
        h ^= h >> np.uint64(29)
        for width, mix in zip((1, 2, 4, 8), MIX[1:]):
            eight = h
            h = h[:-width] * mix + h[width:]
        h = h[:len(data) - ANCHOR + 1] * MIX[5] + eight[16:16 + len(data) - ANCHOR + 1]
        h ^= h >> np.uint64(32)
        h *= MIX[1]
        h ^= h >> np.uint64(31)
        # The least hash of each window; the position decides ties, so the first wins.
        least = (h & ~LOW_BITS) | np.arange(len(h), dtype=np.uint64)
        for width in (1, 2, 4, 8):
            least = np.minimum(least[:-width], least[width:])
        anchor = np.minimum(least[:n], least[WINDOWS - 16:WINDOWS - 16 + n]) & LOW_BITS
        where = np.arange(at, at + n)
        doc = np.searchsorted(self.ends, where, side="right")
        inside = where + SPAN <= self.ends[doc]
        first = inside.copy()
        first[1:] &= (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
        number = np.cumsum(first)[inside] - 1
        # The least hashes are all small; multiplied, they spread evenly over the buckets again.
        return (where[first], np.bincount(number, minlength=int(first.sum())),
                h[anchor[first].astype(np.int64)] * MIX[2])


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets rise with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def short_key(hashes: np.ndarray) -> np.ndarray:
    """What tells anchors of one bucket apart."""
    return hashes.astype(np.uint32)


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


def _texts(table: pa.Table, copies: set[int]) -> tuple[list[int], list[bytes]]:
    """Ids and texts in order of id, without exact copies of earlier texts."""
    rows = sorted(zip(table["id"].to_pylist(), table["text"].to_pylist()))
    rows = [r for r in rows if r[0] not in copies]
    return [r[0] for r in rows], [r[1] for r in rows]


def _copies(told: pa.Table) -> set[int]:
    return {i for ids in told["copies"].to_pylist() for i in ids or ()}


def anchors_of_slot(slot: int, texts: pa.Table, told: pa.Table, buckets: int) -> pa.Table:
    """A slot's different anchors for each bucket, marked if two documents of the slot have them."""
    runs = Runs(_texts(texts, _copies(told))[1])
    rows = []
    if len(runs.hash):
        order = np.argsort(runs.hash, kind="stable")
        hashes, doc = runs.hash[order], runs.doc[order]
        heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        more = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
        hashes = hashes[heads]
        owner, keys = bucket_of(hashes, buckets), short_key(hashes)
        cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1], [True])))
        rows = [(int(owner[a]), slot, keys[a:b].tobytes(), np.packbits(more[a:b]).tobytes())
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    return _table(rows, ["bucket", "slot", "keys", "more"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()])


def shared_anchors(bucket: int, table: pa.Table) -> pa.Table:
    """For each slot, which of its anchors occur in more than one document."""
    keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
    more = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=len(k))
                           for m, k in zip(table["more"].to_pylist(), keys)])
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    heads = np.concatenate(([True], every[order][1:] != every[order][:-1]))
    at = np.flatnonzero(heads)
    common = (np.diff(np.append(at, len(every))) > 1) | (np.maximum.reduceat(more[order], at) > 0)
    shared = np.zeros(len(every), bool)
    shared[order] = common[np.cumsum(heads) - 1]
    rows = []
    for slot, own, flag in zip(table["slot"].to_pylist(), keys, np.split(shared, np.cumsum([len(k) for k in keys])[:-1])):
        if flag.any():
            rows.append((slot, bucket, None, own[flag].tobytes()))
    return _table(rows, ["slot", "bucket", "docs", "keys"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()])


PASSAGES = ["bucket", "slot", "docs", "starts", "counts", "text"]
PASSAGE_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]


def passages_of_slot(slot: int, texts: pa.Table, told: pa.Table, buckets: int) -> pa.Table:
    """The text around a slot's shared anchors, for their buckets.

    A passage that an earlier document of the slot has too is known to be a
    repeat. It goes on without its text, to any bucket.
    """
    ids, texts = _texts(texts, _copies(told))
    runs = Runs(texts)
    known = [np.uint64(b << 32) | np.frombuffer(k, np.uint32).astype(np.uint64)
             for b, k in zip(told["bucket"].to_pylist(), told["keys"].to_pylist()) if b >= 0]
    rows = []
    if known and len(runs.hash):
        owner = bucket_of(runs.hash, buckets)
        name = (owner.astype(np.uint64) << np.uint64(32)) | short_key(runs.hash).astype(np.uint64)
        chosen = np.flatnonzero(np.isin(name, np.concatenate(known)))
        begins = np.concatenate(([0], runs.ends[:-1]))
        seen: dict[bytes, int] = {}
        own: dict[int, tuple[list, list, list, list]] = {}
        repeats = own.setdefault(-1, ([], [], [], []))
        for at, count, doc, to in zip(*(x[chosen].tolist() for x in (runs.start, runs.count, runs.doc, owner))):
            passage = runs.whole[at:at + count + SPAN - 1]
            into = repeats if seen.setdefault(passage, doc) < doc else own.setdefault(to, ([], [], [], []))
            into[0].append(ids[doc])
            into[1].append(at - int(begins[doc]))
            into[2].append(count)
            into[3].append(passage)
        for to, (docs, starts, counts, passages) in own.items():
            if docs:
                rows.append((to if to >= 0 else slot % buckets, slot, np.array(docs, np.int64).tobytes(),
                             np.array(starts, np.int32).tobytes(), bytes(counts),
                             b"".join(passages) if to >= 0 else None))
    return _table(rows, PASSAGES, PASSAGE_TYPES)


class BlindTrie:
    """Orders strings of equal length, comparing each new one with a single stored string.

    Inner nodes hold only the position at which their branches part. The way
    down reads one byte a node; the string found there gives the true common prefix.
    """

    def __init__(self) -> None:
        self.root: list | None = None  # leaf: [None, string, members]; inner: [depth, branches]

    @staticmethod
    def _leaf(node: list) -> list:
        while node[0] is not None:
            node = next(iter(node[1].values()))
        return node

    def add(self, string: bytes, member: int) -> None:
        if self.root is None:
            self.root = [None, string, [member]]
            return
        node = self.root
        while node[0] is not None and string[node[0]] in node[1]:
            node = node[1][string[node[0]]]
        leaf = self._leaf(node)
        if leaf[1] == string:
            leaf[2].append(member)
            return
        depth = next(i for i, (a, b) in enumerate(zip(string, leaf[1])) if a != b)
        above, node = None, self.root
        while node[0] is not None and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        new = [None, string, [member]]
        if node[0] == depth:
            node[1][string[depth]] = new
            return
        fork = [depth, {leaf[1][depth]: node, string[depth]: new}]
        if above is None:
            self.root = fork
        else:
            above[1][string[above[0]]] = fork

    def groups(self) -> list[list[int]]:
        """Members of equal strings together, in order of the strings."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            node = todo.pop()
            if node[0] is None:
                found.append(node[2])
            else:
                todo += [node[1][c] for c in sorted(node[1], reverse=True)]
        return found


def sorted_suffixes(text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the ``SPAN``-byte suffixes at ``starts``, and where a new string begins in it."""
    data = np.frombuffer(text + bytes(8), np.uint8)
    word = np.zeros(len(text), np.uint64)  # eight bytes from each position on, first byte highest
    for i in range(8):
        word = (word << np.uint64(8)) | data[i:i + len(text)]
    order = np.lexsort([word[starts + at] for at in range(SHALLOW - 8, -1, -8)])
    at = starts[order]
    head = np.arange(len(at)) == 0
    for depth in range(0, SHALLOW, 8):
        head[1:] |= word[at[1:] + depth] != word[at[:-1] + depth]
    # Groups whose strings are all equal to the first of them are done.
    group = np.cumsum(head) - 1
    first = at[head][group]
    differs = np.zeros(len(at), bool)
    for depth in (*range(SHALLOW, SPAN - 8, 8), SPAN - 8):
        differs |= word[at + depth] != word[first + depth]
    bounds = np.append(np.flatnonzero(head), len(at))
    for g in np.unique(group[differs]).tolist():
        a, b = int(bounds[g]), int(bounds[g + 1])
        trie, own = BlindTrie(), order[a:b].copy()
        for i, start in enumerate(at[a:b].tolist()):
            trie.add(text[start + SHALLOW:start + SPAN], i)
        for members in trie.groups():
            order[a:a + len(members)] = own[members]
            head[a] = True
            a += len(members)
    return order, head


def repeated_windows(bucket: int, table: pa.Table) -> pa.Table:
    """For each passage, a bit for each of its windows that an earlier document has."""
    rows, passages = [], []
    for slot, docs, starts, counts, text in zip(*(table[c].to_pylist() for c in PASSAGES[1:])):
        if text is None:
            masks = (np.uint32(1) << np.frombuffer(counts, np.uint8).astype(np.uint32)) - np.uint32(1)
            rows.append((slot, bucket, docs, starts, masks.tobytes()))
        else:
            passages.append((slot, docs, starts, counts, text))
    if passages:
        count = np.concatenate([np.frombuffer(p[3], np.uint8) for p in passages]).astype(np.int64)
        doc = np.concatenate([np.frombuffer(p[1], np.int64) for p in passages])
        length = count + SPAN - 1
        owner = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        order, head = sorted_suffixes(b"".join(p[4] for p in passages), (np.cumsum(length) - length)[owner] + nth)
        by_order = doc[owner[order]]
        earliest = np.minimum.reduceat(by_order, np.flatnonzero(head))[np.cumsum(head) - 1]
        late = order[earliest < by_order]
        masks = np.zeros(len(count), np.uint32)
        np.bitwise_or.at(masks, owner[late], np.uint32(1) << nth[late].astype(np.uint32))
        at = 0
        for slot, docs, starts, counts, _ in passages:
            rows.append((slot, bucket, docs, starts, masks[at:at + len(counts)].tobytes()))
            at += len(counts)
    return _table(rows, ["slot", "bucket", "docs", "starts", "masks"],
                  [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])


def kept_bytes(texts: pa.Table, told: pa.Table) -> list[tuple[int, bytes, bytes, int]]:
    """Each document's id, text, remaining bytes and number of removed runs."""
    copies = _copies(told)
    found: dict[int, list[tuple[int, int]]] = {}
    for bucket, docs, starts, masks in zip(*(told[c].to_pylist() for c in ("bucket", "docs", "starts", "masks"))):
        if bucket >= 0:
            masks = np.frombuffer(masks, np.uint32)
            hit = np.flatnonzero(masks)
            for doc, start, mask in zip(np.frombuffer(docs, np.int64)[hit].tolist(),
                                        np.frombuffer(starts, np.int32)[hit].tolist(), masks[hit].tolist()):
                found.setdefault(doc, []).append((start, mask))
    result = []
    for doc, text in zip(texts["id"].to_pylist(), texts["text"].to_pylist()):
        if doc in copies and len(text) >= SPAN:
            result.append((doc, text, b"", 1))
        elif doc in found:
            edge = np.zeros(len(text) + 1, np.int32)  # windows that begin here, less those that end
            start, mask = np.array(found[doc]).T
            for i in range(WINDOWS):
                at = start[mask >> i & 1 > 0] + i
                edge[at] = 1
            begins = np.flatnonzero(edge)
            edge[:] = 0
            np.add.at(edge, begins, 1)
            np.add.at(edge, begins + SPAN, -1)
            gone = np.cumsum(edge[:-1]) > 0
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            result.append((doc, text, np.frombuffer(text, np.uint8)[~gone].tobytes(), runs))
        else:
            result.append((doc, text, text, 0))
    return result


def remove_repeats(documents: DataFrame, with_text: bool = False, id_col: str = "doc_id", text_col: str = "text",
                   slot_bytes: int = SLOT_BYTES) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Texts count as UTF-8, a null text as empty. Strings are judged on the input,
    not on what is left. ``with_text`` adds the remaining text as ``kept_text``;
    characters cut in half at its edges are dropped. Ids must be integers and not
    null. A row that occurs several times is one document and gives as many equal
    rows; one id with different texts is an error. An empty table gives no rows.
    """
    judged, rows = _judged(documents, with_text, id_col, text_col, slot_bytes)
    if rows is None:
        return judged
    again = F.explode(F.sequence(F.lit(1), F.coalesce("rows_", F.lit(1))))
    return judged.join(rows, id_col, "left").withColumn("rows_", again).drop("rows_")


def _judged(documents: DataFrame, with_text: bool, id_col: str, text_col: str,
            slot_bytes: int = SLOT_BYTES) -> tuple[DataFrame, DataFrame | None]:
    """One row for each different id, and how many rows each repeated id has, if there are any."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"),
                             F.coalesce(F.encode(text_col, "utf-8"), F.lit(b"")).alias("text"))
    digest = F.unhex(F.left(F.sha2("text", 256), F.lit(32)))  # 128 bits tell texts apart
    digests = texts.select("id", digest.alias("digest"), F.xxhash64("text").alias("hash"), F.length("text").alias("n")).checkpoint()
    ids = digests.groupBy("id").agg(F.count("*").alias("rows_"), (F.min("hash") != F.max("hash")).alias("differ"))
    most, differ = ids.agg(F.max("rows_"), F.max("differ")).first()
    if differ:
        raise ValueError(f"{id_col} {ids.where('differ').first()['id']} has different texts")
    rows = None
    if most and most > 1:
        rows = ids.where("rows_ > 1").select(F.col("id").alias(id_col), "rows_")
        texts, digests = texts.dropDuplicates(["id"]), digests.dropDuplicates(["id"])
    slots = max(1, -(-(digests.agg(F.sum("n")).first()[0] or 0) // slot_bytes))
    buckets = 2 * slots  # suffixes take several times the room of their text
    slot = F.pmod(F.xxhash64("id"), F.lit(slots)).alias("slot")
    dealt = texts.select(slot, "id", "text")

    # Exact copies of an earlier text are told to their slots; they need no search.
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (digests.join(first.select("digest", "first"), "digest").where("id > first")
              .groupBy(slot).agg(F.lit(-1).cast("bigint").alias("bucket"), F.collect_list("id").alias("copies")))

    def from_slots(told: DataFrame, fn, schema: str) -> DataFrame:
        """``fn`` on each slot's texts and on what the slot was told."""
        return dealt.groupBy("slot").cogroup(told.groupBy("slot")).applyInArrow(fn, schema)

    def slot_of(texts: pa.Table) -> int:
        return texts["slot"][0].as_py()

    anchors = from_slots(copies, lambda texts, told: anchors_of_slot(slot_of(texts), texts, told, buckets),
                         "bucket bigint, slot bigint, keys binary, more binary")
    shared = anchors.groupBy("bucket").applyInArrow(
        lambda table: shared_anchors(table["bucket"][0].as_py(), table),
        "slot bigint, bucket bigint, docs binary, keys binary")
    passages = from_slots(shared.unionByName(copies, True),
                          lambda texts, told: passages_of_slot(slot_of(texts), texts, told, buckets),
                          "bucket bigint, slot bigint, docs binary, starts binary, counts binary, text binary")
    repeated = passages.groupBy("bucket").applyInArrow(
        lambda table: repeated_windows(table["bucket"][0].as_py(), table),
        "slot bigint, bucket bigint, docs binary, starts binary, masks binary")

    def finish(texts: pa.Table, told: pa.Table) -> pa.Table:
        rows = [(doc, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(),
                 *([kept.decode("utf-8", "ignore")] if with_text else []))
                for doc, text, kept, runs in kept_bytes(texts, told)]
        names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        types = [pa.int64()] * 4 + [pa.string()] * 2
        return _table(rows, names[:5 + with_text], types[:5 + with_text])

    return from_slots(repeated.unionByName(copies, True), finish,
                      f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
                      + ", kept_text string" * with_text), rows


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeats cut out of their texts; those left without text go.

    Texts that were null or empty before stay as they are.
    """
    judged, _ = _judged(documents, True, id_col, text_col)
    # Only texts that changed are sent to their documents.
    judged = judged.select(F.col(id_col).alias("id"), F.when(F.col("n_removed") > 0, F.col("kept_text")).alias("cut"))
    cut = F.col("judged.cut")
    columns = [F.coalesce(cut, f"all.`{c}`").alias(c) if c == text_col else F.col(f"all.`{c}`") for c in documents.columns]
    joined = documents.alias("all").join(judged.alias("judged"), F.col(f"all.`{id_col}`") == F.col("judged.id"))
    return joined.where(cut.isNull() | (cut != "")).select(columns)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What each document of the corpus repeats from earlier ones."""
    return remove_repeats(read_table(spark, base, "documents"))

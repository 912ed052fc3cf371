"""Alignment of the tokens of two tokenizers over the same text.

Places where a token of both ends cut a text into groups, the smallest stretches that both spell out in whole
tokens. A document is aligned in pieces. A piece of a text, wherever it is cut out, gives a fragment:

* an open head, the bytes before the first place where both tokenizers are sure to begin anew,
* the closed groups of all text up to the last such place,
* an open tail, the bytes after it.

Two neighbouring fragments make one: tail and head between them are joined and become closed groups. This is
associative, so Spark composes the fragments of a very long document in a tree, by many tasks.

Both tokenizers begin anew at a space between a character and a word. Words repeat, so every different one of a
batch is tokenized and aligned once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table, written
from walletscope.operators.combine import checked_broadcast

#: Bytes of the pieces that longer texts are cut into, and the fragments that one task composes.
PIECE, FAN = 1 << 16, 16
#: Bytes of text whose different words are aligned at once, and how many of these go through a tokenizer together.
BATCH, TOGETHER = 1 << 20, 64
#: Both tokenizers begin anew at this space, whatever stands before and after it.
START = re.compile(r"(?<=[^ ▁]) (?=[^\s▁])")
#: Split pattern of the byte-level tokenizer.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "groups string, n_a long, n_b long, n_groups long, n_links long, pairs array<long>, links array<long>"
FRAGMENT = f"row long, part long, cut boolean, same boolean, head binary, tail binary, {ALIGNED}"


class Groups(NamedTuple):
    """Groups of a stretch of text: as text (`a,a|b;a|b,b`, token ids of both), their counts, and the linked pairs.

    A pair is its first id shifted by 32 bits plus the second; ``links`` says how often each pair is linked.
    """

    groups: str
    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    pairs: np.ndarray
    links: np.ndarray


class Words(NamedTuple):
    """Groups of many words: per word its text and counts, and where its pairs stand in the arrays."""

    groups: list[str]
    counts: np.ndarray
    first: np.ndarray
    end: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    same: np.ndarray


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that start at ``first``, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


class Aligner:
    """Aligns a byte-level BPE tokenizer (its JSON file) with a SentencePiece model, both given as bytes."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        content = json.loads(byte_level)
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items()
                 if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b_bytes = {i: bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
                        else self.second.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.second.vocab_size())}
        self.a_size, self.b_size = (np.array([len(known.get(i, b"")) for i in range(max(known) + 1)])
                                    for known in (self.a_bytes, self.b_bytes))
        self.id_text = np.array(list(map(str, range(max(len(self.a_size), len(self.b_size))))), dtype=object)

    def _spelled(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a space and the text; none if one of them does not spell out exactly that."""
        a, b = self.first.encode_to_numpy(" " + text, disallowed_special=()), self.second.encode(text)
        whole = b" " + text.encode("utf-8", "replace")
        told = b"".join(map(self.a_bytes.__getitem__, a.tolist())), b"".join(map(self.b_bytes.__getitem__, b))
        return (a, np.array(b, dtype=np.int64)) if told == (whole, whole) else None

    def _tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and each word, and the bytes of each word that they spell out.

        Neighbouring words go through the tokenizers together where both begin anew at each; others go alone.
        """
        a_ids, b_ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(words), dtype=np.int64)
        for first in range(0, len(words), TOGETHER):
            some = words[first:first + TOGETHER]
            joint = " ".join(some)
            together = self._spelled(joint) if START.split(joint) == some else None
            for i, ids in [(first, together)] if together else enumerate(map(self._spelled, some), first):
                if ids:
                    a_ids.append(ids[0])
                    b_ids.append(ids[1])
                    own = some if together else words[i:i + 1]
                    sizes[i:i + len(own)] = [1 + len(word.encode("utf-8", "replace")) for word in own]
        return np.concatenate(a_ids, dtype=np.int64), np.concatenate(b_ids), sizes

    def words(self, words: list[str]) -> Words:
        """The groups of each word with a space before it."""
        a, b, sizes = self._tokens(words)
        a_end, b_end, word_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]), np.cumsum(sizes)
        ends = np.zeros((a_end[-1] if len(a) else 0) + 1, dtype=bool)
        ends[a_end] = True
        common = b_end[ends[b_end]]
        a_group, b_group = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
        group_word = np.searchsorted(word_end, common)
        a_count, b_count = (np.bincount(group_word[x], minlength=len(words)) for x in (a_group, b_group))

        # Every token with what follows it: a comma, the other tokenizer, the next group or the next word.
        sizes_a, sizes_b = np.bincount(a_group, minlength=len(common)), np.bincount(b_group, minlength=len(common))
        signs = np.array([",", "|", ";", "\n"], dtype=object)
        a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        word_last = np.diff(group_word, append=-1) != 0
        texts = np.empty(2 * (len(a) + len(b)), dtype=object)
        a_place = 2 * (np.arange(len(a)) + (np.cumsum(sizes_b) - sizes_b)[a_group])
        b_place = 2 * (np.arange(len(b)) + np.cumsum(sizes_a)[b_group])
        texts[a_place], texts[a_place + 1] = self.id_text[a], signs[a_last.astype(int)]
        texts[b_place], texts[b_place + 1] = self.id_text[b], signs[np.where(b_last, np.where(word_last[b_group], 3, 2), 0)]
        told = iter("".join(texts.tolist()).split("\n"))
        groups = [next(told) if filled else "" for filled in (a_count > 0).tolist()]

        # Links of a group: each different id of one side with each of the other, as often as both occur.
        a_keys, a_times = _summed(a_group << 32 | a, np.ones(len(a), dtype=np.int64))
        b_keys, b_times = _summed(b_group << 32 | b, np.ones(len(b), dtype=np.int64))
        b_sizes = np.bincount(b_keys >> 32, minlength=len(common))
        partners = b_sizes[a_keys >> 32]
        own = np.repeat(np.arange(len(a_keys)), partners)
        partner = _ranges((np.cumsum(b_sizes) - b_sizes)[a_keys >> 32], partners)
        low = (1 << 32) - 1
        pairs = (a_keys[own] & low) << 32 | b_keys[partner] & low
        per_word = np.bincount(group_word[a_keys[own] >> 32], minlength=len(words))
        counts = np.stack([a_count, b_count, np.bincount(group_word, minlength=len(words)),
                           np.bincount(group_word, sizes_a * sizes_b, len(words)).astype(np.int64)])
        ends = np.cumsum(per_word)
        return Words(groups, counts, ends - per_word, ends, pairs, a_times[own] * b_times[partner], sizes > 0)

    def texts(self, texts: list[str | None]) -> Iterator[tuple[bool, Groups]]:
        """For each text with a space before it, whether both tokenizers spell it out, and its groups."""
        codes: list[np.ndarray] = []
        known: dict[str, int] = {}  # each word's number is the place where it first stands
        place = count()
        for text in texts:
            own = START.split(text) if text else []
            codes.append(np.fromiter(map(known.setdefault, own, place), np.int64, len(own)))
        numbers = np.fromiter(known.values(), np.int64, len(known))
        words = self.words(list(known))
        for own in codes:
            own = np.searchsorted(numbers, own)
            word, times = np.unique(own, return_counts=True)
            sizes = words.end[word] - words.first[word]
            at = _ranges(words.first[word], sizes)
            pairs, links = _summed(words.pairs[at], words.links[at] * np.repeat(times, sizes))
            yield bool(words.same[word].all()), Groups(
                ";".join(map(words.groups.__getitem__, own.tolist())),
                *(words.counts[:, word] * times).sum(axis=1).tolist(), pairs, links)


NOTHING = Groups("", 0, 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64))


def joined(*parts: Groups) -> Groups:
    """The groups of several stretches of text, one after the other."""
    pairs, links = _summed(np.concatenate([p.pairs for p in parts]), np.concatenate([p.links for p in parts]))
    return Groups(";".join(p.groups for p in parts if p.groups), *(sum(p[i] for p in parts) for i in range(1, 5)),
                  pairs, links)


class Fragment(NamedTuple):
    """What a piece of a text tells by itself. Without a ``cut``, all of it is its open head."""

    cut: bool
    same: bool
    head: bytes
    tail: bytes
    closed: Groups


def fragment(aligner: Aligner, piece: bytes) -> Fragment:
    """The fragment of a piece, which may begin and end within a character."""
    first = next((i for i, b in enumerate(piece[:4]) if b & 0xC0 != 0x80), 0)
    body = piece[first:].decode("utf-8", "ignore")
    cuts = [m.start() for m in START.finditer(body)]
    if not cuts:
        return Fragment(False, True, piece, b"", NOTHING)
    head, middle = piece[:first] + body[:cuts[0]].encode(), body[cuts[0]:cuts[-1]]
    same, closed = next(aligner.texts([middle[1:]]))
    return Fragment(True, same, head, piece[len(head) + len(middle.encode()):], closed)


def _closed(aligner: Aligner, stretch: bytes) -> tuple[bool, Groups]:
    return next(aligner.texts([stretch[1:].decode("utf-8", "replace")]))


def composed(aligner: Aligner, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring pieces."""
    same = left.same and right.same
    if not left.cut:
        return right._replace(same=same, head=left.head + right.head)
    if not right.cut:
        return left._replace(same=same, tail=left.tail + right.head)
    between, groups = _closed(aligner, left.tail + right.head)
    return Fragment(True, same and between, left.head, right.tail, joined(left.closed, groups, right.closed))


def finished(aligner: Aligner, whole: Fragment) -> Groups:
    """The groups of a text from the fragment of all its pieces."""
    ends = [_closed(aligner, part) for part in (whole.head, whole.tail) if part]
    if not (whole.same and all(same for same, _ in ends)):
        return NOTHING
    return joined(ends[0][1], whole.closed, *(groups for _, groups in ends[1:]))


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """byte_bpe_50k.json and piece_bpe_32k.model of a folder, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def _batches(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first, end) of stretches of about ``BATCH`` bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + BATCH)) + 1
        yield first, min(end, len(texts))
        first = end


def _align_short(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """The groups of texts that are tokenized whole; ``docs`` has row and text."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers)
        for batch in batches:
            for first, end in _batches(batch["text"]):
                part = batch.slice(first, end - first)
                rows = [groups if same else NOTHING for same, groups in aligner.texts(part["text"].to_pylist())]
                groups, *counts = (pa.array(column) for column in zip(*(row[:5] for row in rows)))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], groups.cast(pa.string()), *counts, _lists([r.pairs for r in rows]),
                     _lists([r.links for r in rows])], names=["row", *Groups._fields])

    return docs.select("row", "text").mapInArrow(aligned, f"row long, {ALIGNED}")


def _align_long(docs: DataFrame, tokenizers: tuple[bytes, bytes], longest: int) -> DataFrame:
    """The groups of texts that are cut into pieces; ``docs`` has row and text, of ``longest`` bytes at most."""
    names = ["row", "part", *Fragment._fields[:4], *Groups._fields]

    def told(row: int, part: int, found: Fragment) -> tuple:
        return (row, part, *found[:4], *found.closed)

    def read(r: tuple) -> Fragment:
        return Fragment(r.cut, r.same, bytes(r.head), bytes(r.tail), Groups(*r[6:]))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, part, piece in batch.itertuples(index=False):
                yield pd.DataFrame([told(row, part, fragment(_aligner(*tokenizers), bytes(piece)))], columns=names)

    def whole(rows: pd.DataFrame) -> Fragment:
        return reduce(partial(composed, _aligner(*tokenizers)), map(read, rows.sort_values("part").itertuples(index=False)))

    def combine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([told(*key, whole(rows))], columns=names)

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *finished(_aligner(*tokenizers), whole(rows)))], columns=["row", *Groups._fields])

    body = docs.select("row", F.encode(F.concat(F.lit(" "), "text"), "utf-8").alias("body"))
    parts = body.select("row", "body", F.explode(F.expr(f"sequence(0L, (octet_length(body) - 1) div {PIECE})")).alias("part"))
    pieces = parts.select("row", "part", F.expr(f"substring(body, int(part * {PIECE} + 1), {PIECE})").alias("piece"))
    found = pieces.repartition("row", "part").mapInPandas(first, FRAGMENT)
    width = longest // PIECE + 1
    while width > FAN:
        found = found.groupBy("row", F.expr(f"part div {FAN}").alias("part")).applyInPandas(combine, FRAGMENT)
        width = -(-width // FAN)
    return found.groupBy("row").applyInPandas(finish, f"row long, {ALIGNED}")


def numbered(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(row, id, text), written once: ``row`` tells rows of equal ids apart and stays when a task runs again."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                               F.col(text_column).alias("text")), "numbered-texts")


def align(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """For each row of ``docs`` (row, text), the groups of its text with a space before it.

    Returns row, ``groups`` as text (`a,a|b;a|b,b`: token ids of both tokenizers), the counts of tokens, groups and
    links, and ``pairs`` with ``links``: which ids are linked (the first shifted by 32 bits plus the second), and how
    often. Tokens are linked if they share a group. A null or empty text has no groups; nor has one that a tokenizer
    does not spell out byte for byte. An empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = docs.agg(F.max(size)).first()[0] or 0
    if longest < PIECE:
        return _align_short(docs, tokenizers)
    return _align_short(docs.where(size < PIECE), tokenizers).unionByName(
        _align_long(docs.where(size >= PIECE), tokenizers, longest))


def pair_support(aligned: DataFrame) -> DataFrame:
    """(pair, support, best): in how many rows a pair is linked, and whether no pair of its first id has more."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("support")),
                     "pair-support").withColumn("first", F.shiftright("pair", 32))
    most = counts.groupBy("first").agg(F.max("support").alias("most"))
    return counts.join(most, "first").select("pair", "support", (F.col("support") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) of the rows with links: links whose pair is best, and the support of all links.

    The pairs of all rows are broadcast if a count shows that they are few; otherwise the links are shuffled by pair.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select("row", "link.*")
    joined_links = links.join(checked_broadcast(pair_support(aligned)), links.pairs == F.col("pair"))
    return joined_links.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("support")).alias("count_sum"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its tokens, groups and links, how well the corpus supports them, and a digest of the groups."""
    docs = numbered(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(align(docs, read_tokenizers()).select(
        "row", *COUNTS, "pairs", "links", digest.alias("groups_sha256")), "aligned-tokens")
    support = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return (docs.select("row", F.col("id").alias("doc_id")).join(aligned.drop("pairs", "links"), "row")
            .join(link_support(aligned), "row", "left").select("doc_id", *COUNTS, *support, "groups_sha256"))

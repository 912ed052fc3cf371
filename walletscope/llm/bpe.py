"""SentencePiece byte-pair encoding from a table of last tokens, and decoding.

Every prefix of a word has one encoding, and that encoding ends in one token. The table stores this
last token for each prefix: of the vocabulary tokens that end there, as an automaton reports them,
it is the one that is compatible with the last token of the prefix before it. Reading the table
backwards from the end of the word gives the ids, with no merge queue over the word.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain, groupby
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from walletscope.llm.common import read_table

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def merged(symbols: list[str], scores: dict[str, float]) -> list[str]:
    """Merge the neighbours whose joined piece scores highest, leftmost first, until none is left."""
    symbols = list(symbols)
    while len(symbols) > 1:
        best, at = None, -1
        for i in range(len(symbols) - 1):
            score = scores.get(symbols[i] + symbols[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if best is None:
            break
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols


class PieceTable(dict):
    """Token ids of the words met lately; ``encode`` and ``decode`` handle whole texts.

    Takes the bytes of a SentencePiece BPE model with byte fallback and no text rewriting rules.
    """

    #: Words after which those not met since the last such moment are forgotten; twice as many are held at most.
    MOST_WORDS = 250_000

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("a BPE model with byte fallback and plain normalisation is needed")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces)
                      if p.type == BYTE}
        self.surface = [b"" if p.type == CONTROL else bytes([int(p.piece[3:5], 16)])
                        if p.type == BYTE else " ⁇ ".encode() if p.type == UNKNOWN
                        else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.longest_run = max(len(p) for p in self.ids if not p.strip(SPACE))
        self.letters = {c for c in self.ids if len(c) == 1}
        if any(SPACE in p.lstrip(SPACE) or not self.letters.issuperset(p) or
               p.startswith(SPACE * 2) and p.strip(SPACE) for p in self.ids):
            raise ValueError("a piece joins two words or holds a character that is no piece")
        ends = "".join({"\n", "\t"} - self.letters)  # no piece reaches over these
        self.words = re.compile(f"{SPACE}*[^{SPACE}{ends}]+|{SPACE}+" + (f"|[{ends}]+" if ends else ""))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.borders: dict[int, list[tuple[str, float]]] = {}

    def _border(self, token: int, right: bool) -> list[tuple[str, float]]:
        """The pieces that form the token's right (or left) border while its text is merged, each
        with the score of the merge that takes it in; nothing takes in the whole token."""
        key = 2 * token + right
        if key not in self.borders:
            whole = self.pieces[token]
            path, top = [(whole, -inf)], whole
            while len(top) > 1:
                halves = merged(top, {k: v for k, v in self._parts(top) if k != top})
                path.append((halves[-1 if right else 0], self.scores[top]))
                top = path[-1][0]
            self.borders[key] = path[::-1]
        return self.borders[key]

    def _parts(self, piece: str):
        """(part, score) of every piece inside ``piece``."""
        for _, (size, token) in self.automaton.iter(piece):
            yield self.pieces[token], self.scores[self.pieces[token]]

    def _pair(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no merge over their border comes before their own."""
        ends, starts, i, j = self._border(left, True), self._border(right, False), 0, 0
        while True:
            (a, a_next), (b, b_next) = ends[i], starts[j]
            over = self.scores.get(a + b)
            if over is not None and over > a_next and over >= b_next:
                return False
            if a_next == b_next == -inf:
                return True
            if a_next >= b_next:
                i += 1
            else:
                j += 1

    def _single(self, token: int) -> bool:
        """Whether the token's own text encodes to it alone."""
        return len(merged(self.pieces[token], self.scores)) == 1

    def _known(self, word: str) -> list[int]:
        """Ids of a word whose characters are all pieces."""
        last, settled, compatible = [0] * (len(word) + 1), -1, self.compatible
        for end, (size, token) in self.automaton.iter(word):
            if end == settled:
                continue
            start = end + 1 - size
            key = (last[start] << 32 | token) if start else ~token
            fits = compatible.get(key)
            if fits is None:
                fits = self._pair(last[start], token) if start else self._single(token)
                if len(compatible) > 2_000_000:
                    compatible.clear()
                compatible[key] = fits
            if fits:
                last[end + 1] = token
                settled = end
        ids, at = [], len(word)
        while at > 0:
            ids.append(last[at])
            at -= len(self.pieces[last[at]])
        return ids[::-1]

    def _spaces(self, word: str) -> list[int]:
        """Ids of a run of spaces: pieces of equal score grow from the left."""
        ids = [self.ids[SPACE * self.longest_run]] * (len(word) // self.longest_run)
        rest = len(word) % self.longest_run
        return ids + [self.ids[p] for p in merged(SPACE * rest, self.scores)]

    def _core(self, word: str) -> list[int]:
        """Ids of a word with one space before it at most; unknown characters become bytes."""
        if self.letters.issuperset(word):
            return self._known(word)
        ids = []
        for known, part in groupby(word, self.letters.__contains__):
            part = "".join(part)
            ids += self._known(part) if known else [
                self.bytes[b] for b in part.encode("utf-8", "replace")]
        return ids

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.MOST_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids = self.older.get(word) or self._new(word)
        return ids

    def _new(self, word: str) -> tuple[int, ...]:
        """Ids of a word with the spaces before it, or of a run of spaces."""
        core = word.lstrip(SPACE)
        spaces = len(word) - len(core)
        ids = self._core(SPACE + core if spaces and core else core)
        if spaces and core:  # a space that the word does not take in belongs to the run before it
            alone = ids[0] == self.ids[SPACE]
            spaces, ids = (spaces, ids[1:]) if alone else (spaces - 1, ids)
        if spaces:
            ids = self._spaces(SPACE * spaces) + ids
        return tuple(ids)

    def split(self, text: str) -> list[str]:
        """The words of a text, each with the space before it; pieces never cross their borders."""
        return self.words.findall(self.prefix + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str | None) -> array:
        """Token ids of a text (null: none)."""
        return array("i", chain.from_iterable(map(self.__getitem__, self.split(text or ""))))

    def decode(self, ids) -> str:
        """The text of token ids; byte tokens join to characters, the prefix space goes."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def encode_column(text, model: bytes):
    """Column of token ids (array of int) of a text column; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        table, values, ends = _table(model), array("i"), array("i", [0])
        for text in texts:
            values.extend(table.encode(text.as_py()))
            ends.append(len(values))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    return ids(text)


def decode_column(ids, model: bytes):
    """Column of the texts that an array column of token ids stands for; null stays null."""
    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        table = _table(model)
        return pa.array([None if r.as_py() is None else table.decode(r.values.to_numpy().tolist())
                         for r in rows], pa.string())

    return texts(ids)


def round_trip_column(text, model: bytes):
    """Struct column of the ``token_ids`` of a text column and the text ``decoded`` from them, each text encoded once."""
    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def coded(texts: pa.Array) -> pa.Array:
        table, values, ends, decoded = _table(model), array("i"), array("i", [0]), []
        for text in texts:
            ids = table.encode(text.as_py())
            values.extend(ids)
            ends.append(len(values))
            decoded.append(table.decode(ids))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], names=["token_ids", "decoded"])

    return coded(text)


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def tokenize(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "token_ids",
             ) -> DataFrame:
    """``docs`` with the token ids of ``text_column`` in ``ids_column`` (replaced if it exists)."""
    return docs.withColumn(ids_column, encode_column(F.col(text_column), model))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", round_trip_column(F.col("text"), read_model()).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

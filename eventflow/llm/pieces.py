"""Encode and decode text with a merge-type SentencePiece model.

In a merge encoding, neighbouring pieces fit together exactly when encoding just
the two of them gives them back. So every prefix of a text has one last piece: the
one vocabulary match ending there that fits the last piece of the prefix before it.
An automaton lists the matches, a table keeps each prefix's last piece, and the ids
are read off it backwards. Time grows with the length of the text, not with the
number of merges.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_format

from eventflow.llm.texts import text_slices
from eventflow.sources.tables import read_table

SPACE = "▁"
REMEMBERED_WORDS = 600_000
REMEMBERED_LENGTH = 64
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_NEVER = float("inf")

codecs.register_error("byte-by-byte", lambda error: ("�", error.start + 1))


class PieceModel:
    """Pieces of a model file whose normalizer only marks spaces and adds one in front."""

    def __init__(self, content: bytes):
        model = model_format.ModelProto.FromString(content)
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != model_format.TrainerSpec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("only merge-type models without text normalization are supported")
        if any(p.type == _USER_DEFINED for p in model.pieces):
            raise ValueError("user-defined pieces are not supported")
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        #: Merges with a lower rank come first.
        self.ranks = {p: -model.pieces[i].score for p, i in normal.items()}
        #: Decoded bytes of each id; markers have none.
        self.decoded = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else
                        p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else
                        " ⁇ ".encode() if p.type == 2 else b"" for p in model.pieces]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal):
            raise ValueError("pieces that hold a space after another character are not supported")
        #: Pieces by number: those of the vocabulary, then single characters that occur in
        #: pieces without being one; those are written as bytes unless a merge takes them.
        self.pieces = [p.piece for p in model.pieces]
        self.pieces += sorted({c for p in normal for c in p} - set(normal))
        self.ids = [np.array([i], "<u4").tobytes() for i in range(len(model.pieces))]
        self.ids += [self.byte_ids(p) for p in self.pieces[len(model.pieces):]]
        self.matches = ahocorasick.Automaton()
        for piece, i in normal.items():
            self.matches.add_word(piece, (i, len(piece)))
        for i in range(len(model.pieces), len(self.pieces)):
            self.matches.add_word(self.pieces[i], (i, 1))
        self.matches.make_automaton()
        known = "".join(map(re.escape, {c for p in normal for c in p}))
        self.unknown = re.compile(f"([^{known}]+)")
        self.lengths = [len(p) for p in self.pieces]
        self.shift = len(self.pieces).bit_length()
        self.made: dict[str, tuple[str, str] | None] = {}
        self.pairs: dict[int, bool] = {}

    def byte_ids(self, text: str) -> bytes:
        return np.array([self.bytes[b] for b in text.encode()], "<u4").tobytes()

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge made the piece, or None if merging its characters never ends there."""
        if piece not in self.made:
            parts, last = list(piece), None
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                if ranks[at] == _NEVER:
                    break
                last = parts[at], parts[at + 1]
                parts[at:at + 2] = ["".join(last)]
            self.made[piece] = last if len(parts) == 1 else None
        return self.made[piece]

    def fit(self, before: int, piece: int) -> bool:
        """Whether the piece can follow the one before it, or begin a text (before = 0).

        Takes the merges of both back, the latest first. The pieces do not fit if at
        some point a merge across their border would have come before the one taken back.
        """
        right = self.pieces[piece]
        left = self.pieces[before] if before else ""
        if any(len(part) > 1 and self.halves(part) is None for part in (left, right)):
            return False
        limit = _NEVER
        while left:
            if self.ranks.get(left + right, _NEVER) < limit:
                return False
            of_left = self.ranks[left] if len(left) > 1 else -1
            of_right = self.ranks[right] if len(right) > 1 else -1
            if of_left == of_right == -1:
                return True
            if of_left > of_right:
                limit, left = of_left, self.halves(left)[1]
            else:  # among equal merges the left one comes first
                limit, right = of_right + 0.5, self.halves(right)[0]
        return True

    def last_pieces(self, text: str) -> list[int]:
        """For each end in a text of known characters, the last piece of the prefix (0: none)."""
        last = [0] * (len(text) + 1)
        pairs, shift = self.pairs, self.shift
        for end, (piece, length) in self.matches.iter(text):
            if not last[end + 1]:
                start = end + 1 - length
                before = last[start]
                if before or not start:
                    pair = before << shift | piece
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.fit(before, piece)
                    if fits:
                        last[end + 1] = piece
        return last

    def encode_part(self, text: str) -> bytes:
        """Ids of a text in which spaces are marked, as little-endian 32-bit integers."""
        result = []
        for i, part in enumerate(self.unknown.split(text)):
            if i % 2:
                result.append(self.byte_ids(part))
            elif part:
                last, end, ids = self.last_pieces(part), len(part), []
                while end:
                    piece = last[end]
                    ids.append(self.ids[piece])
                    end -= self.lengths[piece]
                ids.reverse()
                result += ids
        return b"".join(result)

    def decode(self, ids: list[int]) -> str:
        """Text of some ids; bytes that form no character become U+FFFD one by one."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "byte-by-byte")
        first = next((i for i in ids if self.decoded[i]), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


class WordCache(dict):
    """Ids of words that follow one space. No piece crosses from a word into the next space."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        ids = self.model.encode_part(SPACE + word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text without begin and end markers."""
        if not text:
            return b""
        if SPACE in text:
            text = text.replace(SPACE, " ")  # the model cannot tell them apart
        if "  " in text or text[0] == " " or text[-1] == " ":
            return b"".join(self[run[1:]] if run[1:2] != " " and len(run) > 1
                            else self.model.encode_part(run.replace(" ", SPACE))
                            for run in re.findall(" +[^ ]*", " " + text))
        return b"".join(map(self.__getitem__, text.split(" ")))


_caches: dict[int, WordCache] = {}


def word_cache(content: bytes) -> WordCache:
    """This process's cache for a model; tasks that run in it one after another share it."""
    key = hash(content)
    if key not in _caches:
        _caches.clear()
        _caches[key] = WordCache(PieceModel(content))
    return _caches[key]


def _encoded(content, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(content.value)
        model = cache.model
        begin, end = (np.array([i], "<u4").tobytes() for i in (model.begin, model.end))
        for part, texts in text_slices(batches):
            rows = [begin + cache.encode(text.decode()) + end for text in texts]
            if digests:
                decoded = [model.decode(np.frombuffer(ids, "<u4").tolist()) for ids in rows]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(ids) // 4 for ids in rows], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in rows], pa.string()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in rows)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), "<i4")))],
                    ["doc_id", "ids"])
    return run


def _shared_model(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:  # read once where the job starts; tasks get it by broadcast
        return spark.sparkContext.broadcast(file.read())


def encode_documents(spark: SparkSession, documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids (with begin and end markers) of each text; a null text counts as empty."""
    return documents.select("doc_id", "text").mapInArrow(
        _encoded(_shared_model(spark, model_file), False), "doc_id long, ids array<int>")


def round_trip_digests(spark: SparkSession, documents: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode each text; return doc_id, n_tokens and SHA-256 of the ids and of the decoded text."""
    return documents.select("doc_id", "text").mapInArrow(
        _encoded(_shared_model(spark, model_file), True),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with the model in TOKENIZER_DIR."""
    return round_trip_digests(spark, read_table(spark, folder, "documents"), default_model_file())

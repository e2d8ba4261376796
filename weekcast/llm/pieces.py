"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

A model file is compiled into three transducers: the normaliser (a space
becomes the visible mark, one is put in front), the pieces, and the bytes that
stand for characters no piece has.  Composed with a text they form a lattice of
all its segmentations, and the encoding is the lattice's shortest path: weights
add up along a path and the least sum wins (the tropical semiring).

In a unigram model an arc weighs its piece's negative score.  A byte-pair model
has no such sum: its merges prefer one segmentation by their order.  But a
segmentation is the merged one exactly if every two neighbours are what merging
their joint text gives.  So there an arc's state is the piece before it, and it
weighs 0 after a piece that may stand there and infinity otherwise; one path
stays finite.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from weekcast.llm.text import read_table, slices

SPACE = "▁"
INFINITE = float("inf")
#: Encoded words, and pairs of pieces, that one Python worker remembers before it starts anew.
REMEMBERED = 1 << 18


class Transducer:
    """Encodes texts to piece ids and back, as the model's own library does."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("only models that keep characters and white space as they are can be compiled")
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols can't be compiled")
        self.merges = trainer.model_type == trainer.BPE
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.arcs = {p.piece: (k, -p.score) for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.worst = max((w for _, w in self.arcs.values()), default=0.0) + 10
        self.longest = max(map(len, self.arcs), default=1)
        #: The length of the longest piece that begins with two given characters.
        self.reach: dict[str, int] = {}
        for piece in self.arcs:
            self.reach[piece[:2]] = max(self.reach.get(piece[:2], 1), len(piece))
        self.texts = [b""] * len(proto.pieces)
        for piece, (k, _) in self.arcs.items():
            self.texts[k] = piece.replace(SPACE, " ").encode()
        for value, k in self.bytes.items():
            self.texts[k] = bytes([value])
        self.texts[self.unknown] = trainer.unk_surface.encode()
        # no piece goes on over a space after other characters, so words are encoded one by one
        alone = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.arcs)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if alone else "(?s).+")
        #: By piece, whether others may follow it: if merging their joint text gives the two.
        self.neighbours: dict[str, dict[str, bool]] = defaultdict(dict)
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs = 0

    def _merged(self, text: str) -> list[str]:
        """The segmentation that merging the best-scored neighbours, the first of equals, ends with."""
        parts = list(text)
        while len(parts) > 1:
            weight, k = min((self.arcs[a + b][1] if a + b in self.arcs else INFINITE, k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if weight == INFINITE:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _lightest(self, word: str) -> list[str]:
        """The pieces on the path of least total weight, position by position."""
        best, last = [0.0] + [INFINITE] * len(word), [""] * (len(word) + 1)
        for start in range(len(word)):
            for end in range(start + 1, min(len(word), start + self.longest) + 1):
                piece = word[start:end]
                weight = self.arcs[piece][1] if piece in self.arcs else self.worst if end - start == 1 else INFINITE
                if best[start] + weight < best[end]:
                    best[end], last[end] = best[start] + weight, piece
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _finite(self, word: str) -> list[str]:
        """The pieces on the one path of finite weight, long pieces tried first.

        Finite paths to one position end with the same piece, so a position that
        led nowhere once never will.
        """
        arcs, reach, size = self.arcs, self.reach, len(word)
        out, at, dead, follows = [], 0, set(), None
        while at < size:
            end = min(size, at + reach.get(word[at : at + 2], 1))
            while end > at:
                piece = word[at:end]
                if (piece in arcs or end == at + 1) and end not in dead:
                    if follows is None or (fits := follows.get(piece)):
                        break
                    if fits is None:
                        self.pairs += 1
                        fits = follows[piece] = self._merged(out[-1] + piece) == [out[-1], piece]
                        if fits:
                            break
                end -= 1
            if end > at:
                out.append(piece)
                at = end
            else:
                dead.add(at)
                at -= len(out.pop())
            follows = self.neighbours[out[-1]] if out else None
        return out

    def _ids(self, word: str) -> list[int]:
        out: list[int] = []
        for piece in self._finite(word) if self.merges else self._lightest(word):
            if piece in self.arcs:
                out.append(self.arcs[piece][0])
            elif self.bytes:
                out += [self.bytes[b] for b in piece.encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known, out = self.known, []
        if len(known) > REMEMBERED:
            known.clear()
        if self.pairs > REMEMBERED:
            self.neighbours.clear()
            self.pairs = 0
        for word in self.words.findall(self.prefix + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                ids = tuple(self._ids(word))
                if len(word) < 64:
                    known[word] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=4)
def _compiled(model: bytes) -> Transducer:
    """The transducer of a model, compiled once in each Python worker."""
    return Transducer(model)


def load_model(path: str) -> bytes:
    """The content of a model file."""
    with open(path, "rb") as file:
        return file.read()


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the piece ids of ``text`` and whether they decode to the very same text.

    The columns ``piece_ids`` and ``lossless`` replace any such columns.  Null and
    empty texts have no ids and are lossless.  Each task decodes what it encoded,
    so a text that a model can't write shows before it is trained on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("piece_ids", pa.list_(pa.int32())), ("lossless", pa.bool_())])

    @F.arrow_udf("struct<piece_ids:array<int>,lossless:boolean>")
    def encode(column: pa.Array) -> pa.Array:
        coder, parts = _compiled(shared.value), []
        for part in slices(column):
            texts = [text or "" for text in part.to_pylist()]
            ids = [coder.encode(text) for text in texts]
            same = [coder.decode(found) == text for found, text in zip(ids, texts)]
            parts.append(pa.StructArray.from_arrays([pa.array(ids, kind[0].type), pa.array(same, pa.bool_())], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    docs = docs.drop("piece_ids", "lossless", "_coded")
    return docs.withColumn("_coded", encode.asNondeterministic()(F.col("text"))).select(*docs.columns, "_coded.*")


def with_decoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the text of ``piece_ids`` as ``decoded``, in place of any such column; null gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        coder = _compiled(shared.value)
        return pa.array([coder.decode(x.as_py() or []) for x in column], pa.string())

    return docs.withColumn("decoded", decode.asNondeterministic()(F.col("piece_ids")))


def default_model() -> bytes:
    """The byte-pair model of 32,000 pieces in the folder that the variable TOKENIZER_DIR names."""
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to the very same text."""
    coded = with_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), default_model())
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "lossless")

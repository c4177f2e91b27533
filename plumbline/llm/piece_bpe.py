"""SentencePiece BPE encoding and decoding.

A merge-type vocabulary joins the best-scored adjacent pair again and again.  The
same tokens can be found without merging the whole text: they are the one sequence
in which every two neighbours, merged on their own, come out as themselves.  The
encoder goes from the end and takes the longest piece at each position
(Aho-Corasick), checks it against the token after it, and tries shorter pieces or steps back when they don't fit,
marking positions that lead nowhere.

No piece reaches across certain places, such as a letter and a blank after it.
Texts are cut there, and each distinct part is encoded once and remembered.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.llm.words import slices

SPACE = "▁"
#: Entries after which a worker forgets remembered parts and pairs; bounds its memory, not the result.
REMEMBERED = 200_000
#: Longer parts are encoded without being remembered.
LONGEST_REMEMBERED = 40


class _Known(dict):
    """A dictionary that works out missing entries and starts anew when full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= REMEMBERED:
            self.clear()
        if not isinstance(key, str) or len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


class PieceEncoder:
    """Encodes and decodes texts with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.begin, self.end = vocabulary.bos_id(), vocabulary.eos_id()
        plain = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        self.ids = {vocabulary.id_to_piece(i): i for i in plain}
        self.scores = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in plain}
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.written[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.written[i] = bytes([b])
        self.pieces = ahocorasick.Automaton()
        whole = {p for p in self.ids if len(self.merge(p)) == 1}
        for piece in whole:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.shorter = {p: next((p[n:] for n in range(1, len(p)) if p[n:] in whole), None) for p in whole}
        self.fits = _Known(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])
        self.cuts_at_blanks = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.part = re.compile(self._pattern())
        self.parts = _Known(self._encode_part)
        self.words = _Known(self._encode_word)

    def _pattern(self) -> str:
        """A pattern for runs that no piece reaches across: letters or other characters, each with the blanks before."""
        letter = re.compile(r"[^\W\d_]")
        inner = [p.lstrip(SPACE) for p in self.ids]
        if not self.cuts_at_blanks:
            return r"(?s).+"
        joined = {a if letter.match(a) else b for p in inner for a, b in zip(p, p[1:]) if bool(letter.match(a)) != bool(letter.match(b))}
        letters = rf"[^\W\d_{re.escape(''.join(sorted(joined)))}]"
        return rf"{SPACE}*{letters}+|{SPACE}*(?:(?!{letters})[^{SPACE}])+|{SPACE}+"

    def merge(self, text: str) -> list[str]:
        """Join the best-scored adjacent pair, the first of equal ones, until none is left."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _tokens(self, text: str) -> list[str]:
        """The pieces of a part of the text, found from its end; a character without a piece stands for itself."""
        # The automaton names the longest piece that ends at a place first; the last entry stays in a dictionary.
        longest = dict(reversed(list(self.pieces.iter(text))))
        at, after, fits, shorter = len(text), None, self.fits, self.shorter
        failed = None  # a bit for each place before which no tokens fit, once there is one
        found: list[str] = []
        token = longest.get(at - 1) or text[-1]
        while True:
            to = at - len(token)
            if (failed is None or not failed[to >> 3] >> (to & 7) & 1) and (after is None or fits[token, after]):
                found.append(token)
                if not to:
                    found.reverse()
                    return found
                at, after = to, token
                token = longest.get(at - 1) or text[at - 1]
                continue
            token = shorter.get(token)
            while token is None:
                if failed is None:
                    failed = bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                token = found.pop()
                at += len(token)
                token = shorter.get(token)
                after = found[-1] if found else None

    def _encode_part(self, text: str) -> bytes:
        tokens = self._tokens(text)
        try:
            return array("I", map(self.ids.__getitem__, tokens)).tobytes()
        except KeyError:  # characters without a piece are written as bytes
            return array("I", [i for t in tokens for i in ([self.ids[t]] if t in self.ids else [self.byte_ids[b] for b in t.encode()])]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.part.findall(SPACE + word)))

    def encode(self, text: str) -> bytes:
        """The ids with begin and end marks, as little-endian unsigned 32-bit integers."""
        marks = array("I", [self.begin, self.end]).tobytes()
        if not text:
            return marks
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " " or not self.cuts_at_blanks:
            found = map(self.parts.__getitem__, self.part.findall(SPACE + text.replace(" ", SPACE)))
        else:
            found = map(self.words.__getitem__, text.split(" "))
        return b"".join([marks[:4], *found, marks[4:]])

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; the blank put before the text is taken off again."""
        text = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the executors with the code that uses them."""
    with open(path, "rb") as file:
        return file.read()


def token_ids(text: Column, model: bytes) -> Column:
    """``struct(n_tokens, token_ids)`` of a text; NULL counts as empty.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("token_ids", pa.binary())])

    @F.arrow_udf("struct<n_tokens: long, token_ids: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        ids = [own.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], fields=list(kind))

    return encode(text)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``docs`` with ``n_tokens``, ``token_ids`` and the ``decoded`` text.

    Columns of these names are replaced.  NULL and empty texts have the begin and end
    ids only and decode to an empty text.  Works on whole texts of any length; a few
    megabytes of text are held at a time.
    """
    kept = [c for c in docs.columns if c not in ("n_tokens", "token_ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = [own.encode(t or "") for t in rows.column("text").to_pylist()]
                new = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*kept, "n_tokens", "token_ids", "decoded"])

    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return docs.select(*kept).mapInArrow(encode, schema)

"""SentencePiece encoding and decoding with the ``tokenizers`` library.

A SentencePiece model file is read (:mod:`clinistar.llm.piece_model`) and
rebuilt as a ``tokenizers`` pipeline: its normaliser, the space marker, the
pieces with their scores or merge order, and the fallback to bytes for
characters without a piece. Batches are encoded on several threads. Everything is
also encoded with the ``sentencepiece`` library, and the result says for every
text whether both agree.

Where no piece joins a word to the next one, a batch's distinct words are
encoded and compared once and the texts put together from them.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinistar.llm.piece_model import BYTE, CONTROL, SPACE, UNIGRAM, UNKNOWN, PieceModel, parse_model
from clinistar.llm.wordhash import byte_stretches, plain_bytes, text_slices

_BATCH_BYTES = 1_500_000


def _merges(model: PieceModel, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best scored result first."""
    found = [
        (-score, ids[piece[:i]], ids[piece[i:]], piece[:i], piece[i:])
        for piece, score, kind in model.pieces
        if kind not in (UNKNOWN, CONTROL, BYTE)
        for i in range(1, len(piece))
        if piece[:i] in ids and piece[i:] in ids
    ]
    return [(left, right) for _, _, _, left, right in sorted(found)]


def _words_stand_alone(model: PieceModel) -> bool:
    """Whether a text's pieces are those of its words, each with the blanks before it."""
    return not (
        model.charsmap or model.trim_blanks or model.model_type == UNIGRAM
        or any(SPACE in piece.lstrip(SPACE) for piece, _, _ in model.pieces)
    )


def build_tokenizer(model: PieceModel, whole_texts: bool = True):
    """The ``tokenizers`` pipeline that encodes and decodes as the model file says.

    Without ``whole_texts`` it takes stretches of a text and adds no blank.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    if model.model_type == UNIGRAM:
        scores = [(piece, score) for piece, score, _ in model.pieces]
        core = models.Unigram(scores, unk_id=model.unknown_id, byte_fallback=model.byte_fallback)
    else:
        unknown = model.pieces[model.unknown_id][0]
        core = models.BPE(
            ids, _merges(model, ids), unk_token=unknown, fuse_unk=True, byte_fallback=model.byte_fallback,
            cache_capacity=100_000 if whole_texts else 0,
        )
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_blanks:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    prefix = model.dummy_prefix and whole_texts
    if prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in piece.lstrip(SPACE) for piece, _, _ in model.pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if prefix else [])]
    )
    return tokenizer


class WordEncoder:
    """Encodes distinct words, each with the blanks before it.

    Words with one blank are joined into longer strings, which saves most of
    the cost per call; a piece that starts with the space marker starts a word.
    """

    def __init__(self, model: PieceModel):
        from tokenizers import normalizers, pre_tokenizers

        self.single = build_tokenizer(model, whole_texts=False)
        self.joined = build_tokenizer(model, whole_texts=False)
        self.joined.normalizer = normalizers.Sequence([])
        self.joined.pre_tokenizer = pre_tokenizers.Split(SPACE, "merged_with_next")
        self.starts = np.array([piece.startswith(SPACE) for piece, _, _ in model.pieces])
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(SPACE, " ").encode() for piece, _, kind in model.pieces
        ]

    def encode(self, words: list[bytes], together: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece numbers in a row, the bounds of each word's share, and whether they spell the word."""
        marker = SPACE.encode()
        plain = np.array([w[:1] == b" " and w[1:2] != b" " and marker not in w for w in words], bool)
        simple = [w for w, p in zip(words, plain.tolist(), strict=True) if p]
        rows = [b"".join(simple[i : i + together]).decode().replace(" ", SPACE) for i in range(0, len(simple), together)]
        ids, _ = _flat([e.ids for e in self.joined.encode_batch_fast(rows, add_special_tokens=False)])
        rest = [w.decode() for w, p in zip(words, plain.tolist(), strict=True) if not p]
        more, bounds = _flat([e.ids for e in self.single.encode_batch_fast(rest, add_special_tokens=False)])
        at = np.concatenate([np.flatnonzero(self.starts[ids]), len(ids) + bounds])
        ids = np.concatenate([ids, more])
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
        size, at = np.diff(at)[order], at[:-1][order]
        ends = np.cumsum(size)
        ids = ids[np.repeat(at - ends + size, size) + np.arange(int(size.sum()))]
        bounds = np.concatenate([[0], ends])
        spelled = [self.bytes[i] for i in ids.tolist()]
        if b"".join(spelled) == b"".join(words):
            return ids, bounds, np.ones(len(words), bool)
        same = [b"".join(spelled[a:b]) == w for a, b, w in zip(bounds.tolist(), bounds[1:].tolist(), words, strict=False)]
        return ids, bounds, np.array(same, bool)


def _agreement(reference, words: list[bytes], ids: np.ndarray, bounds: np.ndarray, together: int = 200) -> np.ndarray:
    """Whether the reference library gives each word, with the blanks before it, the same piece numbers.

    Words are compared in long strings, and one by one where a string differs. A
    letter in front keeps the first word's blanks as they are.
    """
    front = reference.encode("a")
    same = np.ones(len(words), bool)

    def agrees(rows: list[int]) -> bool:
        text = b"".join(words[i] for i in rows)
        lead = front if text[:1] == b" " else []
        found = reference.encode(("a" if lead else "") + text.decode())
        return found == lead + [x for i in rows for x in ids[bounds[i] : bounds[i + 1]].tolist()]

    plain = [i for i, w in enumerate(words) if w[:1] == b" " and w[-1:] != b" "]
    alone = [i for i, w in enumerate(words) if w[:1] != b" " or w[-1:] == b" "]
    for at in range(0, len(plain), together):
        if not agrees(plain[at : at + together]):
            alone += plain[at : at + together]
    for i in alone:
        same[i] = agrees([i])
    return same


class Codec:
    """Encodes and decodes batches; builds its tokenizers once per Python process."""

    def __init__(self, content: bytes, threads: int):
        self.content, self.threads, self.model = content, threads, None

    def __getstate__(self):
        return self.content, self.threads

    def __setstate__(self, state):
        self.__init__(*state)

    def _ready(self) -> None:
        if self.model is None:
            os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
            os.environ["TOKENIZERS_PARALLELISM"] = "true" if self.threads > 1 else "false"
            self.model = parse_model(self.content)
            self.texts = None
            self.words = WordEncoder(self.model) if _words_stand_alone(self.model) else None

    def _whole(self):
        """The tokenizer for whole texts; batches encoded word by word do without it."""
        self._ready()
        if self.texts is None:
            self.texts = build_tokenizer(self.model)
        return self.texts

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of piece numbers."""
        return self._whole().decode_batch(ids, skip_special_tokens=False)

    def encode(self, texts: pa.Array, reference) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All piece numbers in a row, the bounds of each text's share, whether decoding restores it, and whether ``reference`` agrees."""
        self._ready()
        equal = lambda text, ids: reference.encode(text) == ids.tolist()
        if self.words is None:
            plain = [t or "" for t in texts.to_pylist()]
            ids, bounds = _flat([e.ids for e in self._whole().encode_batch_fast(plain, add_special_tokens=False)])
            back = self.decode([ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)])
            parity = [equal(t, ids[a:b]) for t, a, b in zip(plain, bounds, bounds[1:], strict=False)]
            return ids, bounds, np.array([a == b for a, b in zip(plain, back, strict=True)], bool), np.array(parity, bool)
        plain = texts = texts.fill_null("")
        if self.model.dummy_prefix:
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        value, start, end, owner, parts = _word_stretches(texts)
        _, first, place = np.unique(value, return_index=True, return_inverse=True)
        words = [parts[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
        ids, at, same = self.words.encode(words)
        agree = _agreement(reference, words, ids, at)
        size = np.diff(at)[place]
        ends = np.cumsum(size)
        ids = ids[np.repeat(at[place] - ends + size, size) + np.arange(int(size.sum()))]
        bounds = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(len(texts) + 1))]
        every = lambda good: np.bincount(owner[~good[place]], minlength=len(texts)) == 0
        parity = every(agree)
        # The library reads the marker itself as a blank, so it can join words there.
        for i in np.flatnonzero(pc.match_substring(plain, SPACE).to_numpy(zero_copy_only=False)):
            parity[i] = equal(plain[int(i)].as_py(), ids[bounds[i] : bounds[i + 1]])
        return ids, bounds, every(same), parity


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, rows)])
    return np.fromiter(chain.from_iterable(rows), np.int32, int(bounds[-1])), bounds


def _word_stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Fingerprint, byte bounds and text number of every word with the blanks before it."""
    offsets, data = plain_bytes(texts)
    found = []
    for at, piece in text_slices(texts):
        edges, part = plain_bytes(piece)
        blank = part == 32
        head = blank & ~np.concatenate([[False], blank[:-1]])
        head[edges[:-1][np.diff(edges) > 0]] = True
        start = np.flatnonzero(head)
        end = np.append(start[1:], len(part))[: len(start)]
        owner = np.searchsorted(edges, start, side="right") - 1
        found.append((byte_stretches(part, start, end), start + offsets[at], end + offsets[at], owner + at))
    value, start, end, owner = (np.concatenate(c) for c in zip(*found, strict=True))
    return value, start, end, owner, data.tobytes()


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(
    docs: DataFrame, model_path: str, text_col: str = "text", check_every: int = 200, threads: int = 2
) -> DataFrame:
    """Encode every text and decode it again.

    Adds to the input columns (one of the same name is replaced):

    * ``token_ids``: the pieces' numbers, without start and end marks,
    * ``n_tokens``,
    * ``round_trip``: whether decoding gives the text back. Models whose
      normaliser changes a text, by design, do not restore it,
    * ``parity``: whether the ``sentencepiece`` library gives the same numbers.
      Where words are encoded alone they are compared alone; one text in
      ``check_every``, chosen by its content, is also compared as a whole.

    An empty text has no pieces. A null text gives null in all four.
    """
    content = _read(model_path)
    codec = Codec(content, threads)

    def encode(batches):
        from sentencepiece import SentencePieceProcessor

        reference = SentencePieceProcessor(model_proto=content)
        for batch in batches:
            for at, texts in text_slices(batch.column(text_at), _BATCH_BYTES):
                ids, bounds, same, parity = codec.encode(texts, reference)
                rows = batch.slice(at, len(texts))
                null = texts.is_null().to_numpy(zero_copy_only=False)
                checked = np.flatnonzero(rows.column(rows.num_columns - 1).fill_null(False).to_numpy(zero_copy_only=False) & ~null)
                for i in checked:
                    parity[i] &= reference.encode(texts[int(i)].as_py()) == ids[bounds[i] : bounds[i + 1]].tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(i) for i in kept),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=pa.array(null)),
                        pa.array(np.diff(bounds).astype(np.int32), mask=null),
                        pa.array(same, mask=null),
                        pa.array(parity, mask=null),
                    ],
                    names,
                )

    added = T.StructType.fromDDL("token_ids array<int>, n_tokens int, round_trip boolean, parity boolean")
    text_at = docs.columns.index(text_col)
    kept = [i for i, c in enumerate(docs.columns) if c not in added.names]
    schema = T.StructType([docs.schema[i] for i in kept] + added.fields)
    names = schema.names
    chosen = F.pmod(F.xxhash64(F.col(text_col)), F.lit(check_every)) == 0
    return docs.withColumn("_checked_by_reference", chosen).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, model_path: str, ids_col: str = "token_ids", threads: int = 2) -> DataFrame:
    """Add ``decoded``: the text of each array of piece numbers; null stays null."""
    codec = Codec(_read(model_path), threads)
    at = rows.columns.index(ids_col)
    kept = [i for i, c in enumerate(rows.columns) if c != "decoded"]
    schema = T.StructType([rows.schema[i] for i in kept] + [T.StructField("decoded", T.StringType())])

    def decode(batches):
        for batch in batches:
            ids = batch.column(at).to_pylist()
            texts = codec.decode([i or [] for i in ids])
            found = pa.array([None if i is None else t for i, t in zip(ids, texts, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), found], schema.names)

    return rows.mapInArrow(decode, schema)

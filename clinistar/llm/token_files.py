"""Token files: a corpus as token numbers in packed binary files.

A file holds whole documents. Their token numbers are cut into blocks; a block is
stored as its smallest number and the differences to it, packed at the width that
most of them need. The few wider ones keep their low bits there and their high bits
in a list of exceptions. An index of the places where blocks start lets a reader unpack
only the blocks it needs.

Layout, all numbers little-endian: ``HEADER``; the blocks, each ``BLOCK`` with the
packed bits, exception places (uint16) and exception high bits (uint32); then, per
block, its start in the file (uint64); per document, its first token (uint64) with one
more for the end, its id (int64) and whether it has one (uint8). A file may be followed by
line feeds. ``HEADER`` names the file's place in the corpus, so file names don't matter.

Spark writes the files through its own committer, so a repeated task never leaves
a file twice, and any file system that Spark reaches will do.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinistar.llm.wordhash import text_slices
from clinistar.operators.skew_join import cluster_cores
from clinistar.session import stored

# Mark, task and file number (the corpus order), tokens per block, blocks, documents, tokens, start of the index.
HEADER = "<8sIIIIQQQ"
MARK = b"TOKPFOR1"
# Smallest number, width of the packed differences, exceptions.
BLOCK = "<IBH"

BLOCK_TOKENS = 4096
PACKED_SHARE = 0.98  # of a block's differences fit the packed width
FILE_TOKENS = 4_000_000  # a file closes after the texts that reach this
TASK_BYTES = 64 << 20  # text per writing task
_SLICE_BYTES = 4 << 20
_KEPT_WORDS = 300_000
_GATHERED_WORDS = 1 << 17

WORD_MARK = "~"  # between words that are encoded in one string
STRING_WORDS = 256


def pack_block(tokens: np.ndarray, packed_share: float = PACKED_SHARE) -> bytes:
    """One block of token numbers as bytes."""
    low = int(tokens.min())
    rest = (tokens - np.uint32(low)).astype("<u4")
    typical = int(np.partition(rest, int((len(rest) - 1) * packed_share))[int((len(rest) - 1) * packed_share)])
    width = typical.bit_length()
    wide = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(bits, bitorder="little").tobytes()
    high = (rest[wide] >> np.uint32(width)).astype("<u4")
    return struct.pack(BLOCK, low, width, len(wide)) + packed + wide.astype("<u2").tobytes() + high.tobytes()


def unpack_block(data: memoryview, start: int, count: int) -> np.ndarray:
    """The ``count`` token numbers of the block at ``start``."""
    low, width, exceptions = struct.unpack_from(BLOCK, data, start)
    at = start + struct.calcsize(BLOCK)
    size = (count * width + 7) // 8
    rest = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, at)
    rest[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    out = np.packbits(rest, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    out[places] |= np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions) << np.uint32(width)
    return out + np.uint32(low)


def write_file(task: int, number: int, ids: list, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One token file of documents with the given ids and numbers of tokens."""
    blocks = [pack_block(tokens[at : at + BLOCK_TOKENS]) for at in range(0, len(tokens), BLOCK_TOKENS)]
    starts = struct.calcsize(HEADER) + np.cumsum([0, *map(len, blocks)])
    index = [
        starts[:-1].astype("<u8"), np.append(0, np.cumsum(lengths)).astype("<u8"),
        np.array([i or 0 for i in ids], "<i8"), np.array([i is not None for i in ids], "<u1"),
    ]
    header = struct.pack(HEADER, MARK, task, number, BLOCK_TOKENS, len(blocks), len(ids), len(tokens), int(starts[-1]))
    return b"".join([header, *blocks, *[part.tobytes() for part in index]])


class TokenFile:
    """Reader of one token file; only the blocks that are asked for are unpacked."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        mark, self.task, self.number, self.block_tokens, blocks, docs, self.n_tokens, at = struct.unpack_from(HEADER, data)
        if mark != MARK:
            raise ValueError("not a token file")
        self.starts = np.frombuffer(data, "<u8", blocks, at).astype(np.int64)
        self.first = np.frombuffer(data, "<u8", docs + 1, at + 8 * blocks).astype(np.int64)
        ids = at + 8 * (blocks + docs + 1)
        known = np.frombuffer(data, "<u1", docs, ids + 8 * docs)
        self.ids = [i if k else None for i, k in zip(np.frombuffer(data, "<i8", docs, ids).tolist(), known.tolist())]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Token numbers ``start`` to ``stop`` of the file."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        size = self.block_tokens
        begin, end = start // size, -(-stop // size)
        parts = [unpack_block(self.data, int(self.starts[b]), min(size, self.n_tokens - b * size)) for b in range(begin, end)]
        return np.concatenate(parts)[start - begin * size : stop - begin * size]

    def document(self, place: int) -> np.ndarray:
        """Token numbers of the file's document at ``place``."""
        return self.tokens(int(self.first[place]), int(self.first[place + 1]))


def _drops_blanks(tokenizer) -> bool:
    """Whether blanks only separate words for this tokenizer, so that words can be encoded apart."""
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    words = ["The", "café's", "12", "x-y,", "İΣ", "́a", "日本", "..."]
    return all(encode(blank.join(["", *words, ""])) == sum(map(encode, words), []) for blank in (" ", "\n", " \t\r\n", "\v\f"))


def _encode_words(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all words in a row, and how many each word has.

    Words are encoded in long strings, which costs much less than one by one, with a mark
    between them. A string in which the mark's number turns up more often than it
    was put there holds it in a word; its words are encoded singly.
    """
    mark = tokenizer.encode(WORD_MARK, add_special_tokens=False).ids
    step = STRING_WORDS if len(mark) == 1 else 1
    numbers, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), STRING_WORDS * 64):
        part = words.slice(at, STRING_WORDS * 64)
        bounds = pa.array(np.append(np.arange(0, len(part), step), len(part)), pa.int32())
        strings = pc.binary_join(pa.ListArray.from_arrays(bounds, part), f" {WORD_MARK} ").to_pylist()
        for i, found in enumerate(tokenizer.encode_batch_fast(strings, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            count = min(step, len(part) - i * step)
            marks = np.flatnonzero(ids == mark[0]) if count > 1 else np.zeros(0, np.int64)
            if len(marks) == count - 1:
                size = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
                ids = np.delete(ids, marks)
            else:
                single = tokenizer.encode_batch_fast(part.slice(i * step, count).to_pylist(), add_special_tokens=False)
                size = np.array([len(e.ids) for e in single])
                ids = np.array([number for e in single for number in e.ids], np.uint32)
            numbers.append(ids)
            sizes.append(size)
    return np.concatenate(numbers), np.concatenate(sizes)


class WordCodes:
    """Token numbers of distinct words. The first words are kept up to a fixed number: they include the common ones."""

    def __init__(self, tokenizer):
        self.tokenizer, self.words = tokenizer, None

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token numbers in a row, and where each word's numbers begin and how many there are."""
        if self.words is None:
            self.words = words
            self.numbers, self.size = _encode_words(self.tokenizer, words)
            self.begin = np.cumsum(self.size) - self.size
            return self.numbers, self.begin, self.size
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        new = np.flatnonzero(place < 0)
        numbers, new_size = _encode_words(self.tokenizer, words.take(pa.array(new)))
        begin, size = self.begin[place], self.size[place]
        new_begin = np.cumsum(new_size) - new_size + len(self.numbers)
        begin[new], size[new] = new_begin, new_size
        numbers = np.concatenate([self.numbers, numbers])
        if len(self.words) < _KEPT_WORDS:
            self.words = pa.concat_arrays([self.words, words.take(pa.array(new))])
            self.numbers, self.begin, self.size = numbers, np.append(self.begin, new_begin), np.append(self.size, new_size)
        return numbers, begin, size


def encode_texts(tokenizer, texts: pa.Array, end_id: int | None, codes_of: WordCodes | None) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all texts in a row, and how many each text has, the end included.

    With ``codes_of`` every distinct word is encoded once, without it whole texts are.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if codes_of:
        words = pc.ascii_split_whitespace(texts)
        offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
        distinct = words.flatten().dictionary_encode()
        codes = np.asarray(distinct.indices)
        numbers, begin, size = codes_of.encode(distinct.dictionary)
        before = np.append(0, np.cumsum(size[codes]))
        tokens = np.empty(before[-1], np.uint32)
        for at in range(0, len(codes), _GATHERED_WORDS):
            some = codes[at : at + _GATHERED_WORDS]
            start, stop = before[at], before[at + len(some)]
            shift = np.repeat(begin[some] - before[at : at + len(some)], size[some])
            tokens[start:stop] = numbers[shift + np.arange(start, stop)]
        lengths = np.diff(before[offsets])
    else:
        encoded = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        lengths = np.array([len(ids) for ids in encoded], np.int64)
        tokens = np.concatenate([np.zeros(0, np.uint32), *encoded])
    if end_id is None:
        return tokens, lengths
    ends = np.cumsum(lengths + 1) - 1
    out = np.full(len(tokens) + len(lengths), end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = tokens
    return out, lengths + 1


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_json: str):
    """The tokenizer, kept for the next task of the same worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def _file_writer(tokenizer_json: str, end_id: int | None, file_tokens: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_json)
        codes_of = WordCodes(tokenizer) if _drops_blanks(tokenizer) else None
        task, number = TaskContext.get().partitionId(), 0
        ids: list = []
        lengths: list[np.ndarray] = []
        tokens: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            data = write_file(task, number, ids, np.concatenate(lengths), np.concatenate(tokens))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            for at, texts in text_slices(batch.column(1), _SLICE_BYTES):
                numbers, size = encode_texts(tokenizer, texts, end_id, codes_of)
                ids += batch.column(0).slice(at, len(texts)).to_pylist()
                lengths.append(size)
                tokens.append(numbers)
                held += len(numbers)
                if held >= file_tokens:
                    yield close()
                    ids, lengths, tokens, held, number = [], [], [], 0, number + 1
        if ids:
            yield close()

    return write


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = 1, file_tokens: int = FILE_TOKENS
) -> None:
    """Encode all texts and write them to token files under ``folder``, in ascending order of their ids.

    ``end_id`` is added to every document. Defined results: a null text is empty,
    documents without an id come last, rows that repeat an id stand in the order of their texts' hashes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(cluster_cores(docs.sparkSession), -(-size // TASK_BYTES))
    order = [F.col("doc_id").asc_nulls_last(), F.col("_tie")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("_tie", F.xxhash64("text"))
    rows = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop("_tie")
    files = rows.mapInArrow(_file_writer(tokenizer_json, end_id, file_tokens), "value binary")
    # One row is one file; the text format writes its bytes as they are, and a line feed.
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files: doc_id, start, n_tokens and ids_crc32.

    start: tokens of all documents before it. ids_crc32: CRC-32 of its token numbers as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                if len(data.as_buffer()) < struct.calcsize(HEADER):
                    continue
                file = TokenFile(data.as_buffer())
                docs = len(file.ids)
                tokens = file.tokens(0, file.n_tokens).astype("<u4", copy=False)
                crc = [zlib.crc32(tokens[a:b]) for a, b in zip(file.first[:-1].tolist(), file.first[1:].tolist())]
                columns = [
                    pa.array([file.task] * docs, pa.int64()), pa.array([file.number] * docs, pa.int64()),
                    pa.array(file.ids, pa.int64()), pa.array(file.first[:-1]), pa.array(np.diff(file.first)), pa.array(crc, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["task", "number", "doc_id", "first", "n_tokens", "ids_crc32"])

    found = spark.read.format("binaryFile").load(folder).select("content")
    rows = stored(found.mapInArrow(read, "task long, number long, doc_id long, first long, n_tokens long, ids_crc32 long"), "token_index")
    # One row per file: the tokens of all files before it.
    files = rows.groupBy("task", "number").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("task", "number")) - F.col("held")
    files = files.select("task", "number", before.alias("before"))
    return rows.join(files, ["task", "number"]).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

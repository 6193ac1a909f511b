"""Fill-in-the-middle texts, filter interactions and token files against plain Python versions.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest

from clinistar.llm import fill_middle, filter_audit, token_files
from clinistar.session import new_work_folder

SCHEMA = "doc_id long, text string, lang string, row_id string, part int, place string, digest string, n long"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["a", "Bc", "día", "日本語", "x" * 40, "don't", "~", "x~~y", "3.5%", "É", "THE", "🙂 ok"] + [f"w{i}" for i in range(300)]
    gaps = [" ", "  ", "\n", "\t\r\n", " \v\f "]
    texts: list[str | None] = []
    for size in [draw.randrange(1, 30) for _ in range(60)] + [draw.randrange(180, 420) for _ in range(40)]:
        start = draw.choice(["", "", " ", "\n\n"])
        texts.append(start + "".join(draw.choice(words) + draw.choice(gaps) for _ in range(size)).rstrip(draw.choice(["", " "])))
    long = " ".join(draw.choices(words, k=120_000))
    return [*texts, *texts[60:75], None, "", " \n ", "one", "has <P> inside", "<M>", "end of text\x1c!", long, long]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "", "en", "de"][i % 4], "r", 1, "p", "d", 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(None, None), (None, "a b"), (None, "a b"), (7, "a b"), (7, "a b"), (7, None), (3, "A & b"), (-2, "")]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], SCHEMA)


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _moved(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_match_a_plain_version_and_are_restored(docs, monkeypatch):
    monkeypatch.setattr(fill_middle, "PIECE_BYTES", 1000)
    pieces = fill_middle.moved_pieces(docs)
    found = {r.doc_id: r for r in fill_middle.digests(pieces).collect()}
    texts = {r.doc_id: r for r in fill_middle.assemble(pieces).collect()}
    assert len(found) == len(texts) == len(_texts())
    forms = set()
    for i, text in enumerate(_texts()):
        *facts, output = _moved(i, text or "")
        row = found[i]
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == facts
        assert texts[i].output == output
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_moved_middles_of_odd_rows(odd):
    rows = fill_middle.digests(fill_middle.moved_pieces(odd, moved=100)).collect()
    assert len(rows) == odd.count()
    assert sorted((str(r.doc_id), r.restored_sha256) for r in rows) == sorted(
        (str(r.doc_id), hashlib.sha256((r.text or "").encode()).hexdigest()) for r in odd.collect()
    )
    assert fill_middle.digests(fill_middle.moved_pieces(odd.limit(0))).count() == 0


def _fails(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = set()
    if len(words) < 200:
        out.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
        out.add("C")
    if re.search(r"[#$%&*|]", text):
        out.add("D")
    return out


def _audit(rows: list[tuple], labels: dict) -> dict:
    """Apply every order of the filters to every document, one after the other."""
    smallest: dict = {}
    for doc_id, text, _ in rows:
        smallest[text] = min(smallest.get(text, doc_id), doc_id)
    failed = [(part, _fails(text) | ({"E"} if doc_id > smallest[text] else set()), labels.get(doc_id, (0, 0))) for doc_id, text, part in rows]
    out, removed_over_all = {}, {}
    for part in {p for p, _, _ in failed}:
        mine = [(f, l) for p, f, l in failed if p == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                fails = sum(name in f for f, _ in mine)
                removed_over_all[part, name] = removed_over_all.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), fails - len(gone), sum(f == {name} for f, _ in mine),
                    sum(l[0] == 1 for _, l in gone), sum(l[1] == 1 for _, l in gone),
                ]
    return {key: (*values, removed_over_all[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_filter_audit_matches_applying_every_order(spark, docs):
    labels = {i: (i % 3 % 2, int(i % 5 == 0)) for i in range(0, 130, 2)}
    frame = spark.createDataFrame([(i, *l) for i, l in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(filter_audit.mask_counts(docs, frame)).collect()
    expected = _audit([(i, t or "", [None, "", "en", "de"][i % 4] or "") for i, t in enumerate(_texts())], labels)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == expected
    assert len(rows) == len(expected) == 3 * 600


def test_filter_audit_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(7, None, 1), (7, 1, None), (3, 0, 0)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(filter_audit.mask_counts(odd, labels)).collect()
    first = {r.filter_order[0]: r for r in rows if r.step == 1}
    assert len(rows) == 600 and first["A"].removed == 8 and first["A"].good_lost == first["A"].toxic_lost == 3
    # Of 'a b' under id 7 one of two repeats goes; the empty text of id 7 copies that of -2.
    assert first["E"].removed == 2 and first["C"].removed == 1 and first["D"].removed == 1
    assert filter_audit.audit_filters(filter_audit.mask_counts(odd.limit(0), labels)).count() == 0


@pytest.mark.parametrize("share", [0.5, 0.98, 1.0])
def test_blocks_keep_every_number(share):
    draw = np.random.default_rng(3)
    for count, high in [(1, 1), (1, 2**32), (5, 2), (4096, 50_000), (1000, 2**32), (77, 2**17)]:
        tokens = draw.integers(0, high, count, dtype=np.uint32)
        tokens[: count // 9] = 2**32 - 1
        data = b"xyz" + token_files.pack_block(tokens, share) + b"rest"
        assert (token_files.unpack_block(memoryview(data), 3, count) == tokens).all()


def _token_rows(folder_docs: list[tuple], end_id: int) -> list[tuple]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    out, start = [], 0
    for doc_id, text in folder_docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_token_files_read_back_what_was_encoded(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "_SLICE_BYTES", 2000)
    folder = new_work_folder(spark, "test_token_files")
    token_files.write_token_files(docs, folder, token_files.default_tokenizer(), file_tokens=5000)
    assert spark.read.format("binaryFile").load(folder).count() > 8
    rows = sorted(tuple(r) for r in token_files.read_documents(spark, folder).collect())
    assert rows == _token_rows(list(enumerate(_texts())), 1)


def test_token_files_of_odd_rows(spark, odd):
    folder = new_work_folder(spark, "test_odd_token_files")
    token_files.write_token_files(odd, folder, token_files.default_tokenizer())
    rows = sorted(token_files.read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [-2, 3, 7, 7, 7, None, None, None]
    assert [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows])[:-1])
    empty = new_work_folder(spark, "test_no_token_files")
    token_files.write_token_files(odd.limit(0), empty, token_files.default_tokenizer())
    assert token_files.read_documents(spark, empty).count() == 0


def test_a_token_file_gives_single_documents():
    tokens = np.arange(20_000, dtype=np.uint32) * 7 % 50_000
    lengths = np.array([0, 4096, 1, 9000, 6903])
    file = token_files.TokenFile(token_files.write_file(2, 5, [4, None, 8, 9, 10], lengths, tokens) + b"\n")
    assert (file.task, file.number, file.ids) == (2, 5, [4, None, 8, 9, 10])
    for i, start in enumerate(np.cumsum(lengths) - lengths):
        assert (file.document(i) == tokens[start : start + lengths[i]]).all()


def test_words_are_encoded_apart_only_where_blanks_do_not_count():
    from tokenizers import Tokenizer

    assert token_files._drops_blanks(Tokenizer.from_file(token_files.default_tokenizer()))
    assert not token_files._drops_blanks(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

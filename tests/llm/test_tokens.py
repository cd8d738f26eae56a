"""Token counts, ids and pieces equal those of the tokenizer libraries, and files give back what was written."""

import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorium.llm.models import read_model, tokenizer_file
from sensorium.llm.pieces import Encoder, Vocabulary, with_pieces
from sensorium.llm.token_counts import TokenCounter, with_token_counts
from sensorium.llm.token_files import TextIds, checksums, read_offsets, read_tokens, write_token_files
from sensorium.session import scratch_path

PIECES, BYTES = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.json")
ODD = ["", " ", "  ", "a", " a ", "a  b", "x" + " " * 17 + "y", "a\n  b\n", "\t\r\n c", "it's we'll", "² 1½ 23 a_b", "é é",
       "日本 語 का 😀 \x00 \x1c x", "▁▁ ▁a", "<s> </s> <unk>", "x <|endoftext|>  y", "a \u00a0 \u00a0 b", "a \u00a0 ", "a\u00a0 \u2003b  c",
       "aaaaaaaaaaaaaaaaaaa", "=" * 70, "WORD!!!*** a,b;c"]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary(read_model(PIECES)))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_model(PIECES))


@pytest.fixture(scope="module")
def text_ids():
    return TextIds(read_model(BYTES))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=40), st.text("ab .,A1é\n ", max_size=60)), min_size=1, max_size=8))
def test_any_texts_encode_as_in_the_libraries(processor, encoder, counter, text_ids, texts):
    texts = [*texts, *ODD]
    want = processor.encode(texts)
    ids = [np.frombuffer(x, "<i4").tolist() for x in encoder.encode(texts)]
    assert ids == want
    assert counter.count(texts) == [len(x) for x in want]
    assert [encoder.vocabulary.decode(x) for x in ids] == [text.replace("▁", " ") for text in texts]
    whole = text_ids.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in text_ids.encode(texts)] == [x.ids for x in whole]


def test_counts_and_pieces_of_tables(spark, documents, processor):
    rows = [(5, None), (5, None), (None, "no id"), (7, "word " * 50_000), *enumerate(ODD, 10)]
    want = sorted((i or -1, len((text or "").encode()), len(processor.encode(text or ""))) for i, text in rows)
    table = documents(rows)
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in with_token_counts(table, PIECES).collect()) == want
    pieces = with_pieces(table, PIECES).collect()
    assert sorted((r.doc_id or -1, len(r.token_ids)) for r in pieces) == [(i, n) for i, _, n in want]
    assert {r.doc_id: r.text for r in pieces}[7] == "word " * 50_000
    for function in (with_token_counts, with_pieces):
        assert function(documents([]), PIECES).count() == 0


def test_token_files_give_back_what_was_written(spark, documents):
    rows = [(90 - i, text) for i, text in enumerate(ODD)] + [(3, None), (200, "long text " * 20_000)]
    folder = scratch_path(spark, "test-tokens")
    write_token_files(documents(rows), BYTES, folder)
    library, start, want = tokenizers.Tokenizer.from_file(BYTES), 0, []
    for i, text in sorted(rows):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in checksums(read_tokens(spark, folder)).collect()) == want
    assert sorted(tuple(r) for r in read_offsets(spark, folder).collect()) == [row[:3] for row in want]
    assert sorted(tuple(r) for r in checksums(read_tokens(spark, folder, 80, 90)).collect()) == [
        row for row in want if 80 <= row[0] <= 90]


def test_token_files_of_an_empty_table(spark, documents):
    folder = scratch_path(spark, "test-no-tokens")
    write_token_files(documents([]), BYTES, folder)
    assert checksums(read_tokens(spark, folder)).count() == 0

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa

from showroom.llm.tokens import END_ID, PieceEncoder, TokenFile, file_bytes, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts():
    random = np.random.default_rng(0)
    texts = [None, "", " ", "a  b", "a \n b", "it's  'll", "é  è  x  y  z　w", "<|endoftext|> x",
             "a\n\n  b\n ", " \x1c a \x85 b", "x" * 300]
    texts += ["".join(random.choice(list(" \n\tab1é.' "), random.integers(0, 30))) for _ in range(1500)]
    encoder = PieceEncoder(TOKENIZER, remember=500)
    for start in range(0, len(texts), 100):
        part = texts[start:start + 100]
        ids, sizes = encoder.encode(pa.array(part, pa.string()))
        whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]
        assert sizes.tolist() == [len(w) for w in whole]
        assert ids.tolist() == [i for w in whole for i in w]


def test_every_token_can_be_read_alone():
    ids = np.random.default_rng(1).integers(0, 1 << 18, 3000).astype(np.uint32)
    file = TokenFile(file_bytes([5, None], [1000, 2000], ids))
    assert [file.token(i) for i in range(3000)] == ids.tolist()
    assert (file.tokens(700, 2900) == ids[700:2900]).all()
    assert TokenFile(file_bytes([], [], ids[:0])).n_tokens == 0


def test_files_hold_documents_in_order(documents):
    rows = [(3, "some text", "a"), (1, None, "a"), (None, "x", "a"), (2, "more\ntext " * 50, "a"), (2, "more", "a")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = write_token_files(documents(rows), TOKENIZER, folder, tokens_per_file=20)
    found = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    encoder, start = PieceEncoder(TOKENIZER), 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_files(write_token_files(documents([]), TOKENIZER, folder)).count() == 0

"""Binary files of token ids: exact round trips and random access."""

import glob
import os

import numpy as np
import pytest

from carlot.llm import token_files
from carlot.llm.encoder import default_tokenizer

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    draw = np.random.default_rng(bits)
    texts = [draw.integers(0, 2**bits, n, dtype=np.uint64).astype("<u4") for n in (1, 0, 5000, 7, token_files.STEP + 3)]
    data = token_files.file_bytes([3, 5, 8, 9, 12], [x.tobytes() for x in texts], bits)
    file = token_files.TokenFile(data + b"\n")
    assert file.docs.tolist() == [3, 5, 8, 9, 12] and len(data) < file.n * bits / 8 + file.n / 500 + 200
    assert all((file.document(k) == x).all() and len(file.document(k)) == len(x) for k, x in enumerate(texts))
    every = np.concatenate(texts)
    for start, stop in [(0, 1), (4095, 4097), (5, 9000), (len(every) - 2, len(every)), (7, 7)]:
        assert (file.ids(start, stop) == every[start:stop]).all()


@needs_vocabulary
def test_files_hold_all_documents_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    direct = Tokenizer.from_file(default_tokenizer())
    direct.encode_special_tokens = True
    texts = [None, "", "one two", "a\n\n b \x02 c", "<|endoftext|>", "née 漢字 " * 300, *[f"text {k}" for k in range(40)]]
    keys = [-5, 7, None, *range(100, 100 + len(texts) - 3)]
    rows = spark.createDataFrame(list(zip(keys, texts)), "key int, words string").repartition(5)
    path = str(tmp_path / "ids")
    token_files.write_token_files(rows, path, "key", "words", default_tokenizer(), end=2, file_ids=64)
    want, start = [], 0
    for key, text in sorted(zip(keys, texts), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = direct.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((key, start, len(ids), ids))
        start += len(ids)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [(r.id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == want
    files = [f for f in glob.glob(f"{path}/part-*") if os.path.getsize(f)]
    assert len(files) > 3
    mapped = [token_files.TokenFile(np.memmap(f, np.uint8, "r")) for f in files]
    assert sum(f.n for f in mapped) == start


@needs_vocabulary
def test_no_documents_give_an_empty_result(spark, tmp_path):
    path = str(tmp_path / "none")
    rows = spark.createDataFrame([], "id long, text string")
    token_files.write_token_files(rows, path, "id", "text", default_tokenizer(), end=2)
    assert token_files.read_token_files(spark, path).count() == 0

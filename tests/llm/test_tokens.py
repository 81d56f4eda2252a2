import base64
import os

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import byte_bpe, token_counts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, small_dir, odd_texts):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()
    return odd_texts + [r["text"] for r in rows]


def test_ids_equal_those_of_the_rank_library_and_decode_to_the_text(make_docs, folder, texts):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.read_ranks(path)
    encoded = byte_bpe.encode_documents(make_docs(texts).withColumn("N_tokens", F.lit("old")), tokens)
    for row in byte_bpe.decode_documents(encoded, tokens).collect():
        text = texts[row["doc_id"]] or ""
        expected = library.encode_ordinary(text)
        assert row["n_tokens"] == len(expected)
        assert bytes(row["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in expected)
        assert bytes(row["decoded"]).decode() == text


def test_one_pass_gives_the_same_as_two(make_docs, folder, odd_texts):
    tokens = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    docs = make_docs(odd_texts)
    two = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, tokens), tokens)
    assert byte_bpe.encode_and_decode(docs, tokens).orderBy("doc_id").collect() == two.orderBy("doc_id").collect()


def test_a_full_cache_changes_nothing(monkeypatch, folder):
    tokens = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    text = " ".join(f"word{i}" for i in range(300))
    expected = byte_bpe.ByteBpe(tokens).encode(text)
    monkeypatch.setattr(byte_bpe, "CACHE_SIZE", 16)
    assert byte_bpe.ByteBpe(tokens).encode(text) == expected


def test_counts_equal_those_of_the_tokenizer(make_docs, folder, texts):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(make_docs(texts), path, table_size=50).collect():
        assert row["n_tokens"] == len(library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids)


def test_tokenizers_that_look_across_chunks_are_refused(make_docs, folder):
    with pytest.raises(ValueError):
        token_counts.count_tokens(make_docs(["a"]), os.path.join(folder, "word_bpe_49k.json"))


def test_empty_table(make_docs, folder):
    assert token_counts.count_tokens(make_docs([]), os.path.join(folder, "byte_bpe_50k.json")).collect() == []


def test_chunks_join_to_the_text(texts):
    from skyledger.llm.pretokens import CHUNK, PRETOKEN

    for text in filter(None, texts):
        chunks = CHUNK.findall(text)
        assert "".join(chunks) == text
        assert [p for c in chunks for p in PRETOKEN.findall(c)] == PRETOKEN.findall(text)
    assert regex.findall(SPLIT, " a  b\n\nc") == PRETOKEN.findall(" a  b\n\nc")


def test_a_full_count_cache_changes_nothing(monkeypatch, folder):
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = [" ".join(f"wörd{i}," for i in range(k, k + 60)) + "x" * 300 for k in (0, 30, 0)]
    expected = [len(Tokenizer.from_str(definition).encode(t).ids) for t in texts]
    monkeypatch.setattr(token_counts, "CACHE_SIZE", 16)
    counter = token_counts.TokenCounter(definition, {" w": 1})
    assert [counter.count(t) for t in texts] == expected

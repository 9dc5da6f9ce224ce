import json
import os
import random
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from seqferry.llm import token_files
from seqferry.llm.queries import token_ids
from seqferry.llm.token_files import (
    TokenPart,
    WordEncoder,
    read_token_files,
    write_token_files,
)
from tests.checks import to_multiset
from tests.llm.corpora import documents, generate_text, with_colliding_columns


@pytest.fixture(scope="module")
def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_token_ids(tokenizer_path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_query_matches_reference_tokenizer_on_edge_cases_in_doc_id_order(
    spark, corpus_dir, corpus, word_file
):
    expected_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(word_file, (doc["text"] for doc in corpus))
    ]
    rows = token_ids(spark, corpus_dir).orderBy("start").collect()
    expected = [
        (doc["doc_id"], len(ids), zlib.crc32(ids))
        for doc, ids in zip(corpus, expected_ids)
    ]
    assert to_multiset(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows]
    ) == to_multiset(expected)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    doc_ids_nulls_last = sorted(
        (doc["doc_id"] for doc in corpus),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row.doc_id for row in rows] == doc_ids_nulls_last


@pytest.mark.parametrize("remembered_bytes", [3000, 10**9])
def test_word_encoder_matches_reference_tokenizer_on_edge_cases(
    word_file, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(token_files, "MAX_REMEMBERED_BYTES", remembered_bytes)
    fragments = [*" \n\t\r\x0b\x0c\x1c\x85  ́\0eΣİ'.7😀", "ll", "<|endoftext|>", "word"]
    rng = random.Random(1)
    encoder = WordEncoder(Path(word_file).read_text(encoding="utf-8"))
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30)))
            for _ in range(rng.randint(1, 40))
        ]
        ids, counts = encoder.encode(pa.array(texts))
        expected = reference_token_ids(word_file, texts)
        assert (ids.tolist(), counts.tolist()) == (
            list(chain.from_iterable(expected)),
            list(map(len, expected)),
        )


def test_token_files_round_trip_after_task_retries(
    spark, settings, monkeypatch, tmp_path, byte_file
):
    def crash_on_first_attempt(batches, *args, write_part=token_files._write_part):
        def yield_then_crash():
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

        return write_part(yield_then_crash(), *args)

    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr(token_files, "_write_part", crash_on_first_attempt)
    monkeypatch.setattr(token_files, "ENCODE_BYTES", 500)
    monkeypatch.setattr(token_files, "READ_TOKENS", 300)
    texts = [f" {generate_text(i, i)}\n" for i in range(60)]
    docs_df = with_colliding_columns(documents(spark, enumerate(texts)), "ids")
    manifest = write_token_files(docs_df, str(tmp_path), byte_file, 50256)
    assert (
        manifest == json.loads((tmp_path / "manifest.json").read_text())
        and len(manifest["parts"]) == 3
    )

    decode = Tokenizer.from_file(byte_file).decode
    parts = [
        TokenPart(f"file:{tmp_path}", part["name"], manifest["dtype"])
        for part in manifest["parts"]
    ]
    assert [
        decode(part[i].tolist()) for part in parts for i in range(len(part))
    ] == texts
    all_tokens = np.concatenate(
        [np.memmap(path, "<u2", "r") for path in sorted(tmp_path.glob("*.tokens"))]
    )
    for row in read_token_files(spark, str(tmp_path)).collect():
        assert (
            all_tokens[row.start : row.start + row.n_tokens].astype("<u4").tobytes()
            == row.ids
        )


def test_uses_uint32_for_large_ids_and_rejects_invalid_writes(
    spark, tmp_path, byte_file
):
    docs_df = documents(spark, [(1, None)])
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(docs_df, str(tmp_path), byte_file, 2, by_word=True)
    assert (
        write_token_files(docs_df, str(tmp_path), byte_file, 70_000)["dtype"] == "<u4"
    )
    assert to_multiset(read_token_files(spark, str(tmp_path))) == to_multiset(
        [(1, 0, 1, (70_000).to_bytes(4, "little"))]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), byte_file, 2)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert token_ids(spark, empty_dir).collect() == []

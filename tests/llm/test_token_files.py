"""Token counts read from flat files equal those of the texts the files were made from."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from playpulse.llm.queries import count_document_tokens


def test_counts_equal_the_tokenizer(spark, data_root):
    base = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    wanted = {i: len(c.ids) for i, c in zip(texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False))}
    assert {r.doc_id: r.tokens for r in count_document_tokens(spark, base).collect()} == wanted

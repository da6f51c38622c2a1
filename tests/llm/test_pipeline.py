"""End-to-end tests that each pipeline stage consumes the previous stage's output. The test credential is fake."""

import collections

import numpy as np
import pytest

import corpus_pipeline
from platewise.llm.queries import BYTE_TOKENIZER
from platewise.llm.tokens import TOKEN_DTYPE, read_tokenizer
from platewise.storage import materialize
from tests.llm.corpus import generate_text


def test_packed_tokens_decode_to_cleaned_documents(spark, documents, tmp_path):
    clean_texts = [generate_text(seed, 400) for seed in range(8)]
    banner = "Accept our cookies"
    texts = [f"{banner}\n{text}" for text in clean_texts]
    texts += [
        "1234 5678",
        banner,
        f"{clean_texts[0]} and more",
        f"{generate_text(9, 50)} api_key: M4deUpValue99",
    ]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")

    tokens_by_doc = collections.defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).sort("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.tokens, TOKEN_DTYPE).tolist()
    decode = read_tokenizer(BYTE_TOKENIZER).decode
    expected = dict(enumerate(clean_texts)) | {
        11: f"{generate_text(9, 50)} api_key: <SECRET>"
    }
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
def test_cleaning_stages_preserve_schema(spark, odd_docs, is_empty):
    docs = materialize(odd_docs.limit(0) if is_empty else odd_docs)
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == odd_docs.dtypes
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert pack_stage(spark, docs, "").filter("start = 0").count() == docs.count()
    assert docs.isEmpty() == is_empty

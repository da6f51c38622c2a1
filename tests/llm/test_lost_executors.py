"""Tests that results remain correct when shuffle files are lost mid-run and their tasks are retried."""

import collections

import numpy as np

from platewise.llm.jaccard_join import cluster_by_jaccard
from platewise.llm.packing import pack_documents, explode_pieces
from platewise.llm.queries import BYTE_TOKENIZER
from platewise.llm.tokens import TOKEN_DTYPE, read_tokenizer
from platewise.storage import materialize
from tests.llm.corpus import build_expected_clusters, generate_text
from tests.support import assert_same_rows, run_with_shuffle_loss


def test_near_duplicate_links_and_clusters_are_correct_after_shuffle_loss(
    spark, documents
):
    originals = [generate_text(seed, 200) for seed in range(10)]
    docs = materialize(
        documents([*originals, *(f"{text} and more" for text in originals[:6])])
    )
    actual = run_with_shuffle_loss(spark, lambda: cluster_by_jaccard(docs))
    assert_same_rows(
        actual,
        build_expected_clusters(
            range(16), [(doc_id, doc_id + 10) for doc_id in range(6)]
        ),
    )


def test_tokens_are_packed_exactly_once_after_shuffle_loss(spark, documents):
    texts = [generate_text(seed, 5 + 7 * seed) for seed in range(60)]
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    docs = documents(texts).repartition(
        3 * spark.sparkContext.defaultParallelism, "doc_id"
    )
    pieces = run_with_shuffle_loss(
        spark, lambda: explode_pieces(pack_documents(docs, tokenizer, 256)).collect()
    )

    tokens_by_doc = collections.defaultdict(list)
    sequence_lengths = collections.Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.tokens, TOKEN_DTYPE).tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256

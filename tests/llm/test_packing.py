import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookwarden.llm import jobs
from bookwarden.llm.packing import pack_documents
from bookwarden.llm.tables import get_tokenizer_path
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, to_sorted_lines


def get_reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_concatenated_sequences_match_document_token_ids(documents, name):
    sequences = pack_documents(
        documents(EDGE_CASE_TEXTS), get_tokenizer_path(name), end_id=1, max_length=64
    ).collect()
    token_ids_by_doc = defaultdict(list)
    lengths_by_doc = defaultdict(list)
    for seq in sorted(sequences, key=lambda seq: seq.start):
        assert seq.start == len(token_ids_by_doc[seq.doc_id])
        token_ids_by_doc[seq.doc_id] += np.frombuffer(seq.token_ids, "<u4").tolist()
        lengths_by_doc[seq.doc_id].append(seq.length)
    for doc_id, ids in enumerate(get_reference_token_ids(name, EDGE_CASE_TEXTS)):
        assert token_ids_by_doc[doc_id] == ids
        assert lengths_by_doc[doc_id] == [64] * (len(ids) // 64) + [
            size for size in (32, 16, 8, 4, 2, 1) if len(ids) & size
        ]


def test_sample_packs_into_contiguous_length_buckets(spark, sample_book, sample_texts):
    expected = get_reference_token_ids("word_bpe_49k.json", sample_texts)
    sequences = sorted(
        jobs.packing_manifest(spark, sample_book).collect(),
        key=lambda seq: seq.sequence_id,
    )
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert [seq.length for seq in sequences] == sorted(
        (seq.length for seq in sequences), reverse=True
    )
    assert sum(seq.length for seq in sequences) == sum(map(len, expected))
    for seq in sequences:
        ids = np.array(expected[seq.doc_id], "<u4")
        assert (seq.doc_tokens, seq.offset) == (len(ids), 0)
        assert seq.ids_crc32 == zlib.crc32(
            ids[seq.start : seq.start + seq.length].tobytes()
        )


def test_packing_is_partition_independent_with_duplicates_null_ids_and_column_name_collisions(
    documents,
):
    docs = documents(["a b", "a b", None, "c"], [1, 1, None, 2]).withColumns(
        {"length": F.lit(0), "key": F.lit("")}
    )
    packed_df, coalesced_packed_df = (
        pack_documents(df, get_tokenizer_path("word_bpe_49k.json"), 1)
        for df in (docs, docs.coalesce(1))
    )
    assert to_multiset(packed_df) == to_multiset(coalesced_packed_df)
    assert to_sorted_lines(packed_df.select("doc_id", "start", "length")) == [
        "1|0|2",
        "1|0|2",
        "1|2|1",
        "1|2|1",
        "2|0|2",
        "|0|1",
    ]
    assert to_sorted_lines(packed_df.select("sequence_id")) == list("012345")


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(documents):
    assert pack_documents(
        documents([]), get_tokenizer_path("word_bpe_49k.json"), 1
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents([]), get_tokenizer_path("word_bpe_49k.json"), 1, max_length=100
        )

"""Test tree-concatenation BPE encoding against the tokenizers library, and round-trip decoding."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formtally.llm.bpe import decode, encode_documents, encode_texts
from formtally.llm.bpe_vocabulary import Vocabulary
from formtally.llm.queries import TOKENIZER_FILE, bpe_round_trip
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_edge_case_corpus,
    read_document_texts,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
VOCABULARY = Vocabulary((TOKENIZER_DIR / TOKENIZER_FILE).read_text(encoding="utf-8"))

FRAGMENTS = [
    *"a aa the ing 0 00 - = . ' 's 'll é 語 🏭 <| <|endoftext|>".split(),
    *" \n\t ",
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def generate_unsplit_texts():
    rng = random.Random(1)
    runs = [
        unit * 1501 for unit in ("a", "ab", "0", "-", "=", " ", "\n", "語", "🏭", "ÃÂ")
    ]
    return runs + [
        "".join(rng.choices(alphabet, k=4000))
        for alphabet in ("ACGT", "etaoinshr", "0123")
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40),
    st.integers(1, 30),
)
def test_encoding_matches_reference_for_any_leaf_size(fragments, leaf_chars):
    text = "".join(fragments)
    assert encode_texts(VOCABULARY, [text], leaf_chars).to_pylist() == [
        library_ids(text)
    ]


@pytest.mark.parametrize("leaf_chars", [37, 10_000])
def test_window_expansion_matches_reference_on_long_runs(leaf_chars):
    texts = generate_unsplit_texts()
    assert encode_texts(VOCABULARY, texts, leaf_chars).to_pylist() == list(
        map(library_ids, texts)
    )


def test_pre_tokenization_matches_reference_across_unicode():
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(characters), 8192):
        text = "".join(
            f"a{character}1" for character in characters[start : start + 8192]
        )
        expected = [
            text[a:b]
            for _, (a, b) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert VOCABULARY.split(text) == expected


def test_distributed_encoding_matches_reference_and_round_trips(cluster_like):
    texts = [
        *generate_edge_case_corpus(),
        *generate_unsplit_texts(),
        "<|endoftext|>" * 77,
    ]
    encoded_df = encode_documents(
        documents(cluster_like, texts), VOCABULARY, leaf_chars=200
    )
    rows = index_by_doc_id(encoded_df.withColumn("text", decode("ids", VOCABULARY)))
    assert rows == {
        doc_id: (doc_id, library_ids(text), text or "")
        for doc_id, text in enumerate(texts)
    }


def test_decoding_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(2)
    id_lists = [rng.choices(range(limit), k=30) for limit in [256, 50257] * 50] + [
        [],
        [50256],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None]], "ids array<int>"
    )
    decoded = [text for (text,) in ids_df.select(decode("ids", VOCABULARY)).collect()]
    assert decoded == [
        *(
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
            for ids in id_lists
        ),
        None,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary((TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8"))


def test_report_digests_match_reference(spark, medium_tables):
    expected = {}
    for doc_id, text in read_document_texts(medium_tables).items():
        ids = np.array(library_ids(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected[doc_id] = (doc_id, len(ids), *digests)
    assert index_by_doc_id(bpe_round_trip(spark, medium_tables)) == expected

"""Check token counts against the tokenizer libraries and verify that cached counts are reused."""

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm.token_counts import count_tokens
from tocsin.llm.tokenizer_files import TokenizerFile
from tocsin.sources.store import read_stored

TEXT_FRAGMENTS = [
    "a",
    "'s",
    "é",
    "7",
    "!",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1f",
    "日",
    "<|endoftext|>",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(name):
    tokenizer = TokenizerFile(get_tokenizer_path(name))
    reference_count = reference_token_counter(name)

    @settings(deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_counts_match(texts):
        sliced = pa.array(["before", *texts])[1:]
        assert list(tokenizer.count(sliced)) == list(map(reference_count, texts))

    assert_counts_match()


def test_each_distinct_text_is_encoded_once_per_tokenizer(any_session, tmp_path):
    def run(texts, name="byte_bpe_50k.json", **options):
        docs = with_conflicting_columns(documents(any_session, texts))
        rows = sorted_rows(
            count_tokens(docs, get_tokenizer_path(name), str(tmp_path), **options)
        )
        return rows, read_stored(any_session, str(tmp_path)).count()

    reference_count = reference_token_counter("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(1, 70_000)]
    expected = [
        (n, len((t or "").encode()), reference_count(t or ""), False)
        for n, t in enumerate(texts)
    ]
    assert run([]) == ([], 0)
    assert run(texts) == (expected, 9)
    assert run(["A", "new"], normalise=F.lower) == (
        [(0, 1, 1, True), (1, 3, 1, False)],
        10,
    )
    assert run(["a"], "piece_bpe_32k.model") == ([(0, 1, 1, False)], 11)

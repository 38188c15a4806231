"""Compare batched word splitting and tokenization with per-text reference results."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from missionlake.llm import tokenizing
from missionlake.llm.tokenizing import Encoder, resolve_vocabulary_path
from missionlake.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.texts import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [*"aB sé.,!'1|\n\t\r\x00\x1f\x85\xa0 \u3000\u0301Σ中"]
TEXT_FRAGMENTS += ["  ", "'s", "longerthaneight", "İ", "ǅ", "ʰ", "Жук", "<|endoftext|>"]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


@pytest.mark.parametrize(
    ("kind", "pattern"),
    [
        (NON_SPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non-space", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_words_match_regex_and_map_one_to_one_to_hashes(kind, pattern, texts):
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    words = Words(pa.array(["left out", *texts])[1:], kind)
    actual = words.spelled().to_pylist()
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes, strict=True)))
    )


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "with a space put first"],
)
def both(request):
    if request.param.endswith(".json"):
        tokenizer_json = Path(resolve_vocabulary_path(request.param)).read_text()
    else:
        config = json.loads(
            Path(resolve_vocabulary_path("byte_bpe_50k.json")).read_text()
        )
        config["pre_tokenizer"]["add_prefix_space"] = True
        tokenizer_json = json.dumps(config)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_CHUNKS", 50)
        yield Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_token_ids_match_full_text_tokenization(both, texts):
    encoder, tokenizer = both
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_path_is_enabled_and_matches_tokenizer_across_code_points(name):
    tokenizer_json = Path(resolve_vocabulary_path(name)).read_text()
    encoder = Encoder(tokenizer_json)
    text = "".join(f" {c}a{c}{c}\n{c}" for c in map(chr, range(0x600)))
    assert encoder.takes_shortcuts
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert encoder.encode(pa.array([text]), end_id=0)[0].tolist() == [*expected, 0]

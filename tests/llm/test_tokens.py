import json
import string
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareledger.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from fareledger.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000.,;:!?'<=\u0338\u0301aZéßİΣж1"]
FRAGMENTS += ["  ", "'s", "'LL", "word", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"]), max_size=30
).map("".join)


@cache
def encoders(name, **changes):
    config = json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    config["pre_tokenizer"].update(changes)
    return Encoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


def assert_same_ids(texts, encoder, tokenizer):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=5))
@example([*EDGE_CASE_TEXTS, generate_text(1, lang="de"), generate_text(2, lang="ru")])
@example(
    [" ".join(f"{letter} a{letter}{letter}b" for letter in map(chr, range(0x500)))]
)
def test_word_splitting_preserves_token_ids(name, texts):
    assert_same_ids(texts, *encoders(name))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
def test_delimiter_after_any_letter_preserves_token_ids(name):
    delimiters = [
        *string.punctuation,
        *string.whitespace,
        "12",
        "'s",
        "=\u0338",
        "<|endoftext|>",
    ]
    texts = [
        " ".join(f"a{letter}{delimiter}{letter}" for delimiter in delimiters)
        for letter in map(chr, range(0x500))
    ]
    assert_same_ids(texts, *encoders(name))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
def test_word_is_tokenized_once_regardless_of_trailing_delimiter(name):
    words = [
        f" {letter}{suffix}"
        for letter in string.ascii_lowercase
        for suffix in ("at", "é", "ж")
    ]
    delimiters = '.,!)*-"7'
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert_same_ids(
        [word + delimiter for word in words for delimiter in delimiters] + words,
        encoder,
        encoders(name)[1],
    )
    assert len(encoder._known_words) == len(words) + len(delimiters)


@pytest.mark.parametrize("added", [["c++", "mp3"], ["flacfile"]])
def test_added_tokens_are_matched_in_text_with_delimiters(added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(STORE_TOKENIZER))
    tokenizer.add_tokens(added)
    assert_same_ids(
        ["c++ plays MP3 (or a flacfile) but no mp4 files"],
        Encoder(tokenizer.to_str()),
        tokenizer,
    )


def test_utf8_decoding_does_not_cross_text_boundaries():
    # Synthetic corrupt input: the two UTF-8 bytes of an accented letter are split across two texts.
    texts, (encoder, tokenizer) = [b"caf\xc3", b"\xa9. More"], encoders(STORE_TOKENIZER)
    expected = [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder.encode(pa.array(texts), end_id=7)[0].tolist() == [
        *expected[0],
        7,
        *expected[1],
        7,
    ]


def test_context_dependent_tokenizer_encodes_unsplit_texts():
    assert_same_ids(
        [generate_text(1), *EDGE_CASE_TEXTS],
        *encoders(PACKING_TOKENIZER, add_prefix_space=True),
    )

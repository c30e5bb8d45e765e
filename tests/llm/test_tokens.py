"""Token ids equal those of the vocabulary's own tokenizer."""

from __future__ import annotations

import os

import pytest

from starweave.llm.tokens import Encoder, shared_encoder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_names_of_special_tokens_are_one_id():
    from tokenizers import Tokenizer
    own, plain = Encoder(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for text in ("<|endoftext|>", "one  <|endoftext|>  two\n", "a<|endoftext|><|endoftext|>'s", "<|endoftext", "<| endoftext |>"):
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_very_long_runs_are_encoded():
    from tokenizers import Tokenizer
    own, plain = Encoder(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for gap in (" " * 60_000, "\n" * 50_001, " \t \x85" * 20_000 + "\n"):
        for text in (f"a{gap}b", gap, f"{gap}'s", f"one{gap}", f"a{gap}<|endoftext|>{gap}{gap[:9]}é"):
            assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(own.encode("a" + " " * 1_500_000 + "b")) == 1_500_001


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_tasks_of_a_process_share_one_encoder():
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    assert shared_encoder(ranks) is shared_encoder(ranks)

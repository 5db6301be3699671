"""Counting the tokens of blocks of texts with a tokenizer's own library."""

import os
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from shelfsync.llm.tasks.blocks import offsets, split_words

TokenCounter = Callable[[list[str]], list[int]]

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 20_000


def tokenizers_counter(model: bytes) -> TokenCounter:
    # A task has one core, so the library must not start a thread for every core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = tokenizer.encode_batch_fast
    return lambda texts: [
        len(tokens) for tokens in encode(texts, add_special_tokens=False)
    ]


def sentencepiece_counter(model: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(processor.encode(text)) for text in texts]


COUNTER_FACTORIES = {
    "tokenizers": tokenizers_counter,
    "sentencepiece": sentencepiece_counter,
}


def count_whole(
    library: str, model: bytes, blocks: Iterator[pa.Array]
) -> Iterator[dict]:
    count = COUNTER_FACTORIES[library](model)
    for texts in blocks:
        yield {"n_tokens": count(texts.to_pylist())}


def count_by_word(
    library: str, model: bytes, blocks: Iterator[pa.Array]
) -> Iterator[dict]:
    """Add up the counts of the words, encoding those that a task has lately seen only once."""
    count = COUNTER_FACTORIES[library](model)
    known = {}
    for texts in blocks:
        words = split_words(texts)
        distinct = words.distinct.to_numpy(zero_copy_only=False)
        if len(known) > _WORD_CACHE_SIZE:
            known.clear()
        for new in batched(
            [word for word in distinct if word not in known], _WORDS_PER_CALL
        ):
            known.update(zip(new, count(list(new)), strict=True))
        per_word = np.fromiter(map(known.get, distinct), np.int64, len(distinct))
        yield {
            "n_tokens": np.diff(offsets(per_word[words.index])[offsets(words.per_text)])
        }

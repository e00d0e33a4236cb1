"""Encode text pieces as token ids with the ``tokenizers`` library, with low per-piece overhead.

The library spends most of each call on pre-tokenization and offset tracking. Plain words need
neither, so they are batched into one BPE model call, joined by a separator that is never merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridlake.llm.vocabularies import Vocabulary
from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WORDS_PER_CALL = 32
TEXTS_PER_BATCH = 1024
# Safe as a separator because the byte-level alphabet maps no byte to a space.
WORD_SEPARATOR = " "
# Model settings that require each word to be encoded separately.
PER_WORD_SETTINGS = ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")


class PieceEncoder:
    """Callable that encodes pieces as id lists, using the smallest dtype that also fits ``end_id``.

    Created once per job. Each task loads the tokenizer lazily.
    """

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        self._parting_id = max(vocabulary.tokenizer().get_vocab().values()) + 1
        self._id_type = np.min_scalar_type(max(end_id, self._parting_id))
        config = json.loads(vocabulary.definition)
        model = config["model"]
        is_plain_bpe = model.get("type") == "BPE" and not any(
            map(model.get, PER_WORD_SETTINGS)
        )
        self._joins_words = vocabulary.cuts_after_words and is_plain_bpe
        if self._joins_words:
            # Added tokens missing from the model vocab would be renumbered after the separator.
            model["vocab"] |= {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            model["vocab"][WORD_SEPARATOR] = self._parting_id
        self._vocabulary = vocabulary._replace(
            definition=json.dumps(config, ensure_ascii=False)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has a single core, so disable the library's thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._vocabulary.tokenizer()

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        if not self._joins_words:
            return self._encode(pieces)
        is_plain, words = self._vocabulary.plain_words(pieces)
        ids = pa.concat_arrays(
            [self._merge(words), self._encode(pieces.filter(~is_plain))]
        )
        positions = np.where(
            is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain)
        )
        return ids.take(positions - 1)

    def _encode(self, pieces: pa.Array) -> pa.ListArray:
        ids = _encode_texts(self._tokenizer, pieces.to_pylist())
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self._id_type)))

    def _merge(self, words: list[str]) -> pa.ListArray:
        texts = (
            WORD_SEPARATOR.join(batch) + WORD_SEPARATOR
            for batch in batched(words, WORDS_PER_CALL)
        )
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        ids = np.fromiter(
            chain.from_iterable(_encode_texts(bpe_tokenizer, texts)), self._id_type
        )
        is_separator = ids == self._parting_id
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids[~is_separator]
        )


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> Iterator[list[int]]:
    for batch in batched(texts, TEXTS_PER_BATCH):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield encoding.ids

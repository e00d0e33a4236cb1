"""Compute exact token counts, running BPE merges only where needed.

Before the job starts, each vocabulary string is tokenized once in isolation. Strings that produce
a single token always count as 1 when they occur as a pre-token. Vocabulary membership alone is not
enough, as some entries are unreachable by merges. Tasks count known single-token strings by lookup
and run BPE only on the remaining pre-tokens.

Each input row produces one output row, regardless of its id. Null and empty texts have 0 bytes and
0 tokens. No special tokens are added, and one that appears literally in a text counts as 1,
matching the ``tokenizers`` library.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridlake.llm.batches import Batches, map_texts
from gridlake.llm.vocabularies import Vocabulary
from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings, without end-of-word suffixes, that encode to one token."""
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    entries = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {entry.removesuffix(suffix) for entry in entries}
    return frozenset(text for text in candidates if len(model.tokenize(text)) == 1)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle."""
    single_token_strings = _get_single_token_strings(vocabulary)

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = make_piece_counter(vocabulary, single_token_strings)
        for batch, counts, bounds in vocabulary.map_pieces(batches, counter):
            prefix_sums = np.append(0, np.cumsum(counts.to_numpy()))
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            columns = [batch["doc_id"], n_bytes, np.diff(prefix_sums[bounds])]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    return map_texts(
        docs, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def make_piece_counter(
    vocabulary: Vocabulary, single_token_strings: frozenset[str]
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that counts tokens per text piece, skipping BPE for single-token strings."""
    tokenizer = vocabulary.tokenizer()
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    normalize = normalizer.normalize_str if normalizer is not None else str
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    added_token_forms = [(content, normalize(content)) for content in added_tokens]

    def count_subwords(text: str) -> int:
        return 1 if text in single_token_strings else len(model.tokenize(text))

    def count_piece_tokens(piece: str) -> int:
        normalized = normalize(piece)
        for raw_token, normalized_token in added_token_forms:
            if raw_token in piece or normalized_token in normalized:
                return len(tokenizer.encode(piece, add_special_tokens=False))
        pre_tokens = (
            pre_tokenizer.pre_tokenize_str(normalized)
            if pre_tokenizer is not None
            else [(normalized, None)]
        )
        return sum(count_subwords(text) for text, _ in pre_tokens)

    def compute_token_counts(pieces: pa.Array) -> pa.Array:
        is_plain, words = vocabulary.plain_words(pieces)
        counts = np.zeros(len(pieces), np.int64)
        counts[is_plain] = list(map(count_subwords, words))
        counts[~is_plain] = list(
            map(count_piece_tokens, pieces.filter(~is_plain).to_pylist())
        )
        return pa.array(counts)

    return compute_token_counts


@lru_cache(maxsize=4)
def _get_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    return find_single_token_strings(vocabulary.tokenizer())

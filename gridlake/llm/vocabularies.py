"""Load tokenizer files and split texts at guaranteed pre-token boundaries.

Most words in a corpus are repeats. Texts are therefore split into pieces, such as a word with its
leading space, and deduplicated so that each distinct piece is tokenized once per window of batches.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridlake.llm.batches import Batches, release_unused_memory
from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_BYTES = 32 * 1024**2
SENTENCE_PUNCTUATION = ".,;:!?"
# Latin and Cyrillic characters that are letters in every Unicode version and unchanged by NFC.
SMALL_LETTERS = "a-zß-öø-ÿа-я"
CAPITALS = "A-ZÀ-ÖØ-ÞА-Я"

# Split pattern for vocabularies with end-of-word markers. It drops all whitespace.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pre-tokenizers that split before whitespace or punctuation and encode words as byte symbols.
BYTE_LEVEL_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
WORD_SPLIT_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Normalizers that need no context across word boundaries.
LOWERCASE_NORMALIZER = {"type": "Lowercase"}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
LOCAL_NORMALIZERS = ({"type": "NFC"}, WHITESPACE_NORMALIZER, LOWERCASE_NORMALIZER)

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


class PieceBatch(NamedTuple):
    """A batch with one value per piece and each text's starting piece offset, plus the end offset."""

    batch: pa.RecordBatch
    values: pa.Array
    bounds: np.ndarray


class Vocabulary(NamedTuple):
    """A ``tokenizers`` definition, serialized with tasks so executors don't need the file.

    Results are exact for any definition. If its settings aren't known to split at word boundaries,
    each text is treated as a single piece, which is slower.
    """

    definition: str
    cuts_after_words: bool
    keeps_spaces: bool
    keeps_case: bool

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a file by its absolute path, or by name from ``folder`` or ``TOKENIZER_DIR``."""
        path = Path(name)
        if not path.is_absolute():
            path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        definition = path.read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        keeps_spaces = pre_tokenizers != WORD_SPLIT_PRE_TOKENIZERS
        keeps_case = LOWERCASE_NORMALIZER not in normalizers
        splits_at_word_boundaries = (
            pre_tokenizers in (BYTE_LEVEL_PRE_TOKENIZERS, WORD_SPLIT_PRE_TOKENIZERS)
            and all(step in LOCAL_NORMALIZERS for step in normalizers)
            and not (keeps_spaces and WHITESPACE_NORMALIZER in normalizers)
            and all(map(_is_atomic_token, config["added_tokens"]))
        )
        return cls(definition, splits_at_word_boundaries, keeps_spaces, keeps_case)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def map_pieces(
        self, batches: Batches, map_fn: Callable[[pa.Array], pa.Array]
    ) -> Iterator[PieceBatch]:
        """Map every piece to a value, calling ``map_fn`` once on each window's distinct pieces."""
        for window in _iter_batch_windows(batches):
            encoded_batches, offsets = self._cut_all(window)
            release_unused_memory()
            values = map_fn(encoded_batches[0].dictionary)
            for batch, encoded, batch_offsets in zip(
                window, encoded_batches, offsets, strict=True
            ):
                yield PieceBatch(batch, values.take(encoded.indices), batch_offsets)

    def plain_words(self, pieces: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Return a mask of pieces that are already single pre-tokens, and their byte symbols."""
        word_pattern = rf"\A ?[{SMALL_LETTERS}{CAPITALS * self.keeps_case}]+\z"
        matches = pc.match_substring_regex(pieces, word_pattern).to_numpy(
            zero_copy_only=False
        )
        is_plain = matches & self.cuts_after_words
        words = pc.ascii_ltrim(
            pieces.filter(is_plain), "" if self.keeps_spaces else " "
        )
        (joined,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), "\0"
        )
        symbols, _ = codecs.charmap_decode(joined.as_buffer(), "strict", BYTE_SYMBOLS)
        return is_plain, symbols.split(BYTE_SYMBOLS[0]) if symbols else []

    def _cut_all(
        self, window: list[pa.RecordBatch]
    ) -> tuple[list[pa.DictionaryArray], tuple]:
        pieces, offsets = zip(*(self._cut(batch["text"]) for batch in window))
        return pa.chunked_array(pieces).unify_dictionaries().chunks, offsets

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        texts = texts.cast(pa.string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_split = (
            _find_safe_split_points(data)
            if self.cuts_after_words
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        return pieces.dictionary_encode(), np.searchsorted(splits, offsets)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where a pre-token ends regardless of what follows."""
    is_split = np.zeros(len(data) + 1, bool)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_split[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    # All non-ASCII whitespace has these lead bytes, so never split after such characters.
    is_split[2:] &= data[:-1] != 0xC2
    is_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)

    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = np.logical_or.reduce(
        [data == byte for byte in SENTENCE_PUNCTUATION.encode()]
    )
    is_newline_split = is_split[:-1] & (data == ord("\n"))
    is_split[1:-1] |= (is_letter[:-1] & is_punctuation[1:]) | (
        is_newline_split[:-1] & is_letter[1:]
    )
    return is_split


def _iter_batch_windows(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    window, buffered_bytes = [], 0
    for batch in batches:
        window.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= WINDOW_BYTES:
            yield window
            window, buffered_bytes = [], 0
    if window:
        yield window


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    steps = component.get(sequence_key, [component]) if component else []
    return [{key: step[key] for key in step if key != "trim_offsets"} for step in steps]


def _is_atomic_token(added_token: dict) -> bool:
    """Check that an added token, such as ``<|end|>``, can't be split or mistaken for a plain word."""
    content = added_token["content"]
    has_delimiter = any(
        character.isspace() or character in SENTENCE_PUNCTUATION
        for character in content
    )
    depends_on_context = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return not (has_delimiter or depends_on_context or content.isalpha())

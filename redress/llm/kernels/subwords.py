"""Batch tokenization with a cache, so the tokenizer runs only once per distinct word."""

import json
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from redress.llm.kernels.arrays import lengths_to_offsets, concat_ranges, text_bytes
from redress.llm.kernels.memory import release_unused_memory

# The word cache is cleared once it exceeds this many token IDs.
MAX_REMEMBERED_IDS = 2_000_000
_WORDS_PER_CALL = 512
_LETTERS = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
_PUNCTUATION = bytes(32 < byte < 127 and not chr(byte).isalnum() for byte in range(256))


def token_byte_lengths(tokenizer_json: str) -> np.ndarray | None:
    """Return the byte length of each token by ID, or None if the tokenizer is not a plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(model.get(option) for option in unsupported_options)
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    byte_lengths[list(model["vocab"].values())] = [
        len(token) for token in model["vocab"]
    ]
    return byte_lengths


class Encoder:
    """Caching encoder whose IDs exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges across a space next to a visible character, or from a letter
    into punctuation. Texts are split at those points and the IDs of each piece are cached. Splitting
    is skipped for other tokenizers (``byte_lengths`` is None) and for texts with a special token.
    """

    def __init__(self, tokenizer_json: str, byte_lengths: np.ndarray | None) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Parsing the JSON frees many temporary allocations, so release that memory.
        release_unused_memory()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._widths = byte_lengths
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token IDs and each text's offsets."""
        bypass_cache = np.full(len(texts), self._widths is None)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            bypass_cache |= np.asarray(
                pc.match_substring_regex(texts, rf"\Q{token.content}\E")
            )
        if not bypass_cache.any():
            return self._encode_by_words(texts)
        ids_per_text = [
            (
                self._run([text.as_py()], False)
                if bypass
                else self._encode_by_words(pa.array([text]))[0]
            )
            for text, bypass in zip(texts, bypass_cache)
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _run(self, inputs: list, is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = text_bytes(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        ).dictionary_encode()
        cache_idx = self._number(words.dictionary)[words.indices.to_numpy()]
        starts = self._bounds[cache_idx]
        n_ids = self._bounds[cache_idx + 1] - starts
        ids = self._ids[concat_ranges(starts, n_ids)]
        return (
            ids,
            lengths_to_offsets(n_ids)[np.searchsorted(split_points, text_offsets)],
        )

    def _number(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses."""
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache_idx = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        (misses,) = (cache_idx < 0).nonzero()
        if len(misses):
            new_words = words[misses].tolist()
            batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
            ids = np.concatenate(
                [
                    self._run([new_words[i : i + _WORDS_PER_CALL]], True)
                    for i in batch_starts
                ]
            )
            word_ends = np.cumsum(pc.binary_length(distinct_words).to_numpy()[misses])
            id_ends = np.searchsorted(np.cumsum(self._widths[ids]), word_ends) + 1
            cache_idx[misses] = len(self._numbers) + np.arange(len(new_words))
            self._numbers.update(zip(new_words, cache_idx[misses].tolist()))
            self._bounds = np.concatenate([self._bounds, len(self._ids) + id_ends])
            self._ids = np.concatenate([self._ids, ids])
        return cache_idx


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    is_letter = np.frombuffer(raw.translate(_LETTERS), np.bool_)
    is_punctuation = np.frombuffer(raw.translate(_PUNCTUATION), np.bool_)
    is_visible = (data > 32) & (data < 127)
    is_split_point = np.zeros(len(data) + 1, np.bool_)
    is_split_point[1:-1] = is_letter[:-1] & is_punctuation[1:]
    is_split_point[1:-2] |= (data[1:-1] == ord(" ")) & (
        is_visible[:-2] | is_visible[2:]
    )
    # At a text's last byte the lookahead reads the next text, so it cannot show that a split is safe.
    is_split_point[text_offsets[text_offsets > 0] - 1] = False
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)

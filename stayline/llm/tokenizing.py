"""Batch encoding of text to token ids, using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stayline.llm.tasks import slice_by_weight, concat_ranges

# Size limit of the per-worker word cache, and target input size per tokenizer call.
CACHED_BYTES = 40 << 20
_BYTES_PER_CALL = 1 << 14

# Steps that process each word independently of context, and pre-tokenizers that drop whitespace.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class TextEncoder:
    """Encoder that calls the tokenizer once per text."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        ids_per_text = [
            self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        ids = np.concatenate([np.array(ids, np.uint32) for ids in ids_per_text])
        return ids, np.array([len(ids) for ids in ids_per_text])


class CachedWordEncoder(TextEncoder):
    """Encoder that caches token ids per word. Valid only if they never depend on context."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        cache_indices = self._entries(dict_encoded.dictionary)
        starts = (np.cumsum(self.lengths) - self.lengths)[cache_indices]
        word_indices = dict_encoded.indices.to_numpy()
        lengths = self.lengths[cache_indices][word_indices]
        ids = self.ids[concat_ranges(starts[word_indices], lengths)]
        self._forget_latest()
        return ids, np.diff(np.r_[0, np.cumsum(lengths)][word_lists.offsets.to_numpy()])

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached words, then return each word's cache index."""
        match_indices = (
            pc.index_in(self.words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids, lengths = [self.ids], [self.lengths]
        for chunk in slice_by_weight(
            pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
        ):
            words = new_words[chunk].to_pylist()
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))
            )
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(
            lengths, dtype=np.int32
        )
        return cache_indices

    def _forget_latest(self) -> None:
        """Evict the newest entries until the cache fits. Words first seen late tend to be rare."""
        while self.words.nbytes + self.ids.nbytes > CACHED_BYTES:
            num_retained = len(self.words) * 3 // 4
            self.words, self.lengths = (
                self.words[:num_retained],
                self.lengths[:num_retained],
            )
            self.ids = self.ids[: self.lengths.sum()]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> TextEncoder:
    """Return the fastest exact encoder for a tokenizer, cached per worker across tasks."""
    return (
        CachedWordEncoder
        if _supports_word_caching(json.loads(tokenizer_json))
        else TextEncoder
    )(tokenizer_json)


def _supports_word_caching(settings: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    normalizers = get_steps(settings.get("normalizer"), "normalizers")
    splitter, *remaining_steps = get_steps(
        settings.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    added_tokens = [token["content"] for token in settings.get("added_tokens", [])]
    return (
        splitter in _WORD_SPLITTERS
        and all(step in _WORD_LOCAL_STEPS for step in normalizers + remaining_steps)
        and all(content.split() == [content] for content in added_tokens)
        and not settings["model"].get("dropout")
    )

"""Tokenisation with public vocabulary files, which must be available at the same path on every executor.

Most words in a corpus repeat, so each worker caches token ids by word and calls the tokenizer only on cache
misses.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
import tokenizers

from refrange.llm.texts import NON_SPACE, Words

# Each cache entry takes about 35 bytes.
MAX_CACHED_WORDS = 1_000_000
# Pre-tokenisation pattern that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_LIST_TYPE = pa.list_(pa.int32())
# tiktoken's regex engine overflows its stack on very long words, so those are split here with the same pattern.
_MAX_MATCH_LENGTH = 4096
# Uncached words are tokenised in batches of this size, joined by a separator that does not occur in normal text.
_WORDS_AT_ONCE, _SEPARATOR = 256, "\x01"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


class Vocabulary:
    """Encodes words as token ids. ``is_byte`` flags the ids that represent a raw byte rather than characters."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], is_byte: list[bool]
    ) -> None:
        self.is_byte = np.array(is_byte)
        self._encode = encode
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise each word independently and return the flattened token ids and per-text offsets."""
        distinct_words, indices = words.spellings
        ids = self._ids_of(distinct_words).take(indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise whole texts and return the flattened token ids and per-text offsets."""
        if self._drops_white_space:
            return self.encode_words(Words(texts, NON_SPACE))
        # This tokenizer emits whitespace tokens, so words cannot be tokenised independently.
        ids = pa.array(self._encode(texts.to_pylist()), _ID_LIST_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    @cached_property
    def _drops_white_space(self) -> bool:
        first, second, with_whitespace = self._encode(
            ["it's", "(two)", " it's \t\r\n\v\f (two)\n"]
        )
        return with_whitespace == first + second

    @cached_property
    def _separator_ids(self) -> list[int]:
        return self._encode([_SEPARATOR])[0]

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Return each word's token ids, joining the words into one text if possible to amortise per-text overhead."""
        if self._drops_white_space and len(self._separator_ids) == 1:
            ids = np.array(
                self._encode([f" {_SEPARATOR} ".join([*words, ""])])[0], np.int32
            )
            ends = np.flatnonzero(ids == self._separator_ids[0])
            # The counts differ if a word contains the separator itself.
            if len(ends) == len(words):
                bounds = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
                return pa.ListArray.from_arrays(bounds, np.delete(ids, ends))
        return pa.array(self._encode(words), _ID_LIST_TYPE)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        words = misses.to_numpy(zero_copy_only=False).tolist()
        new_ids = (
            self._encode_together(words[i : i + _WORDS_AT_ONCE])
            for i in range(0, len(misses), _WORDS_AT_ONCE)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_indices)
        if len(self._words) > MAX_CACHED_WORDS:
            self._words, self._ids = distinct_words, ids
        return ids


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a Hugging Face tokenizers ``.json`` file, a SentencePiece ``.model`` or a ``.tiktoken`` ranks file."""
    loaders = {
        ".json": _from_tokenizers,
        ".model": _from_sentencepiece,
        ".tiktoken": _from_ranks,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(f"{path} should end in one of {', '.join(loaders)}.")
    return loaders[Path(path).suffix](path)


def _from_tokenizers(path: str) -> Vocabulary:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        return [
            enc.ids
            for batch in batches
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    byte_ids = {tokenizer.token_to_id(f"<0x{byte:02X}>") for byte in range(256)}
    return Vocabulary(
        encode, [token_id in byte_ids for token_id in range(tokenizer.get_vocab_size())]
    )


def _from_sentencepiece(path: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return Vocabulary(
        lambda words: model.encode(words, num_threads=1),
        model.is_byte(list(range(len(model)))),
    )


def _from_ranks(path: str) -> Vocabulary:
    @cache
    def load_encoding(pattern: str) -> tiktoken.Encoding:
        lines = (line.split() for line in Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    encoding = load_encoding(BYTE_LEVEL_PATTERN)
    byte_ids = {encoding.encode_single_token(bytes([byte])) for byte in range(128, 256)}

    def encode(word: str) -> list[int]:
        if len(word) <= _MAX_MATCH_LENGTH:
            return encoding.encode_ordinary(word)
        pieces = regex.findall(BYTE_LEVEL_PATTERN, word)
        return [
            token_id
            for piece in pieces
            for token_id in load_encoding("(?s).+").encode_ordinary(piece)
        ]

    is_byte = [token_id in byte_ids for token_id in range(encoding.n_vocab)]
    return Vocabulary(lambda words: [encode(" " + word) for word in words], is_byte)

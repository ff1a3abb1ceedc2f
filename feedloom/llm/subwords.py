"""Subword tokenisation with public vocabularies, encoding each distinct word once rather than every occurrence."""

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from feedloom.llm import arrays
from feedloom.llm.words import Words

# Approximate maximum number of words in a worker's token cache.
MAX_CACHED_WORDS = 800_000
# Pre-tokenisation regex for byte-level BPE rank files.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Exclusive upper bound of the Latin, Greek and Cyrillic code points, and common trailing punctuation.
_ALPHABETS_END = 0x530
_TRAILING_PUNCTUATION = '.,;:!?)"*%&$#'

# Maps a list of words to their concatenated token ids and the token count of each word.
EncodeFn = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from an absolute path or relative to `directory` (default: $TOKENIZER_DIR)."""
    path = Path(name)
    return (
        path
        if path.is_absolute()
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    ).read_bytes()


def _flatten_tokens(token_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    tokens, lengths = array("i"), array("q")
    for ids in token_lists:
        tokens.fromlist(ids)
        lengths.append(len(ids))
    return np.asarray(tokens), np.asarray(lengths)


class WordCache:
    """Bounded cache of per-word token ids for one or more encoders."""

    def __init__(self, encoders: Sequence[EncodeFn], capacity: int = MAX_CACHED_WORDS):
        self._encoders = encoders
        self._capacity = capacity
        self._slots: dict[str, int] = {}
        self._tokens = [np.zeros(0, np.int32) for _ in encoders]
        self._offsets = [np.zeros(1, np.int64) for _ in encoders]

    def encode(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the concatenated token ids and per-text offsets for each encoder."""
        self._make_room()
        slots = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))
        encoded = []
        for tokens, offsets in zip(self._tokens, self._offsets):
            word_tokens = (
                pa.LargeListArray.from_arrays(offsets, tokens)
                .take(slots)
                .take(words.ids)
            )
            encoded.append(
                (
                    word_tokens.values.to_numpy(),
                    word_tokens.offsets.to_numpy()[words.offsets],
                )
            )
        return encoded

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = words[slots < 0].tolist()
        next_slot = len(self._slots)
        if cache_misses:
            slots[slots < 0] = next_slot + np.arange(len(cache_misses))
            for index, encode in enumerate(self._encoders):
                tokens, lengths = encode(cache_misses)
                self._offsets[index] = np.append(
                    self._offsets[index], len(self._tokens[index]) + np.cumsum(lengths)
                )
                self._tokens[index] = np.append(self._tokens[index], tokens)
            self._slots.update(zip(cache_misses, count(next_slot)))
        return slots

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent words appear early. Long words fill it sooner."""
        while (
            len(self._slots) > self._capacity
            or len(self._tokens[0]) > 16 * self._capacity
        ):
            target_size = len(self._slots) // 2
            while len(self._slots) > target_size:
                self._slots.popitem()
            self._offsets = [offsets[: target_size + 1] for offsets in self._offsets]
            self._tokens = [
                tokens[: offsets[-1]]
                for tokens, offsets in zip(self._tokens, self._offsets)
            ]


class TextTokenizer:
    """Wraps a `tokenizers` JSON file. Ids match the library's whole-text encoding without added special tokens."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Vocabularies with an end-of-word suffix drop whitespace, so each word can be encoded independently.
        is_cacheable = (
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
            and self._tokenizer.pre_tokenizer
        )
        self._cache = (
            WordCache([_WordEncoder(self._tokenizer)]) if is_cacheable else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        if self._cache:
            return self._cache.encode(Words(texts))[0]
        encoded = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids, lengths = _flatten_tokens(encoding.ids for encoding in encoded)
        return ids, arrays.lengths_to_offsets(lengths)


class _WordEncoder:
    """Tokenises single words, with a fast path for the common case of letters plus optional trailing punctuation.

    The fast path calls the subword model directly, skipping the normaliser and pre-tokeniser, which cost
    four times as much. Their output for each letter is precomputed once.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            if match := re.fullmatch(
                r"a(\S+)a", " ".join(self._pre_tokens(f"a{letter}a"))
            ):
                self._spelling[ord(letter)] = match[1]
        punctuation = "".join(
            char
            for char in _TRAILING_PUNCTUATION
            if self._pre_tokens(f"a{char}") == ["a", char]
        )
        self._plain = re.compile(
            f"([ {''.join(map(chr, self._spelling))}]+)([ {re.escape(punctuation)}]{{0,4}})"
        ).fullmatch
        self._closing = lru_cache(4096)(self._in_full)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_tokens(map(self._encode, words))

    def _encode(self, word: str) -> list[int]:
        if match := self._plain(word):
            return [
                token.id for token in self._tokenize(match[1].translate(self._spelling))
            ] + self._closing(match[2])
        return self._in_full(word)

    def _in_full(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _pre_tokens(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        return [
            piece
            for piece, _ in splitter.pre_tokenize_str(
                normaliser.normalize_str(text) if normaliser else text
            )
        ]


class PieceVocabulary:
    """A SentencePiece model. `fallback` is a mask of its byte-fallback and unknown tokens."""

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.fallback = np.array(
            [
                self._model.is_byte(i) or self._model.is_unknown(i)
                for i in range(len(self._model))
            ]
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_tokens(self._model.encode(words, num_threads=1))


class RankVocabulary:
    """A byte-level BPE vocabulary from a tiktoken rank file. `fallback` flags tokens with partial UTF-8 characters."""

    def __init__(self, definition: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, definition.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.fallback = np.zeros(max(ranks.values()) + 1, bool)
        self.fallback[list(ranks.values())] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_tokens(
            self._encoding.encode_ordinary(f" {word}") for word in words
        )


def open_vocabulary(name: str, definition: bytes) -> PieceVocabulary | RankVocabulary:
    """Load a vocabulary with byte fallback, inferring the format from the file extension."""
    return {".model": PieceVocabulary, ".tiktoken": RankVocabulary}[Path(name).suffix](
        definition
    )

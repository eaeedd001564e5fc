"""Fast document tokenization that produces exactly the same ids as the `tokenizers` library.

Most tokenizers never emit a token that crosses a word or punctuation boundary. Texts are therefore split at
those boundaries, each distinct word is encoded once, and the ids are reassembled with Arrow. Other tokenizers
fall back to encoding full texts. Token ids are serialized as little-endian unsigned 32-bit integers.
"""

import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cardlens.llm.batching import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    iter_chunk_slices,
)
from cardlens.llm.tables import whole_text
from cardlens.llm.word_cache import WordCache
from cardlens.session import broadcast

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text encoded per batch. Larger batches have a lower proportion of distinct words.
ENCODE_BATCH_BYTES = 2**22

# Limits on the per-worker word cache and on the number of words passed to the tokenizer per call.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 48
MAX_CACHE_BYTES = 2**25
WORDS_PER_CALL = 4096

# Byte class lookup tables. The last one marks bytes that can start a UTF-8 whitespace or control character.
PUNCTUATION = '!"#$%&()*,-./:;=?@'
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Detects tokenizer settings that rule out per-word encoding, such as adding a prefix space to each text.
PROBE_TEXT = (
    " It's  one of the 12 3rd-rate\tcafés ,\n\nin New York.\nWe'll see (a) \n b!  "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class DocumentEncoder:
    """Encodes texts as token ids without adding special tokens, and appends `end_id` to each.

    Designed to be broadcast: the tokenizer definition is serialized with it, and workers reuse their word cache
    across tasks. With `encode_special_tokens`, special token strings within a text are encoded as ordinary text.
    """

    def __init__(self, path: str, end_id: int, encode_special_tokens: bool = False):
        self.definition = Path(path).read_text("utf-8")
        self.end_id = end_id
        self._plain_specials = encode_special_tokens
        self._loaded: Tokenizer | None = None
        self._remembered: WordCache | None = None
        self.largest_id = max(end_id, *self._tokenizer().get_vocab().values())
        self._by_word = self._treats_words_alone()

    def __getstate__(self) -> dict:
        return vars(self) | {"_loaded": None, "_remembered": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be non-null."""
        ids, offsets = self._encode(texts, self._by_word)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self.definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
            self._loaded.encode_special_tokens = self._plain_specials
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._loaded

    def _treats_words_alone(self) -> bool:
        pre_tokenizer = self._tokenizer().pre_tokenizer
        added_tokens = self._tokenizer().get_added_tokens_decoder().values()
        splits_at_boundaries = pre_tokenizer is not None and all(
            len(pre_tokenizer.pre_tokenize_str(f"a{char}b c")) == 4
            for char in PUNCTUATION
        )
        crosses_boundaries = any(
            token.lstrip
            or token.rstrip
            or set(token.content) & set(PUNCTUATION + " \n")
            for token in added_tokens
        )
        per_word_ids, full_text_ids = (
            self._encode(pa.array([PROBE_TEXT]), by_word)[0]
            for by_word in (True, False)
        )
        return (
            splits_at_boundaries
            and not crosses_boundaries
            and np.array_equal(per_word_ids, full_text_ids)
        )

    def _encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = (
            _word_start_mask(data) if by_word else np.zeros(len(data) + 1, bool)
        )
        # Trailing whitespace must not be treated as the start of the next text's first word.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids, offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._remembered is None:
            self._remembered = WordCache(MAX_CACHED_WORDS, MAX_CACHE_BYTES)
        cached_ids = self._remembered.get(words)
        uncached_words = words.filter(cached_ids.is_null())
        new_ids = self._library_ids(uncached_words)
        is_cacheable = pc.less_equal(
            pc.binary_length(uncached_words), MAX_CACHED_WORD_BYTES
        )
        self._remembered.add(
            uncached_words.filter(is_cacheable), new_ids.filter(is_cacheable)
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _library_ids(self, words: pa.Array) -> pa.Array:
        encoded_batches = [pa.array([], pa.large_binary())]
        for start in range(0, len(words), WORDS_PER_CALL):
            texts = [
                word.decode()
                for word in words.slice(start, WORDS_PER_CALL).to_numpy(
                    zero_copy_only=False
                )
            ]
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer().encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            offsets = (
                lengths_to_offsets(list(map(len, id_lists))) * TOKEN_ID_DTYPE.itemsize
            )
            encoded_batches.append(
                from_byte_buffer(
                    np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), offsets
                )
            )
        return pa.concat_arrays(encoded_batches)


def with_token_ids(docs: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Add a binary `ids` column with the token ids of the full `text`. A null text is treated as empty."""
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, ENCODE_BATCH_BYTES):
                ids, offsets = broadcast_encoder.value.encode(texts[chunk_slice])
                yield from_byte_buffer(ids, offsets * TOKEN_ID_DTYPE.itemsize).cast(
                    pa.binary()
                )

    return docs.withColumn("ids", encode(whole_text()))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the last space or newline before each word, and punctuation that follows a letter."""
    is_start = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
    candidates = data[positions]
    precedes_word = (
        (candidates == ord(" ")) | (candidates == ord("\n"))
    ) & ~IS_WHITESPACE_LEAD_BYTE[data[positions + 1]]
    is_start[positions] = precedes_word | (
        IS_PUNCTUATION[candidates] & IS_LETTER[data[positions - 1]]
    )
    return is_start

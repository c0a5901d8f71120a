"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldwright.llm.texts import (
    dictionary_encode_words,
    sliding_uint64_windows,
    splitmix64,
    iter_row_slices,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Size limit of the word cache: about 100 MB per Python worker.
REMEMBERED_BYTES = 100 * 2**20

# Bytes of text per batch. The library uses on the order of 100 bytes per token while encoding.
ENCODE_BATCH_SIZE = 16 * 2**10

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLOT_BITS = 23
_PROBE_TEXT = (
    " One  Word's end,\tand\n\n42 (more) \r\nété! straße x# y* z$ q% r& so? No. a; b: I"
)
_LOWERCASE_LETTERS = "".join(filter(str.islower, map(chr, range(256))))

_SPACE, _SMALL, _CAPITAL, _MARK = range(1, 5)
_BYTE_CLASS_TABLE = bytes(
    _SPACE * byte.isspace()
    + _SMALL * byte.islower()
    + _CAPITAL * byte.isupper()
    + _MARK * (byte in b"!#$%&*,.:;?")
    for byte in map(int.to_bytes, range(256))
)


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off trailing punctuation to get fewer distinct words."""
    padded = pc.binary_join_element_wise("", texts, " ")
    offsets = np.cumsum([0, *pc.binary_length(padded).to_numpy()])
    raw_bytes = padded.buffers()[2][: offsets[-1]].to_pybytes()
    data = np.frombuffer(raw_bytes, np.uint8).copy()
    byte_classes = np.frombuffer(raw_bytes.translate(_BYTE_CLASS_TABLE), np.uint8)
    is_initial_capital = (
        (byte_classes[:-2] == _SPACE)
        & (byte_classes[1:-1] == _CAPITAL)
        & (byte_classes[2:] == _SMALL)
    )
    data[1 + np.flatnonzero(is_initial_capital)] += ord("a") - ord("A")
    punctuation_indices = 1 + np.flatnonzero(
        (byte_classes[:-1] == _SMALL) & (byte_classes[1:] == _MARK)
    )
    new_offsets = (offsets + np.searchsorted(punctuation_indices, offsets)).astype(
        np.int32
    )
    buffers = map(
        pa.py_buffer, (new_offsets, np.insert(data, punctuation_indices, ord(" ")))
    )
    return pa.StringArray.from_buffers(len(texts), *buffers)


class _WordTokenCache:
    """Hash-indexed cache of token ids per word. Lookups compare words to detect collisions."""

    def __init__(self):
        self._words = pa.array([""])
        self._ids = pa.array([[]], _TOKEN_IDS_TYPE)
        self._entries = np.zeros(2**_SLOT_BITS, np.int32)

    @staticmethod
    def _slots(words: pa.Array) -> np.ndarray:
        lengths = pc.binary_length(words).to_numpy().astype(np.uint64)
        starts = np.cumsum(lengths) - lengths
        widths = np.minimum(lengths, 8)
        windows = sliding_uint64_windows(words.buffers()[2].to_pybytes() + b" ")
        head, tail = (
            windows[offsets] << (64 - 8 * widths)
            for offsets in (starts, starts + lengths - widths)
        )
        return splitmix64(splitmix64(head + lengths) ^ tail) >> (64 - _SLOT_BITS)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return token ids for the given distinct words, calling ``encode`` on cache misses."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            keep_count = len(self._words) // 2 + 1
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
            self._entries[self._entries >= keep_count] = 0
        slots = self._slots(words)
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._entries[slots[misses]] = entries[misses]
        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, encode(new_words)])
        return self._ids.take(entries)


class TextEncoder:
    """Encodes texts using a tokenizer's JSON definition, without adding special tokens.

    If the tokenizer folds case, drops whitespace and splits off punctuation, a text's token ids are
    the concatenation of its words' ids. Each distinct word is then encoded once and cached, and
    words of only lowercase letters, which need no normalisation or splitting, go directly to the
    tokenizer's model. This is many times faster and produces the same ids. Tokenizers that fail a
    probe for these properties fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordTokenCache()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._spelling = {
            ord(letter): "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
            for letter in (_LOWERCASE_LETTERS if pre_tokenizer else "")
        }
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._word_by_word(probe).equals(self._whole(probe))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            encoding.ids
            for row_slice in iter_row_slices(texts, ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        lowercase_mask = np.asarray(
            pc.match_substring_regex(words, f"^[{_LOWERCASE_LETTERS}]+$")
        ).tolist()
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word, is_lowercase in zip(np.asarray(words), lowercase_mask):
            if is_lowercase:
                ids += [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, codes, text_offsets = dictionary_encode_words(
            _normalize_texts(texts.cast(pa.string()))
        )
        ids_per_word = self._memory.ids_of(words, self._new_words).take(codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        return self._word_by_word(texts) if self._by_word else self._whole(texts)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer definition and return a getter for the worker-local encoder.

    Executors do not need access to the file. Workers retain broadcast values across tasks, so the
    encoder's word cache is reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_worker_encoder

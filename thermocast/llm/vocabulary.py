"""Broadcast a pretrained tokenizer to the executors and apply it to Arrow arrays."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.batches import (
    TRAILING_PUNCTUATION,
    WHITE_SPACE,
    WordBatch,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Tokenizer library for each file extension.
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# The tokenizer file is broadcast, so its size is capped.
MAX_FILE_BYTES = 64 * 2**20

# A worker clears its token id cache once it exceeds this many words.
MAX_CACHED_WORDS = 1_500_000

# Tokenizer steps that never cross a word boundary, as serialized in tokenizer files.
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_ENCODE_BATCH_SIZE = 1024

Encoder = Callable[[pa.Array], pa.LargeListArray]


class Vocabulary:
    """A tokenizer loaded from a path, or from a file name in ``$TOKENIZER_DIR``.

    Texts are encoded without truncation, padding or special tokens such as BOS and EOS.
    """

    def __init__(self, spark: SparkSession, tokenizer: str = DEFAULT_TOKENIZER):
        path = (
            Path(tokenizer)
            if os.path.dirname(tokenizer)
            else Path(os.environ["TOKENIZER_DIR"], tokenizer)
        )
        if path.suffix not in LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(LIBRARIES)}, unlike {path.name}"
            )
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path.name} is larger than {MAX_FILE_BYTES} bytes")
        model = path.read_bytes()
        self.library = LIBRARIES[path.suffix]
        self.digest = hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + model
        ).hexdigest()
        self.is_word_local = self.library == "tokenizers" and _is_word_local(
            json.loads(model)
        )
        self._shipped = spark.sparkContext.broadcast({"model": model})

    def normalized(self, text: Column) -> Column:
        """Collapse and trim whitespace if this tokenizer is known to ignore the difference."""
        if not self.is_word_local:
            return text
        return F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))

    def encode(
        self, texts: pa.Array, word_batch: WordBatch | None = None
    ) -> pa.LargeListArray:
        """Return each text's token ids. Call inside tasks, passing the ``split_words`` result if already computed."""
        # Python workers reuse broadcast values across tasks, so the encoder is cached there.
        state = self._shipped.value
        if "encoder" not in state:
            model = state["model"]
            state["encoder"] = (
                _CachingWordEncoder(model)
                if self.is_word_local
                else _build_text_encoder(self.library, model)
            )
        return state["encoder"](
            (word_batch or split_words(texts)) if self.is_word_local else texts
        )


def _is_word_local(config: dict) -> bool:
    """Return whether encoding each word from ``split_words`` is guaranteed to match encoding the whole text.

    Words of ASCII letters must also reach the tokenizer's model unchanged, except for case.
    """

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def breaks_word_locality(added_token: dict) -> bool:
        content = added_token["content"]
        return (
            added_token["single_word"]
            or content.isalpha()
            or bool(set(content) & set(WHITE_SPACE + TRAILING_PUNCTUATION))
        )

    pre_tokenizers = get_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in get_steps(config.get("normalizer"), "normalizers")
        )
        and pre_tokenizers[:1] == [_WORD_SPLITTER]
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and not config["model"].get("dropout")
        and not any(map(breaks_word_locality, config.get("added_tokens") or []))
    )


def _load_tokenizer(model: bytes) -> tokenizers.Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: tokenizers.Tokenizer, texts: pa.Array
) -> Iterator[list[int]]:
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = _to_string_list(texts[start : start + _ENCODE_BATCH_SIZE])
        yield from (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _build_text_encoder(library: str, model: bytes) -> Encoder:
    """Build an encoder that passes whole texts to the tokenizer library."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: pa.array(
            processor.encode(_to_string_list(texts), num_threads=1), _TOKEN_IDS_TYPE
        )
    tokenizer = _load_tokenizer(model)
    return lambda texts: pa.array(_encode_texts(tokenizer, texts), _TOKEN_IDS_TYPE)


class _CachingWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, model: bytes):
        self._tokenizer = _load_tokenizer(model)
        normalizer = self._tokenizer.normalizer
        self._folds_case = (
            normalizer is not None and normalizer.normalize_str("A") == "a"
        )
        self._forget()

    def _encode(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words. Those of ASCII letters skip preprocessing, which costs twice the model step to no effect."""
        is_ascii_alpha = pc.ascii_is_alpha(words)
        tokenize = self._tokenizer.model.tokenize
        fallback_ids = _encode_texts(
            self._tokenizer, words.filter(pc.invert(is_ascii_alpha))
        )
        inputs = zip(
            _to_string_list(pc.ascii_lower(words) if self._folds_case else words),
            np.asarray(is_ascii_alpha).tolist(),
        )
        ids = (
            [token.id for token in tokenize(word)] if is_alpha else next(fallback_ids)
            for word, is_alpha in inputs
        )
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.LargeListArray:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        # Build the hash table on the small batch and probe it with the cached words, to avoid rebuilding a large one.
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = distinct_words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def __call__(self, word_batch: WordBatch) -> pa.LargeListArray:
        ids = self._look_up(word_batch.words.dictionary).take(word_batch.words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(word_batch.offsets), ids.values
        )

"""Batch encoding of texts to token ids with the `tokenizers` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.batches import sizes_to_offsets
from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 128
_TEXTS_PER_CHUNK = 256
_WORD_WITH_PUNCTUATION_PATTERN = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=>?@|]+)$"


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer lowercases, drops whitespace and splits punctuation from words."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    sample = tokenizer.normalizer.normalize_str("Two  Words,\nand\tone?!")
    pre_tokens = [
        token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(sample)
    ]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return pre_tokens == ["two", "words", ",", "and", "one", "?!"] and all(
        t.special for t in added_tokens
    )


def _encode_batch(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    ids = [np.zeros(0, TOKEN_ID_DTYPE)]
    sizes = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[start : start + _WORDS_PER_CALL]
        joined = " ".join(chunk.to_numpy(zero_copy_only=False))
        encoded = tokenizer.encode(joined, add_special_tokens=False)
        word_starts = sizes_to_offsets(pc.utf8_length(chunk).to_numpy() + 1)
        ids.append(np.array(encoded.ids, TOKEN_ID_DTYPE))
        sizes.append(
            np.diff(
                np.searchsorted([offset for offset, _ in encoded.offsets], word_starts)
            )
        )
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.concatenate(sizes)), np.concatenate(ids)
    )


def _encode_fragments(tokenizer: Tokenizer, fragments: pa.Array) -> pa.LargeListArray:
    """Encode fragments. Those with only a-z skip normalisation, which dominates the cost."""
    if hasattr(tokenizer.model, "_resize_cache"):
        # Disable the cache: distinct words never hit it, and it outlives the model in a reused worker.
        tokenizer.model._resize_cache(0)
    ascii_tokenizer = Tokenizer(tokenizer.model)
    ascii_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    is_ascii_alpha = pc.ascii_is_alpha(fragments).to_numpy(zero_copy_only=False)
    ids = _encode_batch(
        ascii_tokenizer, fragments.filter(is_ascii_alpha)
    ), _encode_batch(tokenizer, fragments.filter(~is_ascii_alpha))
    return pa.concat_arrays(ids).take(
        np.argsort(np.argsort(~is_ascii_alpha, kind="stable"))
    )


def _concat_token_ids(
    dictionary_ids: pa.LargeListArray, dict_array: pa.DictionaryArray, offsets: pa.Array
):
    """Look up the token ids of each `dict_array` element and concatenate them per `offsets` range."""
    element_ids = dictionary_ids.take(dict_array.indices)
    return pa.LargeListArray.from_arrays(
        element_ids.offsets.take(offsets), element_ids.values
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    parts = pc.split_pattern(
        pc.replace_substring_regex(words, _WORD_WITH_PUNCTUATION_PATTERN, r"\1 \2"), " "
    )
    cased = parts.flatten()
    fragments = pc.if_else(
        pc.utf8_is_alpha(cased), pc.ascii_lower(cased), cased
    ).dictionary_encode()
    return _concat_token_ids(
        _encode_fragments(tokenizer, fragments.dictionary), fragments, parts.offsets
    )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    """Encode texts word by word, in chunks so that Arrow never grows a large buffer by doubling."""
    chunk_starts = range(0, len(texts), _TEXTS_PER_CHUNK)
    word_lists = [
        pc.ascii_split_whitespace(texts.slice(start, _TEXTS_PER_CHUNK))
        for start in chunk_starts
    ]
    offsets = [pa.array(chunk.offsets.to_numpy().copy()) for chunk in word_lists]
    dict_chunks = (
        pa.chunked_array([chunk.flatten() for chunk in word_lists])
        .dictionary_encode()
        .chunks
    )
    del word_lists
    word_ids = _encode_words(tokenizer, dict_chunks[-1].dictionary)
    return pa.concat_arrays(
        [
            _concat_token_ids(word_ids, *chunk)
            for chunk in zip(dict_chunks, offsets, strict=True)
        ]
    )


def encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and each text's offsets into it. Nulls count as empty.

    If the tokenizer supports word-level encoding, each distinct word in the batch is encoded once.
    """
    texts = texts.fill_null("")
    if _supports_word_level_encoding(tokenizer):
        ids = _encode_by_word(tokenizer, texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()
    encodings = (
        tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
    )
    ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return np.concatenate(ids), sizes_to_offsets([len(text_ids) for text_ids in ids])

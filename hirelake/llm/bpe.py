"""Byte-pair encoding (BPE) and decoding of text.

Each task splits its texts into chunks at spaces, deduplicates the chunks, encodes their words by speculation and
verification (see ``merges``), and reassembles each text's tokens from those of its chunks.

Tokenizer files use the JSON format of the ``tokenizers`` library. Its normaliser and pre-tokenizer are reused so that
Unicode is handled as the file specifies. Its encoder and decoder are not used.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from hirelake.llm.batches import map_values, get_bytes_and_offsets
from hirelake.llm.columns import text_or_empty
from hirelake.llm.merges import MergeTable

# Each distinct word is encoded once per slice of this size.
_SLICE_BYTES = 3 << 20

# Fast path: most chunks are a space plus lowercase Latin letters, and can skip normalisation and pre-tokenization.
_PLAIN_WORD = "^ [a-zß-öø-ÿ]+$"
_PLAIN_EXAMPLE = " straßencafé"


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _flatten_steps(component: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokenizer config into a list of individual steps."""
    if component and component["type"] == "Sequence":
        return [
            step
            for child in component.get("normalizers") or component["pretokenizers"]
            for step in _flatten_steps(child)
        ]
    return [component] if component else []


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizers = _flatten_steps(spec["pre_tokenizer"])
    normalizers = {step["type"] for step in _flatten_steps(spec["normalizer"])}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"only BPE models without {', '.join(unsupported_options)} are supported"
        )
    base_tokens = {
        char + suffix
        for char in _byte_alphabet()
        for suffix in ("", model.get("end_of_word_suffix") or "")
    }
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or not base_tokens <= model["vocab"].keys()
    ):
        raise ValueError("only byte-level vocabularies are supported")
    if not normalizers <= {"NFC", "NFD", "Lowercase", "Replace"}:
        raise ValueError(
            f"not all of the normalizers {sorted(normalizers)} are supported"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
    for token in spec["added_tokens"]:
        is_context_dependent = (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and normalizers)
        )
        if is_context_dependent or " " in token["content"]:
            raise ValueError(
                f"the added token {token['content']!r} must match literally and hold no space"
            )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently encodable chunks, and return them with each text's offset into the chunks.

    Splits occur before a space only when the preceding character is known not to be whitespace: visible ASCII, or
    U+00C0 to U+07FF.
    """
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[offsets] = boundaries[
        spaces[
            (prev_byte > 0x20) & (prev_byte < 0x7F)
            | (lead_byte >= 0xC3) & (lead_byte < 0xE0)
        ]
    ] = True
    boundaries = np.flatnonzero(boundaries)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _spellings(spec: dict) -> pa.Array:
    """Build the lookup array from token id to decoded bytes."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    vocabulary = spec["model"]["vocab"].items()
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, text)) if spec["decoder"] else text.encode()
        )
        for text, token_id in vocabulary
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )


class BpeTokenizer:
    """A byte-level BPE tokenizer for Arrow arrays of whole texts. Words must not span a space boundary.

    Words are represented in the byte alphabet. Each added token is a single placeholder character outside that alphabet.
    """

    def __init__(self, path: str | Path) -> None:
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        _check_supported(spec)
        self._spellings = _spellings(spec)
        self._separator = b"" if spec["decoder"] else b" "

        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(merges, len(self._spellings))

        added_tokens = dict(enumerate(spec["added_tokens"], 512))
        self._added_letters = {
            token["content"]: chr(code_point)
            for code_point, token in added_tokens.items()
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(self._added_letters, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")
        self._letter_ids = np.zeros((512 + len(added_tokens), 2), np.int64)
        for char in _byte_alphabet():
            self._letter_ids[ord(char)] = vocab[char], vocab[char + word_suffix]
        for code_point, token in added_tokens.items():
            self._letter_ids[code_point] = token["id"]

        hf_tokenizer = Tokenizer.from_str(spec_json)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        example = "".join(_byte_alphabet()[byte] for byte in _PLAIN_EXAMPLE.encode())
        self._plain_start = {(example,): 0, (example[1:],): 1}.get(
            tuple(self._words(_PLAIN_EXAMPLE))
        )

    def _words(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added_pattern.split(chunk)):
            if i % 2:
                words.append(self._added_letters[part])
            elif part:
                part = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words

    def _token_lists(
        self,
        code_points: np.ndarray,
        word_lengths: np.ndarray,
        words_per_list: np.ndarray,
    ) -> pa.Array:
        """Encode words, given as a flat array of code points, into lists of token ids."""
        char_ids = self._letter_ids[code_points, 0]
        word_ends = np.cumsum(word_lengths)
        char_ids[word_ends - 1] = self._letter_ids[code_points[word_ends - 1], 1]
        encoding = self._table.encode(char_ids, word_lengths)
        char_offsets = np.append(0, word_ends)[np.append(0, np.cumsum(words_per_list))]
        offsets = np.searchsorted(np.flatnonzero(encoding >= 0), char_offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), encoding[encoding >= 0].astype(np.int32)
        )

    def _encode_plain(self, chunks: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(
            pc.utf8_slice_codeunits(chunks, self._plain_start or 0)
        )
        code_points = np.array(list(map(ord, _byte_alphabet())))[data]
        return self._token_lists(
            code_points, np.diff(offsets), np.ones(len(chunks), int)
        )

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        words = []
        word_counts = np.zeros(len(chunks), int)
        for i, chunk in enumerate(chunks.to_numpy(False)):
            words += (chunk_words := self._words(chunk))
            word_counts[i] = len(chunk_words)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        return self._token_lists(
            code_points, np.fromiter(map(len, words), int), word_counts
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        distinct_chunks = chunks.dictionary
        is_plain = np.array(pc.match_substring_regex(distinct_chunks, _PLAIN_WORD)) & (
            self._plain_start is not None
        )
        encoded = self._encode_plain(
            distinct_chunks.filter(is_plain)
        ), self._encode_any(distinct_chunks.filter(~is_plain))
        encoded_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        tokens = pa.concat_arrays(encoded).take(encoded_indices[chunks.indices])
        return pa.ListArray.from_arrays(
            tokens.offsets.take(chunk_offsets), tokens.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. If the tokenizer file has no decoder, tokens are joined by spaces."""
        tokens = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(tokens, 0), pc.less(tokens, len(self._spellings))
        )
        token_bytes = self._spellings.take(pc.if_else(in_range, tokens, None))
        offsets = np.cumsum([0, *ids.value_lengths().to_numpy()])
        if token_bytes.null_count:
            offsets = np.cumsum(np.append(0, token_bytes.is_valid()))[offsets]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_bytes.drop_null()
        )
        texts = pc.binary_join(token_lists, self._separator).to_numpy(False)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_texts(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's id and ``token_ids``, without a shuffle. ``round_trip`` also adds the ``decoded`` text.

    No special tokens are inserted, but any that appear literally in a text are encoded as their ids. A null or empty
    text yields no tokens. Texts and words may be of any length. Ids are passed through even if null or duplicated,
    and other columns are ignored. Empty input gives an empty result.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if round_trip else [ids]

    result_ddl = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return map_values(
        docs, [id_column], text_or_empty(text_column), encode, result_ddl, _SLICE_BYTES
    )


def decode_tokens(
    df: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Return each row's id and the ``decoded`` text of its tokens, including special tokens.

    A null or empty list gives an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokens = coalesce(col(tokens_column), array())
    return map_values(
        df, [id_column], tokens, lambda ids: [tokenizer.decode(ids)], "decoded string"
    )

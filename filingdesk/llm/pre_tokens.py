"""Tokenizer wrappers that expose pre-tokenization and token counting as separate steps.

Both classes reject tokenizer files whose token counts are not additive across pre-tokens.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filingdesk.llm.words import Words, split_at_boundaries, index_words

# Serialized protobuf "normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}".
# Appending it to a model overrides those two fields.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
# Sentinel for any added token. This is safe because real pre-tokens are never empty.
_ADDED_TOKEN = ""


class SentencePieceModel:
    """Wrapper for a SentencePiece ``.model`` file with byte fallback."""

    def __init__(self, content: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=content)
        if not self._whole.is_byte(self._whole.piece_to_id("<0x00>")):
            raise ValueError(
                "the counts of a model without byte fallback do not add up"
            )
        self._inner = SentencePieceProcessor(
            model_proto=content + _PRESERVE_WHITESPACE_SPEC
        )
        # Only split between bytes that are never adjacent within a piece or a UTF-8 character.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece_id in range(self._whole.get_piece_size()):
            if not (self._whole.is_byte(piece_id) or self._whole.is_control(piece_id)):
                for byte_pair in pairwise(self._whole.id_to_piece(piece_id).encode()):
                    self._may_cut[byte_pair] = False

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Normalize each text and split it into pre-tokens."""
        normalized = [
            self._whole.normalize(text).encode() for text in texts.to_pylist()
        ]
        return split_at_boundaries(normalized, self._may_cut)

    def count(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""
        return len(self._inner.encode(pre_token))


class JsonModel:
    """Wrapper for a Hugging Face tokenizers ``.json`` file. An added token counts as one token."""

    def __init__(self, content: bytes) -> None:
        tokenizer = Tokenizer.from_buffer(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        if (
            self._splitter is None
            or b'"prepend_scheme":"first"' in self._splitter.__getstate__()
        ):
            raise ValueError(
                "the tokenizer must cut all parts of a text into pre-tokens alike"
            )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        for token in added_tokens:
            is_normalized = token.normalized and self._normalizer is not None
            if is_normalized or token.single_word or token.lstrip or token.rstrip:
                raise ValueError(
                    f"the added token {token.content} must match just as it is spelt"
                )
        literals = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, literals)) or "(?!)")

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Normalize each text and split it into pre-tokens, listing its added tokens first."""
        token_lists = pa.array(
            map(self._cut, texts.to_pylist()), pa.list_(pa.large_string())
        )
        return index_words(
            token_lists.flatten(), pc.list_parent_indices(token_lists).to_numpy()
        )

    def count(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""
        return 1 if pre_token == _ADDED_TOKEN else len(self._model.tokenize(pre_token))

    def _cut(self, text: str) -> list[str]:
        parts = self._added.split(text)
        pre_tokens = [_ADDED_TOKEN] * (len(parts) - 1)
        if self._normalizer is not None:
            parts = map(self._normalizer.normalize_str, parts)
        for part in filter(None, parts):
            pre_tokens += [
                pre_token for pre_token, _ in self._splitter.pre_tokenize_str(part)
            ]
        return pre_tokens

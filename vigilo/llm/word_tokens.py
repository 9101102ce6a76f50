"""Fast token ids for byte-level BPE files whose tokens never span words.

The vocabulary and merges of the `tokenizers` file are given to `tiktoken`, which gets each distinct word of a column
once. Texts with characters that the libraries treat differently go to `tokenizers` itself, so the ids are its own.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

END = "\0"  # stands for the file's end-of-word suffix
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")  # how the file splits words
ODD = r"[\x00\x1c-\x1fΣİ]|<\|"  # separators for one library alone, letters of more than one lower case, special tokens


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level files write printable bytes as themselves and the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _with_ends(word: str) -> str:
    """The word with the end mark after each of its pieces; most words are letters and at most one other character."""
    if word.isalpha():
        return word + END
    if word[:-1].isalpha():
        return f"{word[:-1]}{END}{word[-1]}{END}"
    return "".join([piece + END for piece in PIECES.findall(word)])


class WordTokenizer:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix, byte_of = model["end_of_word_suffix"], _byte_of_symbol()

        def spelled(token: str) -> bytes:
            last = token.endswith(suffix)
            return bytes(byte_of[c] for c in (token.removesuffix(suffix) if last else token)) + END.encode() * last

        # Lower ranks merge first: a last byte with the end mark, then the file's merges in their order.
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 0]): 256 + b for b in range(1, 256)}
        for rank, merge in enumerate(model["merges"], 512):
            ranks.setdefault(spelled("".join(merge if isinstance(merge, list) else merge.split(" "))), rank)
        self.id_of = np.zeros(max(ranks.values()) + 1, "<u4")
        self.is_last = np.zeros(len(self.id_of), bool)
        for token, token_id in model["vocab"].items():
            if all(c in byte_of for c in token.removesuffix(suffix)) and spelled(token) in ranks:
                self.id_of[ranks[spelled(token)]] = token_id
                self.is_last[ranks[spelled(token)]] = token.endswith(suffix)
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's begin."""
        marked = [_with_ends(word) for word in words.to_pylist()]
        pieces = [word.count(END) for word in marked]
        ranks = self.encoding.encode_to_numpy("".join(marked), disallowed_special=())
        ends = np.concatenate([[0], np.flatnonzero(self.is_last[ranks]) + 1])
        return self.id_of[ranks], ends[np.concatenate([[0], np.cumsum(pieces)])]

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, ODD).to_pylist()
        odd = {k: t for k, t in enumerate(texts.to_pylist()) if odd[k] or not unicodedata.is_normalized("NFC", t)}
        words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        ids, starts = self._word_ids(coded.dictionary)
        at = coded.indices.to_numpy()
        sizes = (starts[1:] - starts[:-1])[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = ids[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes)]
        out = np.split(flat, ends[bounds[1:-1] - bounds[0]]) if len(texts) else []
        for k, text in odd.items():
            out[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return out

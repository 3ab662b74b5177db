"""Token ids of many texts at once, encoding each distinct word only once per worker.

Public subword vocabularies never join a word to white space that follows it, so a text
may be cut before the first white space after a word, and the ids of the pieces, put one
after the other, are the ids of the whole text. Pieces repeat a lot; each worker keeps
the ids of those it has met and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.word_hashes import text_bytes

#: White space by Unicode, beyond what ``\s`` matches in Arrow's patterns, and the mark that
#: stands for a space in subword vocabularies.
_MORE_SPACE = "\x0b\x1c-\x1f\x85\xa0 ᠎ -     　▁"
#: A worker forgets its pieces when it has met this many.
MAX_PIECES = 1_000_000

#: Encodes pieces; returns the ids of all of them and the number of ids of each.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def library_encoder(path: str) -> Encode:
    """For a ``.json`` file the tokenizers library, for a ``.model`` file sentencepiece.

    No begin, end or other special tokens are added; special strings inside a text are
    handled as the library does by default.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = model.encode(pieces, num_threads=1)
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            return np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(lengths.sum())), lengths

        return encode

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(pieces))
        return np.array(found.ids, dtype=np.uint32), lengths

    by_word = _word_encoder(tokenizer, whole)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Plain words go to the subword model at once; the rest take all steps of the library.
        plain = np.fromiter((_PLAIN_WORD.fullmatch(p) is not None for p in pieces), dtype=bool, count=len(pieces))
        if by_word is None:
            plain[:] = False
        found: list = [()] * len(pieces)
        for at in np.flatnonzero(plain).tolist():
            found[at] = by_word(pieces[at])
        others = np.flatnonzero(~plain).tolist()
        for start in range(0, len(others), 1000):
            some = others[start : start + 1000]
            ids, lengths = whole([pieces[at] for at in some])
            for at, own in zip(some, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
                found[at] = own.tolist()
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(lengths.sum())), lengths

    return encode


#: An optional space and letters that are single characters in every normal form in use.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SAMPLE = [" the", "the", " The", "Ünder", " été", " wordlessly", " ÀÇÉß", "q", " antidisestablishment", "aÿ"]


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for the 256 byte values.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def _word_encoder(tokenizer, whole: Encode) -> Callable[[str], list[int]] | None:
    """Ids of one plain word straight from the subword model, if that equals all steps.

    The two ways of preparing a word that byte-level vocabularies use are tried on sample
    words: as it is, or in lower case without its space. None if neither fits.
    """
    letters, model = _byte_letters(), tokenizer.model

    def ids(word: str) -> list[int]:
        return [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(letters))]

    ways = [ids, lambda word: ids(word.lstrip(" ").lower())]
    expected, lengths = whole(_SAMPLE)
    expected = [own.tolist() for own in np.split(expected, np.cumsum(lengths)[:-1])]
    return next((way for way in ways if [way(word) for word in _SAMPLE] == expected), None)


def _marks() -> Iterator[str]:
    """Characters that may mark the cuts: control characters, then the private planes."""
    yield from map(chr, [*range(1, 9), *range(0xF0000, 0x10FFFE)])


class TextEncoder:
    """Encodes Arrow arrays of texts through a cache of pieces."""

    def __init__(self, path: str):
        self._encode = library_encoder(path)
        # sentencepiece puts a space mark before a text, so each piece gives up its own space.
        self._drops_space = path.endswith(".model")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._starts = np.zeros(1, dtype=np.int64)

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        if len(self._known) + len(pieces) > MAX_PIECES:
            self._forget()
        new = [p for p in pieces if p not in self._known]
        if new:
            ids, lengths = self._encode(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
            self._ids = np.concatenate([self._ids, ids])
        return np.fromiter(map(self._known.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        data, _ = text_bytes(texts)
        mark = next(c for c in _marks() if c.encode() not in data.tobytes())
        spaces = " " if self._drops_space else " \n"
        # Byte-level vocabularies also never join a letter to a comma or full stop. Only the lower case
        # of İ ends in a mark that is no letter.
        cuts = spaces if self._drops_space else spaces + ",."
        marked = texts
        for char in cuts:
            marked = pc.replace_substring(marked, char, mark + char)
        inside = rf"[\s{_MORE_SPACE}][{spaces}]" + ("" if self._drops_space else r"|(^|[^\p{L}\p{N}]|İ)[,.]")
        runs = pc.match_substring_regex(texts, inside)
        if pc.any(runs).as_py():
            cut = pc.replace_substring_regex(texts.filter(runs), rf"([^\s{_MORE_SPACE}])([{spaces}])", rf"\1{mark}\2")
            marked = pc.replace_with_mask(marked, runs, cut)
        if self._drops_space:
            # A space at either end has no word to go with; such a text stays in one piece.
            marked = pc.if_else(pc.match_substring_regex(texts, r"^ | $"), texts, marked)
            marked = pc.replace_substring(marked, mark + " ", mark)
        return pc.split_pattern(marked, mark)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and the offset of each text's first id.

        A null text counts as empty and has no ids.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        pieces = self._pieces(texts)
        offsets = np.asarray(pieces.offsets, dtype=np.int64)
        flat = pieces.flatten().dictionary_encode()
        numbers = self._numbers(flat.dictionary.to_pylist())[np.asarray(flat.indices)]
        lengths = (self._starts[1:] - self._starts[:-1])[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self._starts[numbers] - ends[:-1], lengths) + np.arange(ends[-1])
        return self._ids[places], ends[offsets - offsets[0]]


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker for a tokenizer file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

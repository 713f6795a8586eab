"""Token ids of texts, with the ids of words that were seen before kept in memory."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

#: Words remembered by each Python worker.
REMEMBERED = 1_200_000
#: Marks that end words without changing how the letters before them are encoded.
_MARKS = b"!#$%&()*+,-./:;<=>?@[]^_{|}~"
#: Texts whose new words are encoded in one call.
TOGETHER = 128
#: A full stop or comma that is encoded together with the mark before it.
_JOINED_MARK = re.compile(r"(?:[^\w\s]|[_\x1c-\x1f])[.,]\s")
#: ASCII text with every mark as a full stop and all white space as a space, for a quick look at the same.
_MARKS_ALIKE = bytes(32 if b in b" \t\n\r\v\f" else b if b > 127 or chr(b).isalnum() else 46 for b in range(256))
#: The one letter that becomes two characters in lower case, of which the second is a mark.
_DOTTED_I = "\u0130"


class WordEncoder:
    """Encodes with a tokenizer that splits at white space and ignores the case of ASCII letters.

    For such a tokenizer the ids of a text are those of its words in turn, so only new words are
    encoded, all those made of letters in one call. Ids are returned as little-endian unsigned
    32-bit bytes.

    A text that names a special token, such as an end of text, gets that token's id, as the
    tokenizer does it. With `plain`, such names are text like any other, so the special ids never occur.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [] if plain else [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = plain
        self.known: dict[bytes, bytes] = {}
        names = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, bool)  # ids that end a run of letters or marks
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [np.array(c.ids, "<u4").tobytes() for c in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters, encoded as one text and cut where each word ends."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        cuts = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
        if len(cuts) != len(words) or len(ids) * 4 != cuts[-1]:
            return self._encode_each(words)  # a letter that becomes several characters in lower case
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, words: list[bytes]) -> None:
        known, stems, others = self.known, {}, []
        for word in words:
            stem = word.rstrip(_MARKS)
            text = stem.decode("utf-8", "replace")
            if text.isalpha():
                stems[word] = stem, text
            else:
                others.append(word)
        new = {stem: text for stem, text in stems.values() if stem not in known}
        if new:
            known.update(zip(new, self._encode_letters(list(new.values()))))
        marks = {word[len(stem) :] for word, (stem, _) in stems.items() if len(stem) < len(word)}
        others += [m for m in marks if m not in known]
        if others:
            known.update(zip(others, self._encode_each([w.decode("utf-8", "replace") for w in others])))
        for word, (stem, _) in stems.items():
            if len(stem) < len(word):
                known[word] = known[stem] + known[word[len(stem) :]]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for a null one. New words are learned for TOGETHER texts at a time."""
        texts, known = iter(texts), self.known
        while some := list(islice(texts, TOGETHER)):
            split = [None if self._is_special(text) else _words(text) for text in some]
            if len(known) > REMEMBERED:
                known.clear()
            new = {w for words in split for w in words or () if w not in known}
            if new:
                self._learn(sorted(new))
            for text, words in zip(some, split):
                yield self._encode_each([text])[0] if words is None else b"".join(map(known.__getitem__, words))

    def _is_special(self, text: str | None) -> bool:
        """Whether the ids of a text may differ from those of its words."""
        if not isinstance(text, str):
            return False
        if not text.isascii() and _DOTTED_I in text:
            return True
        if not self.special or "<" not in text:
            return False
        data = text.encode("utf-8", "replace").lower()
        return any(name in data for name in self.special)


def _words(text: str | None) -> list[bytes]:
    if not isinstance(text, str):
        return []
    data = text.encode("utf-8", "replace").lower()
    alike = data.translate(_MARKS_ALIKE) if text.isascii() else b""
    if b".. " not in alike if alike else not _JOINED_MARK.search(text):  # then words are the same with and without a full stop or comma
        data = data.replace(b". ", b" . ").replace(b", ", b" , ").replace(b".\n", b" .\n")
    return data.split()


@lru_cache(4)
def word_encoder(path: str, plain: bool = False) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path, plain)

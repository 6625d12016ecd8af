"""Token ids of whole texts, with repeated words encoded once.

The supported tokenizers (byte-level BPE files of the ``tokenizers`` library)
treat what stands between single blanks or line breaks independently. So each
worker remembers the ids of words it has met, looks up each different word of
many texts once and gives only new ones to the library, many at a time. A text with other white space beside a blank or line
break goes to the library whole.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker remembers in each of its two generations.
REMEMBERED = 400_000
#: Letters up to here are their own normal form.
LAST_PLAIN_LETTER = "ÿ"
#: Signs that never join the word before them; ">" may close a special token.
STOPS = string.punctuation.replace(">", "")
#: Words that the library gets in one text.
TOGETHER = 200


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without adding special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        ending = self.tokenizer.model.end_of_word_suffix
        #: Tokenizers with a word-end mark drop white space; the others begin a word with its blank.
        self.keeps_blanks = ending is None
        vocabulary = self.tokenizer.get_vocab()
        self.borders = np.zeros(max(vocabulary.values()) + 1, bool)
        self.borders[[i for t, i in vocabulary.items() if (t.endswith(ending) if ending else t.startswith("Ġ"))]] = True
        self.line_break = self.whole(["\n"])[0]
        capitals = "".join(filter(str.isupper, map(chr, range(ord(LAST_PLAIN_LETTER) + 1))))
        #: Whether capitals and small letters have the same ids, so that a word is encoded once for both.
        self.ignores_case = self.whole([capitals]) == self.whole([capitals.lower()])
        #: What stands for a line break between words: a blank alone if both are dropped.
        self.next_line = " \n" if self.keeps_blanks else " "
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.tails: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts by the library alone."""
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def plain_words(self, words: list[str]) -> None:
        """Learn words of plain letters that follow a blank."""
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            cuts = 4 * np.flatnonzero(self.borders[ids])
            cuts = [*cuts.tolist(), 4 * len(ids)] if self.keeps_blanks else [0, *(cuts + 4).tolist()]
            data = ids.tobytes()
            self.known.update(zip(group, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def learn(self, new: set[str]) -> None:
        """Remember the ids of keys: what follows a blank up to the next one, or a line break and what follows it.

        A key that white space touches gets None.
        """
        known, older, plain, ended, others = self.known, self.older, set(), [], []
        for key in new:
            if key in older:
                known[key] = older[key]
            elif (stem := key.rstrip(STOPS)).isalpha() and (stem.isascii() or max(stem) <= LAST_PLAIN_LETTER):
                word = stem.lower() if self.ignores_case else stem
                if word not in known:
                    plain.add(word)
                if word != key:
                    ended.append((key, word, key[len(stem) :]))
            else:
                others.append(key)
        self.plain_words(list(plain))
        for key, word, tail in ended:
            if tail not in self.tails:
                self.tails[tail] = self.whole([tail])[0]
            known[key] = known[word] + self.tails[tail]
        own = [key[1:] if key[:1] == "\n" else " " + key for key in others]
        for key, text, ids in zip(others, own, self.whole(own), strict=True):
            word = text if key[:1] == "\n" else key
            if not word or word[0].isspace() or word[-1].isspace():
                known[key] = None
            else:
                known[key] = self.line_break + ids if key[0] == "\n" else ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null or empty one has none."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        if len(self.tails) > REMEMBERED:
            self.tails = {}
        # A break in front stands for the one that a text's first word does not have.
        lines = [f"\n{text or ''}".replace("\n", self.next_line)[1:] for text in texts]
        words = pc.split_pattern(pa.array(lines, pa.large_string()), " ")
        # Each different word of these texts is looked up once.
        places = words.flatten().dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(set(different).difference(self.known))
        ids = pa.array(map(self.known.__getitem__, different), pa.large_binary()).take(places.indices)
        # The result is null for a text with a word that has None.
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()
        apart = [i for i, found in enumerate(joined) if found is None]
        done = dict(zip(apart, self.whole([texts[i] or "" for i in apart]), strict=True))
        return [done[i] if found is None else found[len(self.line_break) :] for i, found in enumerate(joined)]


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per worker process."""
    return TextEncoder(path)

"""Token ids of texts, encoded word by word with a remembered vocabulary."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
ID_TYPE = "<u4"
# Bytes of text encoded at once: its distinct words and their ids are all held meanwhile.
SLICE_BYTES = 1 << 18
# Words of small letters of ASCII and Latin-1 in UTF-8, closing punctuation, and what may stand before it.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
STOPS = string.punctuation.encode()
BEFORE_STOPS = tuple(c.encode() for c in (*string.digits, *string.ascii_lowercase, *map(chr, range(0xDF, 0x100))) if c != "÷")
# How byte-level merge tables spell the letters beyond ASCII.
SPELLING = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
            for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the word-level tokenizer in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encode texts to little-endian 32-bit ids, each followed by an end id.

    A tokenizer that drops white space gives a text the ids of its words in
    turn, so each distinct word is encoded once and remembered. Where case and
    closing punctuation do not change a word's own ids, its forms share them. A
    tokenizer that keeps white space encodes whole texts. At most
    ``remembered`` words are held, beside those of the last call.
    """

    def __init__(self, path: str, end_id: int = END_ID, remembered: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.end = np.array([end_id], ID_TYPE).tobytes()
        self.coded = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        # Words in use since the last change of generations, and those of the generation before.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.remembered = remembered
        spaced, a, b, upper, stop, stopped, accented = self._ids([" a\n\tb ", "a", "b", "A", ".*", "a.*", "é"])
        self.by_word = spaced == a + b
        self.by_form = self.by_word and upper == a and stopped == a + stop
        # After the forms are split off, a word in small letters has nothing left to normalise.
        self.by_merges = self.by_form and self._merged(b"a") == a and self._merged("é".encode()) == accented

    def _ids(self, texts: list[str]) -> list[bytes]:
        # Texts are encoded without character offsets, which are not needed here.
        return [np.array(e.ids, ID_TYPE).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, word: bytes) -> bytes:
        """The ids of a word that is looked up in the merge table directly."""
        spelled = word.decode() if word.isascii() else word.decode().translate(SPELLING)
        return b"".join([self.coded[t.id] for t in self.merge(spelled)])

    def _recall(self, words: list[bytes]) -> tuple[list[bytes | None], list[int]]:
        """The remembered ids of words, and the positions of those not remembered."""
        found, missing = list(map(self.known.get, words)), []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            if (ids := self.older.get(words[i])) is None:
                missing.append(i)
            else:
                self.known[words[i]] = found[i] = ids
        return found, missing

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words, by way of their plain forms."""
        forms, others = [], []
        for word in words:
            # Marks such as <|endoftext|> are read by exact spelling.
            core = word.rstrip(STOPS) if self.by_form else word
            if len(core) < len(word) and core.endswith(BEFORE_STOPS) and b"<" not in word:
                forms.append((word, core, word[len(core):]))
            else:
                others.append(word)
        parts, unread = list({part for _, *both in forms for part in both}.difference(others)), []
        for word in others + [parts[i] for i in self._recall(parts)[1]]:
            if self.by_merges and (word.isalpha() and word.islower() or LETTERS.fullmatch(word)):
                self.known[word] = self._merged(word)
            else:
                unread.append(word)
        self.known.update(zip(unread, self._ids([w.decode() for w in unread])))
        for word, core, stop in forms:
            self.known[word] = self.known[core] + self.known[stop]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has only the end id."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            return [ids + self.end for ids in self._ids(texts.to_pylist())]
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        if self.by_form:
            lower = pc.ascii_lower(words)
            marks = pc.match_substring(words, "<")
            words = pc.if_else(marks, words, lower) if pc.any(marks).as_py() else lower
        coded = words.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        found, missing = self._recall(distinct)
        if missing:
            self._learn([distinct[i] for i in missing])
            for i in missing:
                found[i] = self.known[distinct[i]]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        # The ids of all words lie one after another; a text's are those between its first word and the next text's.
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        flat = memoryview(ids.buffers()[2] or b"")
        if len(self.known) > self.remembered // 2:
            self.known, self.older = {}, self.known
        return [b"".join((flat[a:b], self.end)) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def worker_encoder(path: str, end_id: int) -> WordEncoder:
    """The encoder that a worker process keeps from one task to the next."""
    return WordEncoder(path, end_id)


def encode_batches(batches: Iterator[pa.RecordBatch], path: str, end_id: int, rows: int = 1000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small slices of the batches, each with the ids of its texts.

    Slices have at most ``rows`` rows, and fewer where texts are long.
    The worker process forgets the words when the task ends, so that they take
    no memory from whatever runs in it next.
    """
    encoder = worker_encoder(path, end_id)
    try:
        for batch in batches:
            step = max(1, min(rows, batch.num_rows * SLICE_BYTES // max(1, batch["text"].nbytes)))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                yield part, encoder.encode(part["text"])
    finally:
        encoder.known, encoder.older = {}, {}
        pa.default_memory_pool().release_unused()

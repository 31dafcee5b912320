"""Token ids of texts, with a memory of words already encoded."""

from __future__ import annotations

import gc
import json
import re
from functools import lru_cache

import numpy as np

#: Letters, digits and marks that a byte-level tokenizer tells apart.  Apostrophes are no plain
#: marks, as they can begin an ending such as 's.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:-@\[-`{-~"
PART = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[{MARKS}]+|\\A\\n")
#: White space other than single spaces and line breaks.
GAP = re.compile(r"([ \t-\r]{2,}|[\t\x0b-\r])")
#: What a text with such white space contains.
GAPS = ("\t", "\x0b", "\x0c", "\r", "  ", " \n", "\n ", "\n\n")
#: White space beyond ASCII, and control characters that only some engines count as such.
OTHER_SPACE = r"[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2060\u3000\ufeff]"
#: A byte-level vocabulary writes visible bytes as themselves and all others as characters from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
WRITTEN = {byte: 0x100 + k for k, byte in enumerate(byte for byte in range(256) if byte not in VISIBLE)}
MEMORY_PIECES = 600_000


def text_pieces(text: str) -> list[str]:
    """What a byte-level tokenizer encodes independently, for a text that follows a line break.

    A piece is a word with the space or line break before it, or further white space.  Spaces
    before words are left out: pieces that begin with no white space have one.
    """
    start, *rest = GAP.split(text) if any(map(text.__contains__, GAPS)) else [text]
    pieces = f"\n{start}".replace("\n", " \n").split(" ")[1:]
    for gap, words in zip(rest[::2], rest[1::2]):
        if not words:
            pieces.append(gap)
            continue
        # the last character of a gap goes with the word behind it
        if len(gap) > 1:
            pieces.append(gap[:-1])
        own = f"{gap[-1]}{words}".replace("\n", " \n").split(" ")
        pieces += own if own[0] else own[1:]
    return pieces


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str, special_as_text: bool = False) -> Encoder:
    """The encoder of this worker process, which later tasks find with all it remembers."""
    return Encoder(tokenizer_file, special_as_text)


class Encoder:
    """Encodes texts exactly as the tokenizer file says, several times faster on prose.

    A byte-level vocabulary encodes a text piece by piece, and most pieces recur, so their
    ids are kept.  Words, numbers and marks within a new piece go to the library's model one by
    one.  Other kinds of tokenizers, and texts with unusual white space or special tokens, are
    passed to the library whole.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            content = file.read()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = special_as_text
        #: Two bytes an id where the vocabulary allows it, else four.
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        settings = json.loads(content)
        split = settings.get("pre_tokenizer") or {}
        self.by_piece = (settings.get("normalizer") is None and settings.get("truncation") is None
                         and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space"))
        special = [token["content"] for token in settings.get("added_tokens", [])]
        self.by_piece &= not any(re.search(r"\s", token) for token in special)
        self.odd = re.compile("|".join([OTHER_SPACE, *map(re.escape, special)]))
        if self.by_piece:
            breaks = self._whole(["\n"])[0]
            self.by_piece = len(breaks) == self.dtype.itemsize
            self.line_break = int(np.frombuffer(breaks, self.dtype)[0]) if self.by_piece else -1
        #: Ids by piece, None where the text around it matters; then the same from before the last
        #: time this was full, and the ids of parts.
        self.known: dict[str, bytes | None] = {}
        self.earlier: dict[str, bytes | None] = {}
        self.parts: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, self.dtype).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            # the space is the only invisible ASCII character in a part, but for a lone line break
            written = (part.replace(" ", chr(WRITTEN[0x20])) if part.isascii() and part != "\n"
                       else part.encode().decode("latin-1").translate(WRITTEN))
            ids = self.parts[part] = np.array([token.id for token in self.tokenizer.model.tokenize(written)], self.dtype).tobytes()
        return ids

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) > MEMORY_PIECES:
            self.known, self.earlier = {}, self.known
        if len(self.parts) > MEMORY_PIECES:
            self.parts.clear()
        others = []
        for piece in pieces:
            if piece in self.earlier:
                self.known[piece] = self.earlier[piece]
                continue
            text = piece if piece[:1].isspace() else f" {piece}"
            parts = PART.findall(text)
            if self.odd.search(text):
                self.known[piece] = None
            elif sum(map(len, parts)) == len(text):
                self.known[piece] = b"".join(map(self._part, parts))
            else:
                others.append((piece, text))
        self.known.update(zip((piece for piece, _ in others), self._whole([text for _, text in others])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian bytes of ``dtype``."""
        if not self.by_piece:
            return self._whole(texts)
        collects = gc.isenabled()
        gc.disable()  # nothing here refers to itself, and searching the memory for such things takes half the time
        try:
            return list(map(self._by_piece, texts))
        finally:
            if collects:
                gc.enable()

    def _by_piece(self, text: str) -> bytes:
        pieces = text_pieces(text)
        ids = list(map(self.known.get, pieces))
        if None in ids:
            self._learn({piece for piece, known in zip(pieces, ids) if known is None and piece not in self.known})
            ids = list(map(self.known.get, pieces))
        return self._whole([text])[0] if None in ids else b"".join(ids)[self.dtype.itemsize:]

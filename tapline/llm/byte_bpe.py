"""Byte-level BPE as a finite-state transducer.

The encoding of a piece of text is the one sequence of tokens in which every
neighbouring pair is stable, that is, encodes to itself. So a transducer can read
bytes from left to right and keep only the places at which a token may have
begun; it emits a token as soon as all of them agree on it. Its states are made
when first reached (lazy determinisation) and shared by all later texts.
"""

from __future__ import annotations

import base64
import codecs
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tapline.llm.common import map_texts

# How text is cut into pieces before encoding. White space is listed, since
# regular expression libraries differ on four control characters.
SPACE = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
DOUBLE = [c + " " for c in map(chr, range(0x3001)) if regex.match(f"[{SPACE}]", c)]
PUNCTUATION = string.punctuation
# Words and states that a worker keeps. What comes first is what is frequent, so
# later ones are worked out each time and nothing is thrown away.
CACHED = 120_000
ENDS = 5_000
STATES = 120_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def last_merge(ranks: dict[bytes, int], token: bytes) -> tuple[int, int] | None:
    """The two tokens whose merge makes ``token``; None for a single byte."""
    parts, limit = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        _, at = min((ranks.get(parts[i] + parts[i + 1], limit), i) for i in range(len(parts) - 1))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class Words(dict):
    """Token ids of words that follow a space, made when first asked for."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.ends: dict[str, bytes] = {"": b""}

    def __missing__(self, word: str) -> bytes:
        """Letters and any punctuation after them are one piece each, which saves
        most words the search for pieces. Letters are kept without the punctuation,
        so that they are worked out once, whatever follows them."""
        letters = word.rstrip(PUNCTUATION)
        if letters != word and letters.isalpha():
            end = word[len(letters) :]
            ids = self.ends.get(end)
            if ids is None:
                ids = self.transducer.encode_piece(end)
                if len(self.ends) < ENDS:
                    self.ends[end] = ids
            return self[letters] + ids
        ids = self.transducer.encode_piece(" " + word) if letters.isalpha() else self.transducer.encode_pieces(" " + word)
        if len(word) <= 64 and len(self) < CACHED:
            self[word] = ids
        return ids


class Transducer:
    """Encodes pieces of text for one vocabulary.

    A state is a tuple of open places: the bytes read since the place, the token
    that ends there, and the tokens before it that are not emitted yet.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begun = {token[:i] for token in ranks for i in range(1, len(token))}
        self.merged: dict[int, tuple[int, int] | None] = {}
        self.words = Words(self)
        start = ((b"", None, ()),)
        self.states, self.numbers = [start], {start: 0}
        self.places: dict[tuple, tuple] = {}  # each open place once, however many states have it
        self.rest = [b""]  # ids still to emit when a piece ends in a state
        self.moves: dict[int, int] = {}  # state * 256 + byte: next state * 2, plus 1 if ids are emitted
        self.sure: dict[int, bytes] = {}  # those ids

    def halves(self, token: int) -> tuple[int, int] | None:
        if token not in self.merged:
            self.merged[token] = last_merge(self.ranks, self.tokens[token])
        return self.merged[token]

    def fits(self, left: int | None, right: int) -> bool:
        """Whether two neighbouring tokens are stable: no merge across their
        border comes before the merges that made them.

        Goes back in time, undoing the younger of the two tokens next to the
        border; a merge across it that is older than what was undone last (or,
        between equals, the one further left) would have been done instead.
        """
        if left is None:
            return True
        ranks, tokens, undone = self.ranks, self.tokens, len(self.ranks)
        while True:
            if ranks.get(tokens[left] + tokens[right], undone) < undone:
                return False
            parts_left, parts_right = self.halves(left), self.halves(right)
            if parts_left and (left > right or not parts_right):
                undone, left = left, parts_left[1]
            elif parts_right:
                undone, right = right + 1, parts_right[0]
            else:
                return True

    def advance(self, state: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """The state after one more byte, and the tokens that are now certain."""
        places, here = [], None
        for read, last, waiting in state:
            read += bytes((byte,))
            token = self.ranks.get(read)
            if here is None and token is not None and self.fits(last, token):
                here = (b"", token, (*waiting, token))
            if read in self.begun:
                places.append((read, last, waiting))
        places.append(here)
        sure = 0
        while all(len(p[2]) > sure and p[2][sure] == here[2][sure] for p in places):
            sure += 1
        return tuple((read, last, waiting[sure:]) for read, last, waiting in places), here[2][:sure]

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece as little-endian unsigned 32-bit integers."""
        state, out, known, text = 0, [], self.moves.get, piece.encode()
        for i, byte in enumerate(text):
            step = state * 256 + byte
            to = known(step)
            if to is None:
                target, sure = self.advance(self.states[state], byte)
                if target not in self.numbers:
                    if len(self.states) >= STATES:
                        return b"".join(out) + array("I", [*sure, *self.finish(target, text[i + 1 :])]).tobytes()
                    target = tuple(self.places.setdefault(p, p) for p in target)
                    self.numbers[target] = len(self.states)
                    self.states.append(target)
                    self.rest.append(array("I", target[-1][2]).tobytes())
                if sure:
                    self.sure[step] = array("I", sure).tobytes()
                to = self.moves[step] = self.numbers[target] * 2 + bool(sure)
            if to & 1:
                out.append(self.sure[step])
            state = to >> 1
        return b"".join(out) + self.rest[state] if out else self.rest[state]

    def finish(self, state: tuple, text: bytes) -> Iterator[int]:
        """Tokens of the rest of a piece, without keeping states."""
        for byte in text:
            state, sure = self.advance(state, byte)
            yield from sure
        yield from state[-1][2]

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.encode_piece, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text.

        A piece always begins at a space that has no other white space before
        it. Where that holds of every space, words are encoded one by one, and
        those met before come from a cache.
        """
        if any(pair in text for pair in DOUBLE):
            return self.encode_pieces(text)
        first, *rest = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self.words.__getitem__, rest))


def decode_ids(tokens: dict[int, bytes], ids: Iterable[int], at_once: int = 4096) -> Iterator[str]:
    """Text of a stream of ids, in chunks. A character whose bytes lie in two
    chunks is held back by the UTF-8 decoder's state until it is complete."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while chunk := [tokens[i] for _, i in zip(range(at_once), ids)]:
        yield utf8.decode(b"".join(chunk))
    yield utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(lines: bytes) -> Transducer:
    """One per worker process and vocabulary, so that its states outlive a task."""
    return Transducer(read_ranks(lines))


def rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add n_tokens (long) and token_ids (binary: little-endian unsigned 32-bit)
    to ``docs``, from the whole of ``text``; null and empty texts have none.

    ``ranks_path`` is read once by the driver. Other columns and repeated rows
    pass through; columns named like the added ones are replaced.
    """
    lines = rank_file(ranks_path)
    docs = docs.drop("n_tokens", "token_ids")

    def make():
        encode = transducer(lines).encode

        def work(texts):
            ids = [encode(t or "") for t in texts]
            return [len(i) // 4 for i in ids], ids

        return work

    added = T.StructType().add("n_tokens", T.LongType()).add("token_ids", T.BinaryType())
    return map_texts(docs, docs.columns, make, added)


def decode_tokens(encoded: DataFrame, ranks_path: str, forget_encoder: bool = False) -> DataFrame:
    """Add decoded_text, the text of ``token_ids``; null ids give empty text.

    Workers keep what they have learned for encoding. ``forget_encoder`` frees that
    memory, for stored ids, after which nothing is encoded.
    """
    lines = rank_file(ranks_path)
    encoded = encoded.drop("decoded_text")

    def make():
        if forget_encoder:
            transducer.cache_clear()
        tokens = {rank: token for token, rank in read_ranks(lines).items()}
        return lambda column: (["".join(decode_ids(tokens, array("I", ids or b""))) for ids in column],)

    added = T.StructType().add("decoded_text", T.StringType())
    return map_texts(encoded, encoded.columns, make, added, read="token_ids")

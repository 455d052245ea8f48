"""Token ids of whole texts, encoded word by word.

Most tokenizers never join two words in one token. Each distinct word is then encoded once for
each Python worker and remembered, so common words cost a lookup. Texts whose words can't be told
apart are encoded as a whole. The ids always equal those of the tokenizer's own library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The memory forgets all but the words in use when it holds this many.
REMEMBERED_WORDS = 600_000
#: New words encoded in one call; libraries take longer than in proportion for long texts.
WORDS_AT_ONCE = 500
#: White space as the tokenizers' patterns understand it.
SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Visible Latin characters whose lower case is one character.
LATIN = r"^[!-~\x{A1}-\x{12F}\x{131}-\x{24F}]*$"


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text, so that memory doesn't grow with the texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // size, prepend=0))
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary files of byte-level tokenizers.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(rest)}


def packed(ids: np.ndarray | list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def cut(ids: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Packed ids, cut where the words' first tokens are."""
    data, bounds = packed(ids), [*(4 * first).tolist(), 4 * len(ids)]
    return [data[a:b] for a, b in zip(bounds, bounds[1:])]


def any_of(texts: list[str]) -> str:
    """A pattern that finds any of the texts; it finds nothing if there are none."""
    return "|".join(map(re.escape, texts)) or "$."


class Words:
    """Remembers the packed ids of words; subclasses encode new ones with ``learn``."""

    def __init__(self):
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        raise NotImplementedError

    def look_up(self, split: pa.ListArray, first: list[bytes] | None = None) -> list[bytes]:
        """The ids of each list of words, joined; ``first`` has those of the lists' first words, if they differ."""
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        distinct, places = words.dictionary.to_pylist(), words.indices
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        encoded = [self.known[w] for w in distinct]
        if first is not None:
            places = places.to_numpy().copy()
            places[offsets[:-1]] = np.arange(len(encoded), len(encoded) + len(first))
            encoded, places = encoded + first, pa.array(places)
        joined = pa.array(encoded, pa.large_binary()).take(places)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1][offsets].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


class WordTokenizer(Words):
    """Any tokenizer of the ``tokenizers`` library; word by word if it drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self.ids(" a \n b ") == self.ids("a") + self.ids("b")
        self.quick = None
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = any_of([t["content"] for t in model["added_tokens"]])
        if self.by_word and model["model"].get("end_of_word_suffix"):
            self.quick = self.latin_words(model)
            probe = [a + chr(c) + b for c in range(0x21, 0x250) for a, b in (("", ""), ("a", "'s"), ("1", "B")) if not chr(c).isspace()]
            probe = pc.filter(pa.array(probe), pc.match_substring_regex(pa.array(probe), LATIN)).to_pylist()
            if self.quick(probe) != [packed(self.ids(w)) for w in probe]:
                self.quick = None

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def latin_words(self, model: dict):
        """A quicker way for Latin words: the sign 0 ends each part of a word, as the suffix does in the vocabulary."""
        import tiktoken
        suffix, letters = model["model"]["end_of_word_suffix"], byte_letters()
        known = {bytes(map(letters.get, t.removesuffix(suffix))) + b"\0" * t.endswith(suffix): i for t, i in model["model"]["vocab"].items()}
        encoding = tiktoken.Encoding("parts", pat_str=r"[^\x00]*\x00", mergeable_ranks=known, special_tokens={})
        parts = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"].get("pretokenizers", [model["pre_tokenizer"]]) if "pattern" in p)

        def encode(words: list[str]) -> list[bytes]:
            ended, found = pc.replace_substring_regex(pc.utf8_lower(pa.array(words, pa.string())), f"({parts})", "\\1\0").to_pylist(), []
            for n in range(0, len(ended), WORDS_AT_ONCE):
                ids = encoding.encode_to_numpy("\0".join(ended[n:n + WORDS_AT_ONCE]) + "\0", disallowed_special=())
                data, bounds = packed(ids), [-1, *np.flatnonzero(ids == known[b"\0"]).tolist()]
                found += [data[4 * a + 4:4 * b] for a, b in zip(bounds, bounds[1:])]
            return found

        return encode

    def learn(self, words: list[str]) -> None:
        if self.quick:
            latin = pc.and_not(pc.match_substring_regex(pa.array(words), LATIN), pc.match_substring_regex(pa.array(words), self.special))
            quick = pc.filter(pa.array(words), latin).to_pylist()
            self.known.update(zip(quick, self.quick(quick), strict=True))
            words = pc.filter(pa.array(words), pc.invert(latin)).to_pylist()
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((w, packed(f.ids)) for w, f in zip(words, found))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a null text."""
        texts = texts.fill_null("")
        if self.by_word:
            return self.look_up(pc.ascii_split_whitespace(texts))
        return [packed(self.ids(t)) for t in texts.to_pylist()]


class SpacedTokenizer(Words):
    """A tokenizer whose words start with the space before them: byte-level BPE or sentence pieces.

    ``token_bytes`` has what each id stands for. With ``lead`` a text is read as if a space stood
    before it, which sentence pieces always do. With ``special`` the strings of special tokens in a
    text become these tokens, else they are plain text, which they always are for sentence pieces.
    """

    def __init__(self, path: str, lead: bool = False, special: bool = False):
        super().__init__()
        self.lead = lead or path.endswith(".model")
        if path.endswith(".model"):
            import sentencepiece
            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.whole = lambda text: np.array(pieces.encode(text), "<u4")
            self.spaced = lambda text: self.whole(text) if text else np.array([pieces.piece_to_id("▁")], "<u4")
            self.token_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                                for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
            self.odd = "  |^ |▁"  # runs of spaces are pieces of their own
        else:
            import tiktoken
            letters = byte_letters()
            with open(path, encoding="utf-8") as file:
                model = json.load(file)
            known = {bytes(map(letters.get, t)): i for t, i in model["model"]["vocab"].items()}
            # English endings; letters, digits or signs with one space before them; white space.
            pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
            encoding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=known, special_tokens={})
            self.spaced = lambda text: encoding.encode_to_numpy(" " + text, disallowed_special=())
            self.whole = self.spaced if lead else lambda text: encoding.encode_to_numpy(text, disallowed_special=())
            self.token_bytes = sorted(known, key=known.get)
            self.odd = f"{SPACE} (?:{SPACE}|$)"  # a space belongs to the white space around it
            if special:
                from tokenizers import Tokenizer
                library = Tokenizer.from_file(path)
                self.odd += "|" + any_of([t["content"] for t in model["added_tokens"]])
                self.entire = lambda text: library.encode((" " if lead else "") + text, add_special_tokens=False).ids
        self.entire = getattr(self, "entire", self.whole)
        self.begins = np.array([t[:1] == b" " for t in self.token_bytes])

    def learn(self, words: list[str]) -> None:
        """Words are told apart by the spaces before them, unless they have white space of their own there."""
        plain = [w for w in words if w and not (w[0].isspace() or w[-1].isspace())]
        for n in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[n:n + WORDS_AT_ONCE]
            ids = self.spaced(" ".join(some))
            self.known.update(zip(some, cut(ids, np.flatnonzero(self.begins[ids])), strict=True))
        self.known.update((w, packed(self.spaced(w))) for w in words if w not in self.known)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a null or empty text."""
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, self.odd)
        split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        first = None
        if not self.lead:  # no space stands before the first word
            starts = pc.subtract(split.offsets[:-1], split.offsets[0])
            first = [packed(self.whole(w)) for w in split.flatten().take(starts).to_pylist()]
        result = self.look_up(split, first)
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
            result[i] = packed(self.entire(texts[i].as_py()))
        for i in np.flatnonzero(pc.equal(texts, "").to_numpy(zero_copy_only=False)).tolist():
            result[i] = b""
        return result


_tokenizers: dict[tuple, Words] = {}


def remembered(kind: type, path: str, *more) -> Words:
    """One tokenizer for each Python worker, so its memory of words outlives a task."""
    key = (kind.__name__, path, *more)
    if key not in _tokenizers:
        _tokenizers[key] = kind(path, *more)
    return _tokenizers[key]

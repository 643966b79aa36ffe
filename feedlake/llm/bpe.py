"""Byte-pair encoding and decoding of whole texts, split at forced boundaries.

Two neighbouring bytes that stand inside no token of the vocabulary can never be
merged, so the place between them is a certain cut. White space is in no token,
which cuts texts into short chunks; rarer pairs cut words further. Fragments are
encoded on their own, each distinct one once for as long as a task remembers it,
and their ids are joined.

The vocabulary file is a tokenizer definition of the kind "BPE with word ends":
lower case, NFC, white space dropped, special tokens recognised in the text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from feedlake.llm.texts import map_column
from feedlake.session import read_table

#: Encoded fragments that a task remembers.
REMEMBERED = 300_000
_SPACE = regex.compile(r"\s+")
#: Characters that str.split takes for white space and the tokenizer doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


class Encoder:
    """Encodes and decodes with one vocabulary; ``definition`` is the text of its file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        merges = [tuple(m) for m in model["merges"]]
        self.whole = BPE(vocab=self.ids, merges=merges, end_of_word_suffix=self.end)
        self.inner = BPE(vocab=self.ids, merges=merges)  # for fragments that don't end a word
        self.word = regex.compile(split["pattern"]["Regex"])
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special = special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in special.items()}
        self.letters = _byte_letters()
        self.inside = {a + b for token in self.ids for a, b in pairwise(token.removesuffix(self.end))}
        self.known: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        """Encode an ASCII word; printable characters stand for themselves in the vocabulary."""
        return self._letters(word if word.isprintable() else "".join([self.letters[b] for b in word.encode()]))

    def _letters(self, word: str) -> tuple[int, ...]:
        """Encode a word written in the vocabulary's letters for bytes."""
        found: list[int] = []
        if len(word) > 12:  # shorter ones are merged sooner than searched for cuts
            cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.inside]
            for start, stop in pairwise([0, *cuts]):
                found += [t.id for t in self.inner.tokenize(word[start:stop])]
            word = word[cuts[-1] :] if cuts else word
        return (*found, *[t.id for t in self.whole.tokenize(word)])

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        """Encode a chunk without white space that isn't remembered."""
        known, parts = self.known, []
        if len(known) >= REMEMBERED:
            known.clear()
        if not chunk.isascii():
            # Which characters are letters depends on the Unicode version, so the tokenizer's own splitter decides.
            words = []
            parts = [self._letters(word) for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]
        elif chunk.isalpha():
            words = [chunk.lower()]
        elif chunk[-1] in ",." and chunk[:-1].isalpha():
            words = [chunk[:-1].lower(), chunk[-1]]
        else:
            words = self.word.findall(chunk.lower())
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) < 64:
                    known[word] = ids
            parts.append(ids)
        found = parts[0] if len(parts) == 1 else tuple(chain.from_iterable(parts))
        if len(chunk) < 64:
            known[chunk] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; null and empty texts have none."""
        ids: list[int] = []
        known = self.known
        for part in self.specials.split(text or "") if self.specials and "<" in (text or "") else [text or ""]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            plain = part.lower() if part.isascii() else part
            for chunk in filter(None, _SPACE.split(plain)) if _SEPARATORS.search(plain) else plain.split():
                found = known.get(chunk)
                ids += self._chunk(chunk) if found is None else found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, with their word ends, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each vocabulary and Python process, so that tasks share what it remembers."""
    return Encoder(definition)


def vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Replace the text column by ``ids`` (array of int) and ``decoded``; other columns and all rows stay.

    Null and empty texts have no ids and decode to an empty text. Columns named
    ``ids`` or ``decoded`` are replaced.
    """

    def encode(texts: list[str | None]) -> list[pa.Array]:
        use = encoder(definition)
        ids = [use.encode(t) for t in texts]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array([use.decode(i) for i in ids], pa.string())]

    return map_column(docs.drop(*({"ids", "decoded"} - {text})), text, encode, "ids array<int>, decoded string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens and digests of its ids and of the text decoded from them."""
    coded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

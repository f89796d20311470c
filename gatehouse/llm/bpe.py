"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

A task splits its texts into words and encodes each distinct word once: frequent words come from a
transducer that every process maps into memory, others are merged exactly, many at a time.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.texts import slices
from gatehouse.llm.word_lexicon import WordLexicon, build
from gatehouse.session import ensure_checkpoint_dir

Transform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: Words of the corpus that the lexicon holds, the most frequent ones.
LEXICON_WORDS = 50_000
#: Encoded words that a task remembers; beyond that it starts afresh.
REMEMBERED = 400_000


#: Below are ASCII and the Latin letters with accents.
_LATIN = 0x250
_NOT_LATIN = re.compile("[^\\x00-\\u024f]")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """The rules of one vocabulary file: lower case, words split by class, an end-of-word suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(words)
        for name, kind in ((r"\p{L}", "L"), (r"\p{N}", "N")):
            words = words.replace(name, "".join(re.escape(c) for c in map(chr, range(_LATIN)) if unicodedata.category(c)[0] == kind))
        # The same pattern with its classes written out for Latin letters, which Python's own engine runs faster.
        self.latin_words = re.compile(words.replace(r"\s", "\t-\r \x85\xa0"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        characters = _byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.ending = np.array([vocab[c + self.suffix] for c in characters], np.int64)
        merges = [(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pairs, rank = np.unique(pairs, return_index=True)
        self.ranks, self.made = rank, made[rank]

    def split(self, text: str) -> list[str]:
        """Normalised words of a text in order; special tokens in it stay whole."""
        if "<|" not in text:
            return self._words(_normal(text))
        words = []
        for i, part in enumerate(self.specials.split(text)):
            words.extend([part] if i % 2 else self._words(_normal(part)))
        return words

    def _words(self, text: str) -> list[str]:
        return (self.words if _NOT_LATIN.search(text) else self.latin_words).findall(text)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, where each word's begin, and the end) by the merge rules: of all neighbouring pairs the earliest rule goes first.

        Words lie one after another in one array; each round applies every word's best rule at all
        of its places.
        """
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.ending[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        never = len(self.pairs)
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), never - 1)
            fits = (self.pairs[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(fits, self.ranks[at], never), never)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(owner)))
            best_here = np.repeat(best, sizes)
            finished = best_here == never
            if finished.any():
                done.append((owner[finished], symbols[finished]))
            chosen = (rank == best_here) & ~finished
            # In a run such as "aaa" every other place merges, from the left.
            places = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), places, 0))
            chosen &= (places - run_start) % 2 == 0
            where = np.flatnonzero(chosen)
            symbols[where] = self.made[at[where]]
            keep = ~finished
            keep[where + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owners, found = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owners, kind="stable")
        return found[order], np.append(0, np.cumsum(np.bincount(owners, minlength=len(words))))


def _normal(text: str) -> str:
    # str.lower() has a rule for a sigma at the end of a word, which the vocabulary doesn't know.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of letters over all texts, at most ``limit``, in code-point order.

    Words are taken by whole levels of frequency, so a short table of level sizes tells which to take and
    no more than ``limit`` words reach the driver. Those seen only once would gain nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    level = F.floor(8 * F.log2("count")).alias("level")
    counts = words.groupBy("word").count().where("count > 1").select("word", level).checkpoint()
    least, taken = None, 0
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > limit:
            break
        least = row["level"]
    return [] if least is None else sorted(r["word"] for r in counts.where(F.col("level") >= least).collect())


def ship_lexicon(spark: SparkSession, words: Iterable[str], tokenizer: str) -> str:
    """Compile words with their ids and have Spark copy the file to every executor; returns its name."""
    bpe = WordBpe(tokenizer)
    plain = sorted({w.encode() for w in words if bpe.split(w) == [w]}) or [b"a"]
    folder = tempfile.mkdtemp(prefix="lexicon-")
    # Spark knows a file by its name alone.
    path = os.path.join(folder, f"lexicon-{uuid.uuid4().hex}.npy")
    ids, cuts = bpe.merge(plain)
    build(((word, ids[a:b].tolist()) for word, a, b in zip(plain, cuts, cuts[1:])), path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def ship_tokenizer(spark: SparkSession, tokenizer: str) -> str:
    spark.sparkContext.addFile(tokenizer)
    return os.path.basename(tokenizer)


def encode(docs: DataFrame, tokenizer: str, words: Iterable[str] | None = None) -> DataFrame:
    """Replace ``text`` by ``token_ids``: the ids as little-endian unsigned 32-bit integers in one binary.

    ``tokenizer`` is the path of a vocabulary file on the driver; Spark copies it to the executors.
    ``words`` are those of the lexicon, the corpus's most frequent ones by default; they affect speed
    only. A null or empty text has no ids. Rows and other columns stay as they are.
    """
    docs = docs.drop("token_ids")
    return docs.mapInArrow(_encoder(docs, tokenizer, words), _encoded_schema(docs))


def round_trip(docs: DataFrame, tokenizer: str, words: Iterable[str] | None = None) -> DataFrame:
    """Encode as :func:`encode` does and add ``decoded`` as :func:`decode` does, in one pass of each task."""
    docs = docs.drop("token_ids", "decoded")
    to_ids, to_text = _encoder(docs, tokenizer, words), _decoder(docs.sparkSession, tokenizer)
    return docs.mapInArrow(lambda batches: to_text(to_ids(batches)), _decoded_schema(_encoded_schema(docs)))


def _encoded_schema(docs: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("token_ids", T.BinaryType()) if f.name == "text" else f for f in docs.schema.fields])


def _decoded_schema(encoded: T.StructType) -> T.StructType:
    return T.StructType([*encoded.fields, T.StructField("decoded", T.StringType())])


@lru_cache(maxsize=1)
def _rules(path: str) -> WordBpe:
    """A vocabulary's rules, read once per process."""
    return WordBpe(path)


def _encoder(docs: DataFrame, tokenizer: str, words: Iterable[str] | None) -> Transform:
    spark = docs.sparkSession
    lexicon_file = ship_lexicon(spark, frequent_words(docs) if words is None else words, tokenizer)
    tokenizer_file = ship_tokenizer(spark, tokenizer)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, lexicon = _rules(SparkFiles.get(tokenizer_file)), WordLexicon(SparkFiles.get(lexicon_file))
        special = {word: np.uint32(i).tobytes() for word, i in bpe.special.items()}
        memory = dict(special)
        for part in slices(batches, "text"):
            texts = [bpe.split(t or "") for t in part.column("text").to_pylist()]
            if len(memory) > REMEMBERED:
                memory = dict(special)
            new = list(set().union(*texts).difference(memory))
            memory.update(zip(new, _encoded(new, bpe, lexicon)))
            ids = pa.array([b"".join(map(memory.__getitem__, t)) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([ids if n == "text" else c for n, c in zip(part.schema.names, part.columns)], names=["token_ids" if n == "text" else n for n in part.schema.names])

    return rows


def _encoded(words: list[str], bpe: WordBpe, lexicon: WordLexicon) -> list[bytes]:
    if not words:
        return []
    raw = [w.encode() for w in words]
    lengths = np.array([len(w) for w in raw])
    places = lexicon.find(np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths, lengths)
    result = [b""] * len(words)
    seen, unseen = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
    for i, place in zip(seen.tolist(), places[seen].tolist()):
        result[i] = lexicon.run(place).astype("<u4").tobytes()
    if len(unseen):
        ids, cuts = bpe.merge([raw[i] for i in unseen])
        packed, ends = ids.astype("<u4").tobytes(), (4 * cuts).tolist()
        for i, a, b in zip(unseen.tolist(), ends, ends[1:]):
            result[i] = packed[a:b]
    return result


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``: the strings of the tokens in ``token_ids``, joined by spaces, special ones included."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoder(encoded.sparkSession, tokenizer), _decoded_schema(encoded.schema))


def _decoder(spark: SparkSession, tokenizer: str) -> Transform:
    tokenizer_file = ship_tokenizer(spark, tokenizer)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _rules(SparkFiles.get(tokenizer_file)).tokens
        for part in slices(batches, "token_ids"):
            texts = [" ".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    return rows

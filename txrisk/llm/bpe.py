"""Byte-pair encoding of whole documents by forced-boundary splitting, and decoding.

A merge can only ever join two neighbouring symbols that stand side by side inside some
vocabulary token. Where two neighbours never do, no merge crosses the place between them:
it is a certain cut. Each word is cut at all such places, the fragments are encoded
independently, and their ids are concatenated. Fragments are short and repeat often, so most
of the work is a table look-up, and even a word of a million letters is encoded piecewise.

The vocabulary is read from a ``tokenizers`` JSON file of the word-end kind: text is composed
(NFC), white space dropped, letters lower-cased, and the last symbol of a word carries the
suffix ``</w>``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import read, steps, with_fields

#: White space as the vocabulary's own pattern sees it (the Unicode property).
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, *range(0x2000, 0x200B))))
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: Separators that ``str.split`` knows beyond ``SPACE``.
EXTRA = regex.compile("[\x1c-\x1f]")
#: Remembered stretches of text; the table is emptied beyond this size.
REMEMBERED = 400_000
#: Rank of a pair that no merge joins.
NEVER = 1 << 30


def byte_symbols() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are
    represented by the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """Encodes texts with the vocabulary and merges of a ``tokenizers`` JSON document."""

    def __init__(self, spec: dict):
        model = spec["model"]
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        strings = {i: t for t, i in {**vocab, **self.special}.items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)])
        # A word starts as one symbol per byte: 0-255, and 256 more for the last byte of a word.
        letters = byte_symbols()
        self.first_ids = np.array([vocab[c] for c in letters] + [vocab[c + end] for c in letters], np.int64)
        number = {c: b for b, c in enumerate(letters)}
        self.joined = np.zeros((512, 512), bool)
        for token in vocab:
            ends = token.endswith(end) and len(token) > len(end)
            codes = [number[c] for c in (token[: -len(end)] if ends else token)]
            codes[-1] += 256 * ends
            self.joined[codes[:-1], codes[1:]] = True
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        # A merge can be applied at all its places at once if only later merges use its result.
        used = np.full(len(self.strings), NEVER)
        for side in (pairs >> 32, pairs & 0xFFFFFFFF):
            np.minimum.at(used, side, np.arange(len(pairs)))
        self.at_once = used[self.merged] > np.arange(len(pairs))
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids, ``NEVER`` where there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NEVER)

    def _merge(self, ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges many fragments side by side; ``last`` marks each fragment's last symbol.

        Every round applies to each unfinished fragment its earliest-learned merge, from the
        left and at all places that don't overlap. Returns the final ids and, for each, the position of its first symbol.
        """
        place = np.arange(len(ids))
        ranks = np.full(len(ids), NEVER)
        inner = np.flatnonzero(~last)
        ranks[inner] = self._ranks(ids[inner], ids[inner + 1])
        done_ids, done_places = [], []
        while len(ids):
            starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
            sizes = np.diff(np.append(starts, len(ids)))
            best = np.minimum.reduceat(ranks, starts)
            open_ = np.repeat(best < NEVER, sizes)
            done_ids.append(ids[~open_])
            done_places.append(place[~open_])
            best = np.repeat(best, sizes)[open_]
            ids, last, ranks, place = ids[open_], last[open_], ranks[open_], place[open_]
            if not len(ids):
                break
            hits = np.flatnonzero(ranks == best)
            # Neighbouring places overlap, so every second of them counts.
            runs = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
            number = np.arange(len(hits)) - np.repeat(runs, np.diff(np.append(runs, len(hits))))
            hits = hits[number % 2 == 0]
            fragment = np.cumsum(last)[hits] - last[hits]
            hits = hits[(np.diff(fragment, prepend=-1) > 0) | self.at_once[ranks[hits]]]
            ids[hits] = self.merged[ranks[hits]]
            last[hits] = last[hits + 1]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            hits = (np.cumsum(keep) - 1)[hits]
            ids, last, ranks, place = ids[keep], last[keep], ranks[keep], place[keep]
            ranks[hits] = NEVER
            right = hits[~last[hits]]
            ranks[right] = self._ranks(ids[right], ids[right + 1])
            left = hits[(hits > 0)] - 1
            left = left[~last[left]]
            ranks[left] = self._ranks(ids[left], ids[left + 1])
        order = np.argsort(places := np.concatenate(done_places), kind="stable")
        return np.concatenate(done_ids)[order], places[order]

    def _learn(self, stretches: list[str]) -> None:
        """Encodes stretches of text without white space and remembers their packed ids."""
        words = [[s] if s.isalpha() else WORDS.findall(s) for s in stretches]
        encoded = [w.encode() for group in words for w in group]
        symbols = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
        ends = np.cumsum([len(w) for w in encoded])
        symbols[ends - 1] += 256
        last = np.zeros(len(symbols), bool)
        last[:-1] = ~self.joined[symbols[:-1], symbols[1:]]  # the forced boundaries
        last[ends - 1] = True
        ids, places = self._merge(self.first_ids[symbols], last)
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, words)])]
        cuts = (np.searchsorted(places, bounds) * 4).tolist()
        packed = ids.astype(np.int32).tobytes()
        self.known.update(zip(stretches, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """Normalised text cut at white space."""
        if not text.isascii():
            # Each capital sigma becomes the same small letter, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace(chr(0x3A3), chr(0x3C3))
        text = text.lower()
        return [s for s in regex.split(f"[{SPACE}]+", text) if s] if EXTRA.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts; special tokens written in a text become their own ids."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.special_pattern.split(t) if "<|" in t else [t] for t in texts]
        parts = [[[p] if p in self.special else self._stretches(p) for p in text] for text in split]
        self.known.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        new = list({s for text in parts for part in text for s in part if s not in self.known})
        if new:
            self._learn(new)
        known = self.known
        found = [np.frombuffer(b"".join([known[s] for part in text for s in part]), np.int32) for text in parts]
        for s in new:
            if len(s) > 64:
                del known[s]
        return found

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of id lists: the tokens' strings joined by one space (such vocabularies carry
        no decoder of their own)."""
        tokens = pc.take(self.strings, ids.flatten())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``token_ids`` (array of int) and ``decoded`` (the text decoded from those ids).

    ``docs`` needs a column ``text``; its other columns pass through, existing columns named
    ``token_ids`` or ``decoded`` are replaced. A null or empty text has no ids and decodes to
    the empty text. ``vocabulary`` is the path of the vocabulary file on the machine that
    plans the job; its content travels to the tasks, a few MB whatever the size of the corpus.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("token_ids", "decoded")
    added = [pa.field("token_ids", pa.list_(pa.int32())), pa.field("decoded", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(json.loads(spec.value))
        for batch in batches:
            for part in steps(batch):
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, encoder.decode(lists)], schema=pa.schema([*part.schema, *added])
                )

    return docs.mapInArrow(run, with_fields(docs, token_ids="array<int>", decoded="string"))


def with_digests(encoded: DataFrame) -> DataFrame:
    """Adds ``n_tokens`` and SHA-256 digests of the ids (written in decimal, joined by one
    space) and of the decoded text to the result of :func:`encode_documents`."""
    return encoded.select(
        "*",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: token count and digests of the token ids and of the decoded text.

    Comparing digests between two runs or two libraries shows at once whether any document is
    tokenised differently. ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return with_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")

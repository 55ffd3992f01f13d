"""Token alignment against a plain one, byte by byte."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts: list) -> list[tuple]:
    """Compares every token of one tokenizer with every token of the other."""
    a_tokenizer = Tokenizer.from_file(FILES[0])
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=FILES[1])

    def b_bytes(i):
        piece = b_tokenizer.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b_tokenizer.is_byte(i) else piece.replace("▁", " ").encode()

    all_links, found = [], []
    for text in texts:
        a, b, groups = [], [], [[[], []]]
        if text:
            encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
            raw, at = (" " + text).encode(), 0
            # A byte-level token has one character for each byte.
            for i, token in zip(encoding.ids, encoding.tokens):
                a.append((i, at, at + len(token)))
                at += len(token)
            assert at == len(raw)
            ids = b_tokenizer.encode(text)
            if b"".join(map(b_bytes, ids)) == raw:
                at = 0
                for i in ids:
                    b.append((i, at, at + len(b_bytes(i))))
                    at = b[-1][2]
            else:
                a = []
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[[i for i, _, e in side if start < e <= end] for side in (a, b)] for start, end in zip([0, *cuts], cuts)]
        all_links += links
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        found.append((len(a), len(b), len(groups), links, written))
    counts = collections.Counter(all_links)
    most = collections.Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
         written and hashlib.sha256(written.encode()).hexdigest())
        for n_a, n_b, n_groups, links, written in found
    ]


# Made-up texts around the tokenizers' rules.
TEXTS = [
    None, "", " ", "a", "Hello world, hello!", "  two  spaces  ", "tabs\tand\r\nlines\n", "naïve café 漢字 \U0001f642́", "already▁marked",
    "<|endoftext|> </s> <s> <0x41>", "\x00\x01 zero", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20, "Hello world, hello!", " 　  wide", "ﬁ ① ½",
]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("frequent", [1, 50, 1 << 19])
def test_alignment_equals_the_plain_one(spark, odd, frequent):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").where(F.length("text") < 900).limit(60).collect()]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(None, None, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    aligned = alignment.align(docs, *FILES)
    got = alignment.score_links(aligned, alignment.count_pairs(aligned), frequent)
    assert got.columns[:2] == ["doc_id", "text"] and "pairs" not in got.columns
    want = plain_alignment([*texts, None])
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in got.collect()}
    assert found == dict(zip([*range(len(texts)), None], want))
    assert found[8][0] == 0 and found[1] == (0, 0, 0, 0, 0, 0, "")


def test_alignment_of_nothing(spark):
    aligned = alignment.align(spark.createDataFrame([], "text string"), *FILES)
    assert alignment.score_links(aligned, alignment.count_pairs(aligned)).count() == 0


def test_byte_level_ids_equal_the_library():
    library = Tokenizer.from_file(FILES[0])
    library.encode_special_tokens = True
    encode, _ = alignment.byte_level(FILES[0])
    texts = [f"a{chr(c)}1{chr(c)} {chr(c)}{chr(c)}b" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for some in (texts, [t or "" for t in TEXTS], [" " * 300_000 + "x", "y"]):
        want = library.encode_batch([" " + t for t in some], add_special_tokens=False)
        assert encode(some).ids.tolist() == [i for e in want for i in e.ids]


def test_groups_break_where_both_have_a_cut():
    found = alignment.coalesce(np.array([2, 3, 1, 4]), np.array([1, 1, 4, 2, 2]))
    assert found.order.tolist() == [0, 4, 5, 1, 2, 6, 3, 7, 8]
    assert found.group.tolist() == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert list(zip(found.a.tolist(), found.b.tolist())) == [(0, 0), (0, 1), (1, 2), (2, 2), (3, 3), (3, 4)]

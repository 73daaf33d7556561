"""Alignment of two vocabularies against a search for common ends, text by text, on made-up texts."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sellerlake.llm import alignment
from sellerlake.llm.bpe import byte_characters
from sellerlake.llm.shared import stored, vocabulary_text

RANDOM = random.Random(3)
TEXTS = [None, "", " ", "a  b\n\n c ", "x ▁ y", "<|endoftext|> q", "<s> </s> <0x41>", "\x00", "é日本🎉  \t z", "a " * 60, "don't  12 ", "internationalisation of tokenisers"]
TEXTS += ["".join(RANDOM.choice("ab é日 \n\t▁<>s12'🎉  ") for _ in range(RANDOM.randint(1, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return vocabulary_text(os.path.join(folder, "byte_bpe_50k.json")), f.read()


def by_hand(text, left, right, byte, names):
    """Groups of ``(left ids, right ids)``."""
    if not text:
        return []
    a, b = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
    spelled_a = [bytes(byte[c] for c in names[i]) for i in a]
    spelled_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return []
    ends_a, ends_b = [*accumulate(map(len, spelled_a))], [*accumulate(map(len, spelled_b))]
    groups, i, j = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def test_groups_and_links_match_brute_force(spark, vocabularies):
    spec, model = vocabularies
    left, right = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    left.encode_special_tokens = True
    byte, names = {c: b for b, c in enumerate(byte_characters())}, {i: w for w, i in left.get_vocab().items()}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "kept")], "doc_id int, text string, links string").repartition(3)
    found = alignment.rate_links(stored(alignment.align(docs, spec, model, ["doc_id"]), "aligned")).collect()
    assert len(found) == len(TEXTS) + 1

    wanted = {i: by_hand(t, left, right, byte, names) for i, t in enumerate(TEXTS)}
    counts = Counter((a[-1], b[-1]) for row in found for a, b in wanted[row.doc_id])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for row in found:
        groups = wanted[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_left, row.n_right) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_links, row.n_best, row.count_sum) == (len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))


def test_empty_table(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert alignment.rate_links(stored(alignment.align(docs, *vocabularies, ["doc_id"]), "aligned")).isEmpty()

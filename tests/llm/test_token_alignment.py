"""Token alignment against cuts found by comparing all token ends; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tucano.llm import token_alignment

TEXTS = [
    "The quick brown fox", " two  spaces\n\n  and\ttabs \r\n ", "naïve café – 漢字かな 😀😀", "<s> <|endoftext|> <0x41> </s>", "a▁b", "", None,
    "x y　z", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "unbelievable antidisestablishmentarianism", "The quick brown fox", "1234567890 3.14159",
]


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def cuts(text, a, b):
    """Groups of the ids of both sides; None for the one kind of text that pieces change, which holds their mark for a space."""
    if "▁" in text:
        return None
    left, plain = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    sizes = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in plain]
    shown = {x: y for y, x in a.get_vocab().items()}
    left_ends, right_ends = np.cumsum([len(shown[i]) for i in left.ids]), np.cumsum(sizes)
    groups, i, j = [], 0, 0
    for end in sorted({*left_ends.tolist()} & {*right_ends.tolist()}):
        x, y = np.searchsorted(left_ends, end) + 1, np.searchsorted(right_ends, end) + 1
        groups.append((left.ids[i:x], plain[j:y]))
        i, j = x, y
    return groups


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_summary_matches_all_ends(spark, folder, broadcast_bytes):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    draw = random.Random(4)
    texts = [*TEXTS, *(" ".join(draw.choices("the cat sat un able naïve 42 (x) Zürich, foo.bar\n".split(" "), k=60)) for _ in range(8))]
    groups = [cuts(t, a, b) if t else None for t in texts]
    linked = [Counter((x, y) for g in found or [] for x in g[0] for y in g[1]) for found in groups]
    count = Counter(pair for own in linked for pair in own)
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    wanted = Counter()
    for i, (found, own) in enumerate(zip(groups, linked, strict=True)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found or [])
        best = sum(n for pair, n in own.items() if count[pair] == most[pair[0]])
        sizes = [sum(len(g[side]) for g in found or []) for side in (0, 1)]
        wanted[(i, *sizes, len(found or []), own.total(), best, sum(n * count[p] for p, n in own.items()), text and hashlib.sha256(text.encode()).hexdigest())] += 1
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, row string, pairs string")
    assert Counter(map(tuple, token_alignment.alignment_summary(docs, folder, broadcast_bytes).collect())) == wanted


def test_aligned_tokens_give_ids_and_starts(spark, folder):
    docs = spark.createDataFrame([(1, "The quick fox"), (None, ""), (None, None)], "doc_id long, text string")
    rows = {(r.doc_id, r.a is None): r for r in token_alignment.aligned_tokens(docs, folder).collect()}
    one = rows[1, False]
    assert one.a_starts[0] == one.b_starts[0] == 0 and (one.a_starts[-1], one.b_starts[-1]) == (len(one.a), len(one.b))
    assert (None, True) in rows and token_alignment.aligned_tokens(docs.where("false"), folder).isEmpty()


def test_long_stretches_and_wide_groups(monkeypatch):
    draw = np.random.default_rng(5)
    for density in (0.02, 0.3, 0.9):
        ends = np.arange(1, 3000)
        a, b = (np.append(ends[draw.random(len(ends)) > density], 3000) for _ in range(2))
        starts = token_alignment.group_starts(a, b)
        shared = np.intersect1d(a, b)
        assert np.array_equal(starts[0], np.append(0, np.searchsorted(a, shared) + 1)) and np.array_equal(starts[1], np.append(0, np.searchsorted(b, shared) + 1))
        found = token_alignment.Alignment(a % 7, b % 5, *starts)
        before = token_alignment.links(found)
        monkeypatch.setattr(token_alignment, "WIDE_GROUP", 3)
        assert all(map(np.array_equal, before, token_alignment.links(found)))
        monkeypatch.undo()

"""Repeated byte strings against a count of all strings of the wanted length."""

import random
from collections import Counter

import numpy as np
import pytest

from retentio.llm import repeats

SCHEMA = "doc_id long, text string, uid string, kept string, size string"


def plain(texts, length):
    """Per text the removed ranges and the remaining bytes."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone)).tolist()
        result.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone[1:]) if not g)))
    return result


def made_up_texts(rng, count):
    """Texts put together from shared passages, cut anywhere, with noise between them."""
    letters = "abcdefgh é汉"
    passages = ["".join(rng.choices(letters, k=rng.randrange(50, 900))) for _ in range(12)] + ["ab" * 300, "x" * 500]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += [p[a:a + rng.randrange(1000)], "".join(rng.choices(letters, k=rng.choice([0, 1, 5, 300])))]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("length, block, piece", [(200, 2000, 1 << 20), (200, 3, 700), (32, 5, 1 << 20)])
def test_equals_count_of_all_strings(spark, monkeypatch, length, block, piece):
    monkeypatch.setattr(repeats, "PIECE_BYTES", piece)
    rng = random.Random(length + block)
    texts = [None, "", "short", "z" * length, "y" * (length + 1)] + made_up_texts(rng, 300)
    table = spark.createDataFrame([(i, t, *"cla") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = repeats.cut_repeats(table, length, block).collect()
    assert len(rows) == len(texts)
    expected = plain(texts, length)
    for r in rows:
        removed, kept = expected[r.doc_id]
        assert [tuple(x) for x in r.removed] == removed, r.doc_id
        assert bytes(r.kept) == kept and r.n_bytes == len((texts[r.doc_id] or "").encode())


def test_equal_rows_and_empty_table(spark):
    texts = ["".join(random.Random(i).choices("abcdefgh ", k=600)) for i in range(3)]
    table = spark.createDataFrame([(i, t, *"cla") for i, t in enumerate(texts)] + [(None, texts[0], *"cla"), (1, texts[1], *"cla")], SCHEMA)
    assert sorted((r.doc_id is None, r.doc_id, len(r.kept)) for r in repeats.cut_repeats(table).collect() if r.doc_id is not None) == [
        (False, 0, 0), (False, 1, 0), (False, 1, 0), (False, 2, 600)]
    assert repeats.cut_repeats(table.limit(0)).count() == 0


def test_suffix_ranks_follow_sorted_order():
    data = np.frombuffer(b"banana bandana banana", np.uint8)
    for length in (8, 11, 16):
        strings = [data[i:i + length].tobytes() for i in range(len(data))]
        places = {s: k for k, s in enumerate(sorted(set(strings)))}
        assert repeats.suffix_ranks(data, length).tolist() == [places[s] for s in strings]

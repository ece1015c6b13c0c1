"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random
import re

from retentio.llm import periodic

SCHEMA = "doc_id long, text string, runs string, collapsed string, best string, start string"


def plain(text):
    """(runs, collapsed text) by comparing every word with the one a period before."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    part = words[start:i]
                    if not any(part[p:] == part[:-p] for p in range(1, q)):
                        runs.append((start, i - start, q))
                start = i - q + 1
    runs.sort(key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(rng):
    parts = []
    for _ in range(rng.randrange(6)):
        period = [rng.choice("abcdé") * rng.randrange(1, 3) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 20, 60]))]
        length = rng.choice([23, 24, 25, 3 * len(period) - 1, 3 * len(period), 5 * len(period) + 2])
        parts += (period * length)[:length]
        parts += [str(rng.randrange(rng.choice([3, 10**6]))) for _ in range(rng.randrange(30))]
    return "".join(w + rng.choice([" ", "  ", "\n", "\t ", "\r\n"]) for w in parts)


def test_equals_search_of_all_periods(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a " * 24, "a " * 23, "  a b" * 5000, "x y z " * 9, "a\0b c " * 12] + [made_up_text(rng) for _ in range(600)]
    table = spark.createDataFrame([(i, t, *"clsh") for i, t in enumerate(texts)], SCHEMA)
    rows = table.select("doc_id", periodic.periodic_text("text").alias("f")).select("doc_id", "f.*").collect()
    digests = {r.doc_id: r for r in periodic.run_digests(table).collect()}
    several = 0
    for r in rows:
        runs, text = plain(texts[r.doc_id])
        several += len(runs) > 1
        assert [tuple(x) for x in r.runs] == runs and r.collapsed == text
        d = digests[r.doc_id]
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert several > 50
    short = periodic.collapsed_documents(table)
    assert short.columns == table.columns and short.where("doc_id = 5").first().text == "a b"


def test_long_texts_and_empty_table(spark):
    ordinary = " ".join(f"w{i * i % 7919}" for i in range(300_000))
    texts = ["same " * 300_000, "one two three " * 100_000, ordinary, ordinary + " " + "again and again " * 50_000]
    table = spark.createDataFrame([(i, t, *"clsh") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in periodic.run_digests(table).collect()}
    assert [rows[i].period for i in range(4)] == [1, 3, 7919, 3]
    assert rows[3].n_runs == rows[2].n_runs + 1
    assert periodic.run_digests(table.limit(0)).count() == 0

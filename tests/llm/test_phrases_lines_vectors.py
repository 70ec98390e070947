"""Phrases, shared lines and whitening against plain versions on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from conntrail.llm import collocations, repeated_lines, whitening

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def _best_phrases(rows, min_count, top):
    """All phrases counted and scored one by one."""
    counts, sizes, best = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, seen in counts.items():
        scored = []
        for phrase, a in seen.items():
            around = [n for longer, n in seen.items() if len(longer) == 3 and n >= min_count and phrase in (longer[:2], longer[1:])]
            if len(phrase) > 1 and a >= min_count and not any(100 * n >= 50 * a for n in around):
                cuts = [(1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            best.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return best


def test_phrases_match_plain_counts(spark):
    draw = random.Random(1)
    words = ["New", "york", "de", "es", "é😀", "a", "b", "machine", "learning", "|"]
    rows = [(draw.choice(["de", "es", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ":"]) for _ in range(60))) for _ in range(80)]
    rows += [("de", "one fixed expression that never changes at all")] * 12 + [("de", None), ("es", ""), (None, " \n,,"), ("xx", "alone")]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, node int, cut string")
    wanted = _best_phrases(rows, 10, 30)
    found = collocations.collocations(table, top=30).collect()
    assert {tuple(row)[:8] for row in found} == wanted and len(found) == len(wanted)
    fixed = {row["phrase"]: row["expression_words"] for row in found}
    assert fixed["fixed expression that"] == 8
    assert collocations.collocations(table.limit(0)).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 3_000_000_077
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // (left * right)


def test_circles_have_no_length(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (10, 11), (11, 12), (12, 13), (20, 21), (20, 22)], "node long, next long")
    lengths = {row["node"]: row["words"] for row in collocations.expression_lengths(edges).collect()}
    assert lengths == {10: 5, 11: 5, 12: 5, 13: 5}


def test_shared_lines_match_plain_counts(spark):
    shared = ["This notice stands under every article of the site.", "é" * 40, "é" * 39, "short line", " " * 60]
    draw = random.Random(2)
    rows = [(k, "\n".join(draw.choice([*shared, shared[0].upper() + " \t", f"Only document number {k} has this line in its text."]) for _ in range(6)), 1) for k in range(40)]
    rows += [(100, None, 1), (101, "", 1), (102, "\n\n", 1), (3, shared[0], 1), (None, shared[0] + "\nx", 1)]
    rows += [(200 + k, "Four documents are too few to lose this long line.", 1) for k in range(4)]
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if doc is None else doc)
    owner = {line: max(docs) for line, docs in holders.items() if len(docs) >= 5}
    wanted = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if owner.get(key(line), doc) == doc]
        wanted.append((str(doc), "\n".join(kept), len(lines), len(lines) - len(kept)))
    table = spark.createDataFrame(rows, "doc_id long, text string, line int")
    found = [(str(r[0]), *r[1:]) for r in repeated_lines.drop_repeated_lines(table).collect()]
    assert sorted(found) == sorted(wanted) and len(owner) == 2
    assert repeated_lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_whitening_matches_full_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((400, 40)) * np.linspace(3, 1, 40)).astype(np.float32)
    vectors[300:] = vectors[:100]
    odd = [None, [None] + [0.0] * 39, [float("nan")] * 40, [float("inf")] * 40, [], [1.0]]
    table = spark.createDataFrame(
        [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1000 + k, v, 1) for k, v in enumerate(odd)], "vec_id long, embedding array<float>, component int")
    found = whitening.whiten(table, components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fitted.T, bias=True))
    wanted = (x - sums / n) @ basis[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-6
    assert found["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(found["explained"][:4], values[:-5:-1] / values.sum(), rtol=1e-9) and found["identity_error"].max() < 1e-9
    assert set(found["n"]) == {n}


def test_whitening_of_flat_and_empty_tables(spark):
    flat = spark.createDataFrame([(k, [float(k), 2.0 * k, 5.0]) for k in (1, 1, 2, 3)] + [(9, None)], "vec_id long, embedding array<double>")
    found = whitening.whiten(flat).collect()
    assert len(found) == 4 and {row["component"] for row in found} == {1} and abs(found[0]["explained"] - 1) < 1e-9
    assert whitening.whiten(flat.filter("vec_id = 1")).count() == 0
    assert whitening.whiten(flat.limit(0)).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

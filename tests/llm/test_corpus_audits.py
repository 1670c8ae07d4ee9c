"""Manifest proofs, filter interactions and the quality classifier against plain
restatements, on rows made up here."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from dimstack.llm import filter_audit, quality_classifier
from dimstack.llm.manifest import check_documents, write_manifest
from dimstack.llm.quality_classifier import score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, node int"
ODD = [None, "", " \n\t", "one", "É é 漢字\n😀\n", "x" * 200_000, "many words " * 20_000]


def _table(spark, rows):
    """Rows of doc_id, source and text, with columns that operators use inside."""
    return spark.createDataFrame([(i, t, None if i == 3 else "en", s, len(t or ""), "own", 7) for i, s, t in rows], SCHEMA)


# ---------------------------------------------------------------- manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(bottom):
    levels = [bottom]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def _proofs(rows, changed):
    """Per row: leaf, root of the source, root, hash of the proof, and the root
    that the changed row leads to."""
    sources = {}
    for k in sorted(range(len(rows)), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, _leaf(rows[k]))):
        sources.setdefault(rows[k][1], []).append(k)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([_leaf(rows[k]) for k in sources[s]]) for s in names}
    top, found = _levels([trees[s][-1][0] for s in names]), {}
    for number, source in enumerate(names):
        for place, k in enumerate(sources[source]):
            folded, beside = _leaf(changed[k]), []
            for levels, at in ((trees[source], place), (top, number)):
                for level in levels[:-1]:
                    run = level[at // 3 * 3 : at // 3 * 3 + 3]
                    beside += [x for n, x in enumerate(run) if n != at % 3]
                    run[at % 3] = folded
                    folded, at = _hash(*run), at // 3
            found[k] = (_leaf(rows[k]), trees[source][-1][0], top[-1][0], _hash(*beside), folded, folded == top[-1][0])
    return [found[k] for k in range(len(rows))]


def _check(spark, given, changed_text, path):
    docs = _table(spark, given).repartition(3)
    write_manifest(docs, path)
    found = check_documents(docs.withColumn("text", changed_text(F.col("text"))), path).collect()
    return Counter(tuple(r) for r in found)


def test_manifest_proofs(spark, tmp_path):
    rnd = random.Random(3)
    for name, given in {
        "one": [(5, "a", "text")],
        "one source": [(k, None, f"text {k}") for k in range(4)],
        "many": [(k, rnd.choice(["a", "b", "B", "é", "", None, "rare" + str(k % 30)]), rnd.choice([*ODD, f"line\n{k}"])) for k in range(90)],
    }.items():
        rows = [(i, s, None if i == 3 else "en", len(t or ""), t) for i, s, t in given]
        changed = [(*r[:4], r[4].replace("\n", "") if r[4] else r[4]) for r in rows]
        expected = Counter((r[0], *p) for r, p in zip(rows, _proofs(rows, changed)))
        assert _check(spark, given, lambda t: F.translate(t, "\n", ""), str(tmp_path / name)) == expected


def test_manifest_of_repeated_rows_and_null_ids(spark, tmp_path):
    given = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (None, None, "z"), (2, "a", None)]
    intact = _check(spark, given, lambda t: t, str(tmp_path / "a"))
    assert intact.total() == 6 and all(r[-1] for r in intact)
    stranger = _table(spark, [(77, "a", "x"), (2, "a", "")])
    found = {r.doc_id: r for r in check_documents(stranger, str(tmp_path / "a")).collect()}
    assert tuple(found[77])[1:] == (None,) * 5 + (False,) and found[2].leaf and not found[2].verified
    write_manifest(_table(spark, []), str(tmp_path / "b"))
    assert check_documents(_table(spark, []), str(tmp_path / "b")).count() == 0
    assert [r.verified for r in check_documents(stranger, str(tmp_path / "b")).collect()] == [False, False]


# ----------------------------------------------------- filter interactions


def _orders(docs, labels):
    first, counts = {}, Counter()
    for k, (i, source, text) in enumerate(docs):
        if i is not None:
            first[text or ""] = min(first.get(text or "", (i, source or "", k)), (i, source or "", k))
    for k, (i, source, text) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        faults = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] != (i, source or "", k),
        }
        marks = [(q == 1, t == 1) for j, q, t in labels if j == i and i is not None]
        counts[source or "", frozenset(f for f in faults if faults[f]), any(q for q, _ in marks), any(t for _, t in marks)] += 1
    found, shapley = {}, Counter()
    for part in {k[0] for k in counts}:
        own = [(k[1:], n) for k, n in counts.items() if k[0] == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                gone = set(order[:step])
                removed = [(k, n) for k, n in own if name in k[0] and not k[0] & gone]
                total = sum(n for _, n in removed)
                shapley[part, name] += total
                found[part, "".join(order), step + 1] = (
                    sum(n for k, n in own if not k[0] & (gone | {name})), total, sum(n for k, n in own if name in k[0]) - total,
                    sum(n for k, n in own if k[0] == {name}), sum(n for k, n in removed if k[1]), sum(n for k, n in removed if k[2]),
                )
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_filter_interactions_follow_smaller_ids(spark, tmp_path):
    rnd = random.Random(8)
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join(rnd.sample(words, k=60)) for _ in range(5)] + ["w1 w2 " * 40, "SHOUTED WORDS", "a # mark", *ODD[:5]]
    docs = [(i, rnd.choice(["a", "b", None]), rnd.choice(texts)) for i in range(300)]
    docs += [docs[7], docs[7], (docs[7][0], "other", docs[7][2]), (None, "a", texts[0]), (None, "a", texts[0]), (400, "", texts[1])]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 300, 2)] + [(4, 1, 0), (4, 0, 1), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    files, state = (str(tmp_path / name) for name in ("docs", "state"))
    # Large ids come first, so that later files take back what was counted.
    in_order = sorted(docs, key=lambda d: -(d[0] or 0))
    for k in range(0, 200, 40):
        _table(spark, in_order[k : k + 40]).coalesce(1).write.mode("append").parquet(files)
    filter_audit.count_failures(spark, files, marks, state)
    # Files that arrive later are added to the stored state.
    _table(spark, in_order[200:]).coalesce(1).write.mode("append").parquet(files)
    found = filter_audit.compare_orders(filter_audit.count_failures(spark, files, marks, state)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _orders(docs, labels) and len(found) == 600 * 4
    again = filter_audit.audit_filters(spark, files, marks).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    _table(spark, []).write.parquet(str(tmp_path / "empty"))
    assert filter_audit.audit_filters(spark, str(tmp_path / "empty"), marks).count() == 0


# ------------------------------------------------------ quality classifier


def test_quality_of_held_out_documents(spark):
    rnd = random.Random(6)
    syllables = "ba ko mi tu re sa lo ne".split()

    def word():
        return "".join(rnd.choices(syllables, k=rnd.randint(1, 4)))

    def text(good):
        words = [word() for _ in range(rnd.randint(5, 80))]
        if good:
            return " ".join(words) + "."
        return rnd.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(w + " " + w + " " + w for w in words[:20])])

    rows = [(i, i % 4 != 0) for i in range(600)]
    docs = _table(spark, [(i, "a", text(good)) for i, good in rows] + [(1000 + k, "a", t) for k, t in enumerate(ODD)] + [(None, None, "x"), (1, "a", "x")])
    labels = spark.createDataFrame([(i, int(good)) for i, good in rows if i % 5] + [(7, None), (None, 1), (1001, 3)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == 609 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([(score[i] >= 0.5) == good for i, good in rows if i % 5 == 0]) > 0.95
    assert {r.score for r in score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_coordinate_descent_finds_the_least_loss(monkeypatch):
    monkeypatch.setattr(quality_classifier, "PASSES", 3000)
    monkeypatch.setattr(quality_classifier, "STILL", 1e-9)
    rnd = np.random.default_rng(2)
    points = rnd.normal(size=(40, 3))
    sides = np.where(points @ [1.0, -2.0, 0.5] + 0.3 * rnd.normal(size=40) > 0, 1, -1)
    weights, level = quality_classifier.fit_hinge([(np.arange(3), p, 1.0) for p in points], sides)

    def loss(w):
        return w @ w / 2 + quality_classifier.COST * np.maximum(0, 1 - sides * (points @ w[:3] + w[3])).sum()

    best = np.array([*weights[:3], level])
    assert all(loss(best) <= loss(best + step) + 1e-6 for step in 0.05 * rnd.normal(size=(500, 4)))

"""Corpus operators against brute force, on small made-up rows with nulls, repeats and clashing columns."""

import base64
import collections
import hashlib
import io
import json
import re
import zipfile

import numpy as np
import pytest

from emporion.llm import exact_dedup, near_dedup, neighbours, sharding, toxicity, web_archive
from emporion.llm.components import components
from emporion.llm.words import text_blocks

import pyarrow as pa


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i % 90, None if i % 7 == 0 else "x" * i, 0, i) for i in range(100)] + [(None, "n", 1, 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot_ int")
    got = sharding.write_shards(docs, str(tmp_path), 7, "doc_id", "text", bucket_bytes=900).collect()
    assert len(got) == 102
    sizes = collections.Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    ordered = [r.slot_ for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert ordered != sorted(ordered)


def test_shards_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.write_shards(docs, str(tmp_path), 4, "doc_id", "text").count() == 0


def test_quotient_filters_merge_without_loss():
    values = np.random.default_rng(2).integers(0, 1 << 63, 500).astype(np.uint64)
    values = np.concatenate([values, values[:90], values[:9]])
    parts = [exact_dedup.QuotientFilter.build(p) for p in np.array_split(values, 4)]
    merged = parts[0].merge(*parts[1:])
    want = collections.Counter(values.tolist())
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == want
    assert all(merged.count(v) == n for v, n in list(want.items())[:60]) and merged.count(12345) == 0


def test_exact_groups(spark, tmp_path):
    texts = ["a b", "a\t\n b", "a b ", None, "", "c", "a b", " ", "C"]
    rows = [(9 - i, t) for i, t in enumerate(texts)] + [(None, "c")]
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), "doc_id", "text").collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    keep, size = {}, collections.Counter(plain)
    for (key, _), t in zip(rows, plain):
        keep[t] = min(k for k in (key, keep.get(t)) if k is not None)
    want = sorted((str(k), keep[t], size[t], k == keep[t], hashlib.sha256(t.encode()).hexdigest()) for (k, _), t in zip(rows, plain))
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == want


def bag(text):
    words = (text or "").split()
    return collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    first = [f"w{i}" for i in rng.integers(0, 4, 900)]  # few words: many repeated shingles
    second = first[:700] + [f"w{i}" for i in rng.integers(0, 4, 300)]
    texts = [" ".join(first), " ".join(second), "a b", "a  b", "", None]
    block = next(text_blocks(pa.array(texts, pa.string())))
    owner, values, counts, _ = near_dedup.count_bags(*near_dedup.shingles(block))
    marks = near_dedup.signatures(owner, values, counts, len(block), 4000)
    for i, j in ((0, 1), (2, 3), (4, 5), (0, 2)):
        assert abs((marks[i] == marks[j]).mean() - similarity(texts[i], texts[j])) < 0.04


@pytest.mark.parametrize("block", [4, 2048])
def test_near_classes_match_all_pairs(spark, tmp_path, block):
    rng = np.random.default_rng(5)
    texts = []
    for topic in range(3):
        words = [f"t{topic}w{i}" for i in range(120)]
        texts.append(" ".join(words))
        for _ in range(12):
            copy = list(words)
            for at in rng.integers(0, 120, rng.integers(1, 6)):
                copy[at] = f"n{rng.integers(1 << 30)}"
            texts.append(" ".join(copy))
    texts += [texts[0], None, "", "short one", "short  one", "lonely text of six words here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs, str(tmp_path), "doc_id", "text", block).collect()}
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert got == dict(enumerate(want))


def test_large_groups_send_rows_in_proportion(spark, tmp_path):
    groups = spark.range(1000).selectExpr("cast(cast(id AS string) AS binary) AS node", "cast('0' AS binary) AS label", "20 AS blocks")
    assert near_dedup.dealt_cells(groups).count() == 2000
    one = groups.select("node", "label")
    assert near_dedup.remaining_cells(groups, one, str(tmp_path / "one")).isEmpty()
    but_three = one.where("cast(node AS string) NOT IN ('7', '8', '9')")
    assert near_dedup.remaining_cells(groups, but_three, str(tmp_path / "three")).count() == 1000 + 3 * 20


def test_components_of_a_chain(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(5, 5)], "a long, b long")
    labels = {r.node: r.label for r in components(links, str(tmp_path), "chain").collect()}
    assert len(labels) == 61 and len({labels[i] for i in range(31)}) == 1 and len(set(labels.values())) == 2


def test_nearest_by_inner_product(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(900, 16)) * rng.uniform(0.2, 3, (900, 1))).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (920, [0.0] * 16), (940, [float("nan")] + [1.0] * 15), (960, [None] + [1.0] * 15), (980, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, frame.vec_id % 20 == 0, str(tmp_path), "vec_id", "embedding", 20, shard_rows=400).collect()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(exact, -np.inf)
    want = {(q, int(v)) for q in range(0, 900, 20) for v in np.argsort(-exact[q], kind="stable")[:20]}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want) and len(got) == len(want)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in got)


def test_nearest_among_many_equal_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[rng.permutation(900)[:400]] = 3 * vectors[0]
    vectors[0] = vectors[20] = 2 * vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[0]] * 30  # a row delivered again and again must not hide the others with its vector
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    asks = frame.vec_id.isin(20, 40, 60, 80, 100)
    got = neighbours.nearest(frame, asks, str(tmp_path), "vec_id", "embedding", 20, shard_rows=1000).collect()
    ids = np.array([i for i, _ in rows])
    for q in (20, 40, 60, 80, 100):
        exact = vectors[ids].astype(float) @ vectors[q].astype(float)
        want = [int(ids[i]) for i in np.lexsort((ids, -exact)) if ids[i] != q][:20]
        found = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(found) == 20 and sum((collections.Counter(found) & collections.Counter(want)).values()) >= 18


def test_toxicity_filters_learn_from_long_texts(monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 1)
    texts = [np.arange(20_000, dtype=np.uint64) % 50 + i % 2 for i in range(10)]
    marks = np.arange(10, dtype=np.float32) % 2
    after_one = toxicity.train(texts, marks, 0.5)
    assert after_one.bias.any()  # it starts at zero and moves only with the filters


def test_toxicity_learns_words_and_ignores_language(spark):
    rng = np.random.default_rng(6)
    # Made-up texts; "vile" and "awful" stand in for toxic words.
    rows, labels = [], []
    for i in range(600):
        words = [f"w{j}" .translate(str.maketrans("0123456789", "abcdefghij")) for j in rng.integers(0, 200, 40)]
        toxic = int(i % 4 == 0)
        if toxic:
            words[rng.integers(40)], words[rng.integers(40)] = "Vile,", "awful."
        rows.append((i, " ".join(words), "en" if i % 2 else None))
        labels.append((i, toxic))
    rows += [(1000, None, "en"), (1001, "", None)]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, marks).collect()}
    held = [i for i in range(600) if got[i].held_out]
    assert len(got) == 602 and np.mean([got[i].predicted == labels[i][1] for i in held]) > 0.95
    assert got[1000].score == got[1001].score and not got[1000].predicted
    assert toxicity.toxicity(docs, marks.limit(0)).where("predicted = 1").count() == 0


def test_thresholds_hold_at_the_true_share_of_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_LABEL", 60)
    monkeypatch.setattr(toxicity, "score_texts", lambda docs, model, text: docs.selectExpr("doc_id", "lang", "cast(text as double) score"))
    # Made-up scores in place of texts: at 0.8 a tenth of the rows is toxic, at 0.95 all are.
    rows = [(i, "0.95" if i % 20 == 0 else "0.8" if i % 2 else "0.1", "en", int(i % 20 in (0, 1))) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    got = toxicity.toxicity(frame.select("doc_id", "lang", "text"), frame.select("doc_id", "toxic"))
    assert {(r.score, r.toxic) for r in got.distinct().collect()} == {(0.95, True), (0.8, False), (0.1, False)}


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "http://c\r\n", ""), (4, "u", "<p>é</p>"), (5, "u", "x\r\n\r\ny"), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archive.read_packages(web_archive.write_packages(pages, str(tmp_path), "page_id", "url", "html")).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 4, 2: 3, 3: None, 4: None, 5: None, None: None}
    for key, _, body in rows:
        payload = (body or "").encode()
        assert got[key].payload_bytes == len(payload)
        assert got[key].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_zip64_directory_is_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = web_archive.package([web_archive.record(i, "u", b"body %d" % i, None) for i in range(5)])
    assert b"PK\x06\x06" in data
    assert [p for _, p in web_archive.read_package(io.BytesIO(data), len(data))] == [b"body %d" % i for i in range(5)]


def test_all_archives_of_a_package_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        for name in ("a.warc.gz", "b.warc.gz"):
            raw = web_archive.record(1, "u", name.encode(), None)
            file.writestr(f"archive/{name}", raw)
            file.writestr(f"indexes/{name}.jsonl", json.dumps({"filename": name, "offset": 0, "length": len(raw)}))
    data = out.getvalue()
    assert [p for _, p in web_archive.read_package(io.BytesIO(data), len(data))] == [b"a.warc.gz", b"b.warc.gz"]

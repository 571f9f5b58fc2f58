"""Each corpus operator against a brute-force version or worked answers, on small made-up texts."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (groups, language_id, license_scan, lm_scoring, mixing, near_dedup, packing, quality_classifier,
                        quality_rules, substring_dedup, vector_dedup)
from tarmac.llm.common import in_stored_order, tokenizer_file, window_hashes, word_hashes
from tarmac.llm.groups import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, epoch string"
TOKENIZER = "word_bpe_49k.json"


def prose(seed: int, words: int) -> str:
    """Made-up words in lines."""
    rng = random.Random(seed)
    return "".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 7))) + rng.choice(" \n    ") for _ in range(words))


def documents() -> list[tuple]:
    """Made-up documents: plain, copied, nearly copied, sharing a passage, null, empty, blank, very long."""
    base, shared = prose(1, 200), prose(2, 60)
    texts = [base, base, base.replace("a", "o", 3), prose(3, 80) + shared, shared + prose(4, 80), None, "", " \t\n ",
             "x", "one two three", prose(5, 30_000), "été 你好 " * 30, "12 345 !!", prose(6, 120)]
    rows = [(i + 1, t, "en" if i % 2 else "de", "s1" if i % 3 else None, "old", "old") for i, t in enumerate(texts)]
    return rows + [rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3, "doc_id").cache()


def answers(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_repeated_passages_match_brute_force(docs):
    found = answers(substring_dedup.remove_repeats(docs))
    texts = {r[0]: WORD.findall(r[1] or "") for r in documents()}
    seen: set = set()
    for doc_id, words in sorted(texts.items()):
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(gone)), doc_id
        assert WORD.findall(row.text or "") == [w for i, w in enumerate(words) if i not in gone]
        assert gone or row.text == dict((r[0], r[1]) for r in documents())[doc_id]


def test_repeats_are_found_at_every_length(spark):
    """A passage shared by two texts is cut from ``length`` words on, whatever the lengths tried before."""
    rows = [(n, i, f"{prose(50 * n + i, 30)} {prose(n, n)} {prose(90 * n + i, 30)}") for n in (6, 7, 49, 50, 130)
            for i in (1, 2)]
    df = spark.createDataFrame([(10 * n + i, t, "own") for n, i, t in rows], "doc_id long, text string, repeats string")
    assert substring_dedup.lengths(13, 50) == [13, 25, 50] and substring_dedup.lengths(13, 1) == [1]
    for length in (7, 50, 128):
        found = answers(substring_dedup.remove_repeats(df, length))
        assert {i: r.n_removed for i, r in found.items() if r.n_removed} == {
            10 * n + 2: n for n in (7, 49, 50, 130) if n >= length}
        assert all(r.repeats == "own" for r in found.values())


def test_near_duplicates_match_brute_force(spark):
    base = WORD.findall(prose(9, 150))
    rng, rows = random.Random(3), []
    for i in range(60):
        words = list(base if i % 2 else WORD.findall(prose(100 + i // 6, 90)))
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        rows.append((i, " ".join(words)))
    found = answers(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    sets = {i: {tuple(WORD.findall(t.lower())[j:j + 5]) for j in range(len(WORD.findall(t)) - 4)} for i, t in rows}
    low = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    assert {i: r.component_id for i, r in found.items()} == low
    assert all(found[i].n_shingles == len(s) for i, s in sets.items())


def test_large_groups_are_joined_without_all_pairs(spark, monkeypatch):
    """Rows sent grow with a group of near copies, and one far from the group's middle is still joined."""
    sent = []
    plain = groups.by_task
    monkeypatch.setattr(groups, "by_task", lambda rows, *rest: sent.append(rows.count()) or plain(rows, *rest))

    def near(table, starts):
        rep, at = (table.column(c).to_numpy() for c in ("rep", "at"))
        for s, e in zip(starts[:-1], starts[1:]):
            i, j = np.nonzero(np.abs(at[s:e, None] - at[None, s:e]) <= 1)
            yield groups.forest_by_id(rep[s:e], i, j)

    total = []
    for n in (2000, 20_000):
        # Most items are at 0; a few form a chain that starts there, two stand apart together, one alone.
        place = f"CASE WHEN id < {n - 13} THEN 0D WHEN id < {n - 3} THEN id - {n - 14} WHEN id < {n - 1} THEN 50D ELSE 99D END"
        items = spark.range(n).selectExpr("id AS rep", "id % 1 AS component", f"CAST({place} AS DOUBLE) AS at")
        found = {r.node: r.component for r in groups.join_alike(
            items.select("rep", "component"), "component", items.select("rep", "at"), near, 128).collect()}
        assert found == {**{i: 0 for i in range(n - 3)}, n - 3: n - 3, n - 2: n - 3}
        total.append(sum(sent))
        sent.clear()
    assert total[1] < 15 * total[0]


@pytest.mark.parametrize("n, place, joined, most", [
    (250, "id", 250, 1), (2100, "greatest(id - 1400, 0) * 10", 1401, 2)], ids=["chain", "many stand apart"])
def test_groups_are_joined_in_few_comparisons(spark, monkeypatch, n, place, joined, most):
    """Each comparison starts many tasks, so their number matters as well as the rows they get."""
    runs, plain = [], groups.by_task
    monkeypatch.setattr(groups, "by_task", lambda *args: runs.append(1) or plain(*args))

    def near(table, starts):
        rep, at = (table.column(c).to_numpy() for c in ("rep", "at"))
        for s, e in zip(starts[:-1], starts[1:]):
            i, j = np.nonzero(np.abs(at[s:e, None] - at[None, s:e]) <= 1)
            yield groups.forest_by_id(rep[s:e], i, j)

    items = spark.range(n).selectExpr("id AS rep", "id % 1 AS team", f"CAST({place} AS DOUBLE) AS at")
    found = {r.node: r.component for r in groups.join_alike(
        items.select("rep", "team"), "team", items.select("rep", "at"), near, 128).collect()}
    assert found == {i: 0 for i in range(joined)}
    assert len(runs) <= most


def test_near_duplicates_of_odd_texts(docs):
    found = answers(near_dedup.near_duplicates(docs))
    assert found[2].component_id == found[3].component_id == 1 and found[1].kept
    assert all(found[i].n_shingles == 0 and found[i].kept for i in (6, 7, 8))
    assert found[9].n_shingles == found[10].n_shingles == 1 and found[10].kept


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(20, 16)), 12, 0) + rng.normal(size=(240, 16)) * 0.2
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 4, x[0].tolist()]
    rows = list(enumerate([*x.tolist(), *odd]))
    found = {r.vec_id: r for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.vstack([x, x[:1]])
    ids = np.array([*range(240), 246])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    low = ids.copy()
    for _ in ids:
        low = np.array([min(low[i], low[linked[i]].min(initial=low[i])) for i in range(len(ids))])
    assert [found[i].n_links for i in ids] == linked.sum(1).tolist()
    assert [found[i].component_id for i in ids] == low.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(240, 246))


def test_rows_sent_grow_with_a_group_of_near_copies(spark, monkeypatch):
    sent, plain = [], groups.by_task
    monkeypatch.setattr(vector_dedup, "by_task", lambda rows, *rest: sent.append(rows.count()) or plain(rows, *rest))
    total = []
    for n in (2000, 20_000):
        # A tight group, one that is only partly linked, and pairs that stand alone.
        rng = np.random.default_rng(n)
        centre = np.repeat(rng.normal(size=(2 + n // 40, 24)), [n // 2, n // 2 - 2 * (n // 40), *[2] * (n // 40)], 0)
        spread = np.repeat([0.05, 0.17, 0.05], [n // 2, n // 2 - 2 * (n // 40), 2 * (n // 40)])
        x = centre + rng.normal(size=centre.shape) * spread[:, None]
        found = vector_dedup.near_vectors(spark.createDataFrame(
            pa.table({"vec_id": np.arange(n), "embedding": list(x)}))).toPandas().sort_values("vec_id")
        x /= np.linalg.norm(x, axis=1)[:, None]
        links = np.concatenate([(x[i:i + 1000] @ x.T >= 0.95).sum(1) - 1 for i in range(0, n, 1000)])
        assert (found.n_links.to_numpy() == links).mean() > 0.999
        total.append(sum(sent))
        sent.clear()
    assert total[1] < 15 * total[0]


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([np.repeat(rng.normal(size=(1, 32)), 600, 0), np.repeat(rng.normal(size=(100, 32)), 2, 0)])
    x += rng.normal(size=x.shape) * 0.01
    x /= np.linalg.norm(x, axis=1)[:, None]
    reps = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(x)], "rep long, unit binary")
    group = spark.range(600).selectExpr("id AS node", "0L AS component")
    assert vector_dedup._missed(reps, group, 0.95, 512, 1) > 0.01
    pairs = spark.range(600, 800).selectExpr("id AS node", "id - id % 2 AS component")
    assert vector_dedup._missed(reps, group.union(pairs), 0.95, 512, 1) == 0


def test_larger_tables_get_more_hyperplanes():
    side = 1 - np.arccos(0.95) / np.pi
    assert all((1 - side ** bits) ** vector_dedup.tables_needed(bits, 0.95) <= 1e-4 for bits in range(1, 25))


def test_components(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 7), (201, 200), (200, 201)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 0, 200: 200, 201: 200}


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file(TOKENIZER)
    plain = Tokenizer.from_file(path)
    # Texts that spell a special token are made up for the test.
    odd = [(100 + i, t) for i, t in enumerate(["one <|endoftext|> two", "<|ENDOFTEXT|>", "<|endoftext|>" * 3])]
    rows = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    pieces = packing.pack(rows, path, length=256, open_sequences=4).collect()
    for doc_id, text, *_ in documents()[1:-1] + odd:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in own for i in np.frombuffer(p.ids, "<u4")] == ids
        assert all(p.doc_tokens == len(ids) and p.length == len(p.ids) // 4 for p in own)
    ends: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 256


def test_mix_reaches_its_weights(spark):
    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(df, max_repeats=2.0, docs_per_block=64)
    count = {(r.source, r.epoch): r["count"] for r in used.groupBy("source", "epoch").count().collect()}
    assert count[("big", 0)] == 2700 and count[("small", 0)] == 300
    assert abs(count[("small", 1)] - 300) <= 3
    entropy = mixing.mix_sources(df, max_repeats=None, entropy=float(np.log(2)), docs_per_block=64)
    n = {r.source: r["count"] for r in entropy.groupBy("source").count().collect()}
    assert abs(n["small"] / n["big"] - 1) < 0.02


def test_mix_places_odd_rows(docs):
    used = mixing.mix_sources(docs)
    assert {r.doc_id for r in used.collect()} == set(range(1, 15))
    assert used.filter("position < 0 OR position > 1 OR position IS NULL").isEmpty()


def test_language_model_matches_plain_code(docs):
    import collections
    import math

    texts = {r[0]: WORD.findall((r[1] or "").lower()) for r in documents() if r[0] != 11}
    few = docs.filter("doc_id != 11").dropDuplicates(["doc_id"]).selectExpr("doc_id", "text", "doc_id % 2 = 0 AS learn")
    found = answers(lm_scoring.score_texts(few, "learn", ["doc_id"]))
    order = lm_scoring.ORDER
    follow: dict = collections.defaultdict(collections.Counter)
    code = {i: b"\xfe" * order + " ".join(w).encode() + b"\xff" for i, w in texts.items()}
    for i, s in code.items():
        for at in range(order, len(s)) if i % 2 == 0 else ():
            for k in range(order + 1):
                follow[s[at - k:at]][s[at]] += 1
    for i, s in code.items():
        total = 0.0
        for at in range(order, len(s)):
            gone: set = set()
            for k in range(order, -1, -1):
                rest = {c: n for c, n in follow.get(s[at - k:at], {}).items() if c not in gone}
                if not rest:
                    continue
                if s[at] in rest:
                    total += math.log10((rest[s[at]] - 0.5) / sum(rest.values()))
                    break
                total += math.log10(0.5 * len(rest) / sum(rest.values()))
                gone |= set(rest)
            else:
                total -= math.log10(256 - len(gone))
        assert found[i].score == pytest.approx(total, rel=1e-9), i
        assert found[i].n_tokens == len(texts[i]) + 1


def test_quality_measures_match_plain_code(docs):
    found = answers(quality_rules.apply_rules(docs))
    for doc_id, text, *_ in documents():
        words = WORD.findall(text or "")
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        many = {g for g in set(grams) if grams.count(g) > 1} if len(grams) < 5000 else None
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        if many is not None:
            assert row.n_repeat_words == len({i + j for i, g in enumerate(grams) if g in many for j in range(3)})
        assert not (row.base_failed and row.kept)


def test_licenses_are_found_where_they_stand(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    changed = license_scan.LICENSE_TEXTS["mit-grant"].replace("free of charge", "at no charge").replace("merge, ", "")
    rows = [(1, f"été abc\n{notice}. More {notice}"), (2, "x " * 90 + changed), (3, "licensed under the sun"),
            (4, None), (5, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "apache-2.0-mention"), (1, "apache-2.0-mention"), (2, "mit-grant")]
    assert all(rows[0][1][r.start:r.end] == notice for r in found if r.doc_id == 1)
    assert all(0.9 < r.coverage < 1 for r in found if r.doc_id == 2)


@pytest.mark.parametrize("text,names", [
    ("licensed under the GNU General Public License, version 2", ["gpl-2.0-mention"]),
    ("licensed under the GNU General Public License, version 3", ["gpl-3.0-mention"]),
    ("Licensed under CC BY-ND 4.0", ["cc-by-nd-4.0-mention"]),
    ("Licensed under CC BY-NC-ND 4.0", ["cc-by-nc-nd-4.0-mention"]),
    ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa-4.0-mention"]),
    ("Licensed under CC BY 3.0", ["cc-by-3.0-mention"]),
    ("Licensed under CC BY-ND 2.5", []),
    ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.", ["cc-by-4.0-mention", "cc-by-sa-4.0-mention"]),
    (license_scan.LICENSE_TEXTS["gpl-notice"].replace("version 3", "version 2"), ["gpl-notice"]),
])
def test_licenses_of_one_family_are_told_apart(spark, text, names):
    docs = spark.createDataFrame([(1, f"Some words. {text}. More words.")], "doc_id long, text string")
    assert [r.license for r in license_scan.scan_licenses(docs).orderBy("start").collect()] == names


def test_every_license_notice_is_found_as_itself(spark):
    names = list(license_scan.LICENSE_TEXTS)
    rows = [(i, f"Some words. {license_scan.LICENSE_TEXTS[n]}. More words.") for i, n in enumerate(names)]
    rows.append((len(names), "Copyright 2020 Someone. All rights reserved."))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [*enumerate(names), (len(names), "all-rights-reserved-mention")]
    assert {"mpl-2.0-notice", "lgpl-notice", "agpl-notice", "cc0-notice", "unlicense-notice"} <= set(names)


def test_notices_with_inserted_words_and_in_a_row(spark):
    grant = license_scan.LICENSE_TEXTS["mit-grant"].split()
    # The clause is made up for the test.
    clause = "which for our own part we gladly extend to all of our friends".split()
    lines = [" ".join(["dnl", *grant[i:i + 8]]) for i in range(0, len(grant), 8)]
    rows = [(1, " ".join(grant[:45] + clause + grant[45:])), (2, "\n".join(lines)),
            (3, "Released under the MIT License.\n" * 3), (4, "\n".join([" ".join(grant)] * 2))]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "mit-grant"), (2, "mit-grant"), *[(3, "mit-mention")] * 3, *[(4, "mit-grant")] * 2]
    assert all(r.coverage == 1 for r in found)


def test_languages_and_texts_without_any(spark, docs):
    # Made-up languages that differ in their letters.
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(s, k=5)) for _ in range(40)), s) for i in range(40)
            for s in ("abcdefg", "fghijkl")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled.filter("doc_id < 20"))
    assert language_id.predict(labelled.filter("doc_id >= 20"), model).filter("lang != lang_pred").isEmpty()
    odd = answers(language_id.predict(docs, model))
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {6, 7, 8, 13} and odd[6].score == 0


def test_classifier_separates_held_out_texts(spark):
    # Made-up noise: every word ends in symbols.
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "## "), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.score_quality(df.select("doc_id", "text"), df.filter("doc_id < 300"), ["doc_id"])
    right = scored.filter("doc_id >= 300 AND predicted = doc_id % 2").count()
    assert right >= 98


@pytest.mark.parametrize("run", [
    quality_rules.apply_rules, near_dedup.near_duplicates, substring_dedup.remove_repeats, mixing.mix_sources,
    license_scan.scan_licenses, lambda d: packing.pack(d, tokenizer_file(TOKENIZER)),
    lambda d: language_id.predict(d, language_id.fit(d)),
    lambda d: lm_scoring.score_texts(d.selectExpr("*", "true AS learn"), "learn", ["doc_id"]),
    lambda d: quality_classifier.score_quality(d, d.selectExpr("doc_id", "1 AS quality"), ["doc_id"]),
    lambda d: vector_dedup.near_vectors(d.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding"))])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.filter("doc_id < 0")).count() == 0


def test_window_hashes_tell_windows_apart():
    words, first = word_hashes(pa.array(["a b c a b c", None, "a b"]))
    assert first.tolist() == [0, 6, 6, 8]
    three = window_hashes(words, 3)
    assert three[0] == three[3] and len(set(three[:3].tolist())) == 3


def test_kept_text_checksum(docs):
    row = answers(substring_dedup.remove_repeats(docs))[14]
    own = " ".join(WORD.findall(documents()[13][1]))
    assert hashlib.sha256(" ".join(WORD.findall(row.text)).encode()).digest() == hashlib.sha256(own.encode()).digest()


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and not kept.isEmpty()
    assert corpus_pipeline.run(spark, folder).columns[:3] == ["doc_id", "start", "length"]


def test_language_stage_keeps_texts_without_labels(spark, docs):
    import corpus_pipeline

    bare = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in bare.collect()} == set(range(1, 15)) - {6, 7, 8, 13}
    some = docs.withColumn("lang", F.expr("IF(doc_id = 1, NULL, 'en')"))
    assert {r.lang for r in corpus_pipeline.keep_known_languages(spark, some, "").collect()} == {"en"}


def test_rows_loaded_twice_are_kept_once(docs):
    import corpus_pipeline

    twice = docs.unionByName(docs)
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(docs.sparkSession, twice, "").collect()]
    assert sorted(kept) == [1, *range(4, 15)]


def test_mixed_documents_stay_in_the_order_of_the_mix(spark, scratch):
    import corpus_pipeline

    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, df, "").write.parquet(f"{scratch}/mix")
    order = [r.doc_id for r in in_stored_order(spark.read.parquet(f"{scratch}/mix")).collect()]
    assert order == [r.doc_id for r in mixing.mix_sources(df).orderBy("position").collect()]
    assert len(order) > 2000 and all(a != b for a, b in zip(order, order[1:]))


def test_stored_order_holds_for_files_of_any_size(spark, scratch):
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "repeat(uuid(), CAST(id / 500 AS INT) * 3) AS text")
    rows.write.parquet(f"{scratch}/rows")
    assert [r.id for r in in_stored_order(spark.read.parquet(f"{scratch}/rows")).collect()] == list(range(4000))


def test_pipeline_mixes_by_language(spark):
    import corpus_pipeline
    # Made-up documents of one source, of which a tenth is in a second language.
    docs = spark.createDataFrame([(i, "web", "de" if i % 10 == 0 else "en", "some words of text") for i in range(400)],
                                 "doc_id long, source string, lang string, text string")
    uses = {r.lang: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("lang").count().collect()}
    assert uses["en"] == 360 and 40 < uses["de"] <= 60

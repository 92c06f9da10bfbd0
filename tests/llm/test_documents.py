"""Corpus operators on documents, against brute force and round trips."""

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postpulse.llm import byte_bpe, exact_dedup, fingerprints, licenses, mixing, quality, simhash, token_trees
from postpulse.llm.components import connected_components

WORDS = "river bridge market water evening town people spring work ground mayor week Straße été 水".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, empty and long texts, copies, repeated rows, and
    extra columns named like those the operators work with."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "One", "two words", "two  words", "two\nwords", "x" * 5000, " " * 3000 + "x"]
    texts += [sentence(rng, n) for n in (3, 10, 80, 200, 200, 4000)] + [sentence(rng, 60)] * 6
    texts += [re.sub("river", "rivers", texts[13], count=1)]
    rows = [(i * 7 % 101, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    rows += [(None, "one", "s1"), (None, None, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", *(F.lit("x").alias(c) for c in ("digest", "fingerprint", "row", "size", "block", "edits_", "number", "part")))


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("filter_bits", [exact_dedup.FILTER_BITS, exact_dedup.BITMAP_BITS, 50])  # the last makes several parts
def test_exact_copies(docs, filter_bits):
    groups = collections.defaultdict(list)
    for row in docs.collect():
        groups[normal(row.text)].append(row.doc_id)
    found = exact_dedup.exact_copies(docs, filter_bits).collect()
    assert len(found) == docs.count()
    sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        ids = sha[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    assert collections.Counter(r.text_sha256 for r in found if r.kept) == dict.fromkeys(sha, 1)
    kept = exact_dedup.drop_exact_copies(docs, filter_bits)
    assert kept.columns == docs.columns
    assert collections.Counter(normal(r.text) for r in kept.collect()) == dict.fromkeys(groups, 1)


def test_simhash_groups(docs):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return simhash.fingerprint(" ".join(words))

    rows = [(r.doc_id, bits(r.text)) for r in docs.collect()]
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), int(r.fingerprint, 16)) for r in found) == sorted((str(i), f) for i, f in rows)
    group = {i: i for i, _ in rows if i is not None}
    for (a, x), (b, y) in itertools.combinations([r for r in rows if r[0] is not None] * 2, 2):
        if (x ^ y).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *group.values()}


def test_tiles_link_what_all_pairs_link():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ flips[:, 0], base ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]]))
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    whole, tiled = simhash.tile_links(values, 2, 10_000), simhash.tile_links(values, 2, 16)
    assert (whole == tiled).all()
    linked = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert all(whole[a] == whole[b] for a, b in zip(*np.nonzero(linked)))
    assert len(set(whole)) == 300


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(60)] + [(7, 7), (300, 301), (301, 300)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 60)} | {301: 300}


def test_bpe_round_trip(docs, ranks):
    enc = byte_bpe.encoding(ranks)
    texts = [r.text or "" for r in docs.collect()]
    want = collections.Counter((len(ids := enc.encode_ordinary(t)), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256(t.encode()).hexdigest()) for t in texts)
    assert collections.Counter(tuple(r)[1:] for r in byte_bpe.round_trip_digests(docs, ranks).collect()) == want
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert collections.Counter(bytes(r.bytes).decode() for r in decoded.collect()) == collections.Counter(texts)


def test_long_texts_are_cut_where_ids_stay(ranks):
    enc, rng = byte_bpe.encoding(ranks), random.Random(1)
    pieces = ["a", "the ", "'s", " ", "\n", "é ", "12", "!", "_ ", " " * 1200, "\t" * 1001, "　" * 1000, "\x1c"]
    for _ in range(300):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(60)))
        assert byte_bpe.encode(enc, text, chars=8) == enc.encode_ordinary(text)
    assert len(byte_bpe.encode(enc, " " * 1_000_000 + "x")) > 0


def test_ids_of_many_texts_take_little_memory(spark, ranks):
    enc, rng = byte_bpe.encoding(ranks), random.Random(5)
    texts = [sentence(rng, rng.randrange(800)) if i % 9 else "" for i in range(1000)]
    want = [enc.encode_ordinary(t) for t in texts]
    assert sum(map(len, want)) > 3 * byte_bpe.IDS_AT_A_TIME
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert [r.ids for r in byte_bpe.encode_documents(docs, ranks).orderBy("doc_id").collect()] == want
    column = pa.array(texts)
    tracemalloc.start()
    try:
        assert sum(len(part) for part in byte_bpe.id_arrays(enc, column)) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * sum(map(len, want))  # bytes: less than the ids themselves take


def test_edited_counts_equal_full_counts(spark, ranks):
    enc, rng = byte_bpe.encoding(ranks), random.Random(3)
    pieces = ["a", "the ", "'s", " ", "  ", "\n", "é", "12", "!", "word ", " of"]
    for _ in range(300):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(100)))
        tree = token_trees.TokenTree(text, enc, segment_chars=8)
        for _ in range(5):
            start, length, new = rng.randrange(len(text) + 3), rng.choice((0, 1, 9, 60)), "".join(rng.choices(pieces, k=rng.randrange(9)))
            tree.edit(start, length, new)
            start = min(start, len(text))
            text = text[:start] + new + text[start + length:]
            assert (tree.text(), tree.n_tokens) == (text, len(enc.encode_ordinary(text)))
    rows = spark.createDataFrame([(1, "one two", [(3, 4, " three")]), (2, None, None), (None, "x", [(None, None, None)])],
                                 f"doc_id long, text string, edits {token_trees.EDITS_TYPE}")
    found = {r.doc_id: (r.n_tokens, r.n_tokens_edited, r.n_chars_edited) for r in token_trees.count_edited(rows, ranks).collect()}
    assert found == {1: (2, 2, 9), 2: (0, 0, 0), None: (1, 1, 1)}


def test_mix_comes_near_its_targets(docs):
    found = mixing.mix(docs, block_words=16).toPandas()
    assert len(found) == docs.count() and (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(size=("size", "sum"), known=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source["known"]).all()
    assert abs(by_source["target"].sum() - 1.5 * by_source["size"].sum()) < 1e-6
    assert (abs(by_source["taken"] - by_source["target"]) <= 32).all()
    again = mixing.mix(docs.repartition(5), block_words=16).toPandas()
    key = ["doc_id", "source", "size", "taken"]
    assert collections.Counter(map(str, found[key].values.tolist())) == collections.Counter(map(str, again[key].values.tolist()))
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == [*docs.columns, "first_word"]
    assert {r.doc_id for r in mixed.collect()} == set(found[found["taken"] > 0]["doc_id"].astype(object).where(lambda x: x.notna(), None))


def targets_by_filling(sizes, weights=(3, 1, 2)):
    """Share 150% of all words by weight; what goes above twice a source's size is shared anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {s for s in names if not sizes[s]}
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        share = {s: 2 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and share[s] > 2 * sizes[s]}
        if not over:
            return share
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 0, "b": 2000, "c": 2000, "d": 2000}, {"a": 5, "b": 0, "": 700, None: 300, "É": 9000}, {"x": 10}, {"x": 0, None: 4}, {"a": 1, "b": 1, "c": 10**6, "d": 40, "e": 0, "f": 9}])
def test_targets_equal_sharing_step_by_step(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(targets_by_filling(sizes))


def test_texts_that_share_an_id_stay_apart(spark):
    a, b = "the river rose on tuesday and fell on friday", "people of the lower town moved what they could carry"
    rows = spark.createDataFrame([(3, a), (7, a), (7, b)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(rows).collect())) == [(3, a), (7, b)]


def test_mixed_texts_never_go_on_across_a_gap(spark):
    texts = {(i, s): [f"{s}{i}w{k}" for k in range(n)] for s in "abc" for i, n in enumerate((3, 40, 170, 900))}
    rows = spark.createDataFrame([(i, s, " ".join(t), 0) for (i, s), t in texts.items()], "doc_id long, source string, text string, n_chars long")
    taken = {(r.doc_id, r.source): r.taken for r in mixing.mix(rows, block_words=16).collect()}
    found = mixing.mixed_documents(rows, block_words=16).collect()
    total, places = collections.Counter(), collections.defaultdict(list)
    for r in found:
        words = r.text.split()
        assert words == texts[r.doc_id, r.source][r.first_word:r.first_word + len(words)] and r.n_chars == len(r.text)
        total[r.doc_id, r.source] += len(words)
        places[r.doc_id, r.source].append((r.first_word, r.first_word + len(words)))
    assert total == collections.Counter({k: n for k, n in taken.items() if n})
    assert any(taken[k] < len(t) for k, t in texts.items()) and max(map(len, places.values())) > 2


def test_shards_hold_the_blocks_that_were_drawn(docs):
    texts = {(r.doc_id, r.source, t): re.findall(r"[^\x20\x09-\x0D]+", t) for r in docs.collect() if (t := r.text or "").strip()}
    by_document = collections.defaultdict(list)
    for (doc_id, source, _), words in texts.items():
        by_document[doc_id, source].append(words)
    found = mixing.mixed_blocks(docs, block_words=16, shards=5).collect()
    taken, counts, sizes = collections.Counter(), collections.Counter(), collections.defaultdict(dict)
    for r in found:
        n = 0
        for p in r.pieces:
            words = p.text.split()
            assert any(w[p.first_word:p.first_word + len(words)] == words for w in by_document[p.doc_id, r.source])
            taken[p.doc_id, r.source] += len(words)
            n += len(words)
        counts[r.shard, r.source] += 1
        sizes[r.source][r.block] = n
    assert all(n == 16 for blocks in sizes.values() for b, n in blocks.items() if b < max(blocks))
    mixed = mixing.mix(docs, block_words=16, shards=5)
    assert +taken == +collections.Counter({(r.doc_id, r.source): r.taken for r in mixed.groupBy("doc_id", "source").agg(F.sum("taken").alias("taken")).collect()})
    targets = mixed.select("source", "source_size", "target").distinct()
    drawn = mixing.shard_counts(mixing.draw_slots(targets, block_words=16, shards=5)).collect()
    assert counts == {(r.shard, r.source): r.blocks for r in drawn} and len({r.shard for r in found}) == 5


def test_every_block_of_a_source_is_drawn_alike(spark):
    targets = spark.createDataFrame([("a", 1000, 1500.0), (None, 640, 640.0), ("b", 5, 10.0), ("c", 0, 0.0)], "source string, source_size long, target double")
    slots = mixing.draw_slots(targets, block_words=10).groupBy("source", "block").count().collect()
    times = collections.defaultdict(list)
    for row in slots:
        times[row.source].append(row["count"])
    assert sorted(times["a"]) == [1] * 50 + [2] * 50 and times[None] == [1] * 64 and times["b"] == [2] and "c" not in times


def test_license_phrases_and_rules(spark):
    texts = {
        1: "MIT License mit-license x CC BY\x00cc by. GNU General  Public License", 2: None, 3: "", 4: "mit licenses élicense",
        5: "Licensed under the Apache License, Version 2.0.", 6: "SPDX-License-Identifier: GPL-3.0", 7: "All rights reserved.",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("labels", F.lit(1))
    found = {r.doc_id: r for r in licenses.scan_licenses(rows).collect()}
    assert tuple(found[1])[1:6] == (13, 5, 0, 9, "cc-by,gpl,mit")
    assert [found[k].labels for k in range(2, 8)] == ["", "", "", "apache,apache-2.0", "gpl-3.0", "all-rights-reserved"]
    assert found[6].score == 1 and found[4].first_word is None and found[4].n_words == 3


def test_every_license_name_gives_its_label(spark):
    names = {"gpl-2.0": "GNU General Public License v2", "cc-by-nc-sa": "CC BY-NC-SA 4.0", "bsd-3-clause": "3-Clause BSD License",
             "mpl-2.0": "Mozilla Public License, version 2.0", "cc-by-sa": "https://creativecommons.org/licenses/by-sa/4.0/"}
    rows = spark.createDataFrame([(k, f"x {v}.") for k, v in names.items()], "doc_id string, text string")
    assert all(r.doc_id in r.labels.split(",") for r in licenses.scan_licenses(rows).collect())
    assert len(licenses.signature_rules()) > 200


#: Label: SPDX identifier, name after "released under", name alone.
LICENCE_FORMS = {
    "agpl-3.0": ("AGPL-3.0-only", "the AGPL version 3", "AGPLv3"), "agpl": (None, "the AGPL", "AGPL"),
    "lgpl-2.1": ("LGPL-2.1-or-later", "LGPL v2.1", "LGPL 2.1"), "lgpl-3.0": ("LGPL-3.0", "the LGPL version 3", "LGPLv3"),
    "lgpl": (None, "the GNU LGPL", "LGPL"), "gpl-2.0": ("GPL-2.0-only", "GPLv2", "GPL version 2"),
    "gpl-3.0": ("GPL-3.0-or-later", "the GNU GPL v3", "GPL version 3"), "gpl": (None, "the GPL", "GPL"),
    "gfdl": ("GFDL-1.3-or-later", "the GFDL", "GNU Free Documentation License"),
    "apache-2.0": ("Apache-2.0", "Apache 2.0", "Apache License, Version 2.0"),
    "apache-1.1": ("Apache-1.1", "Apache 1.1", "Apache License 1.1"), "apache": (None, "Apache", "Apache License"),
    "cc0-1.0": ("CC0-1.0", "CC0", "CC0 1.0 Universal"), "cc-by-nc-nd": ("CC-BY-NC-ND-4.0", "CC BY-NC-ND", "CC BY-NC-ND 4.0"),
    "cc-by-nc-sa": ("CC-BY-NC-SA-4.0", "CC BY-NC-SA", "CC BY-NC-SA 3.0"), "cc-by-nc": ("CC-BY-NC-4.0", "CC BY-NC", "CC BY-NC 4.0"),
    "cc-by-nd": ("CC-BY-ND-4.0", "CC BY-ND", "CC BY-ND 4.0"), "cc-by-sa": ("CC-BY-SA-4.0", "CC BY-SA", "CC BY-SA 4.0"),
    "cc-by-4.0": ("CC-BY-4.0", "CC BY 4.0", "CC BY 4.0"), "cc-by-3.0": ("CC-BY-3.0", "CC BY 3.0", "CC BY 3.0"),
    "cc-by": (None, "CC BY", "Creative Commons Attribution"), "mit-0": ("MIT-0", "MIT-0", "MIT No Attribution"),
    "mit": ("MIT", "MIT", "Expat License"), "x11": ("X11", "X11", "X11 License"),
    "bsd-3-clause": ("BSD-3-Clause", "BSD-3-Clause", "3-Clause BSD"), "bsd-2-clause": ("BSD-2-Clause", "BSD-2-Clause", "2-Clause BSD"),
    "bsd-4-clause": ("BSD-4-Clause", "BSD-4-Clause", "4-Clause BSD"), "bsd": (None, "BSD", "BSD license"),
    "isc": ("ISC", "ISC", "ISC License"), "mpl-2.0": ("MPL-2.0", "the MPL 2.0", "MPL-2.0"), "mpl-1.1": ("MPL-1.1", "MPL 1.1", "MPL 1.1"),
    "mpl": (None, "the MPL", "Mozilla Public License"), "epl-2.0": ("EPL-2.0", "EPL 2.0", "Eclipse Public License 2.0"),
    "epl-1.0": ("EPL-1.0", "the EPL", "Eclipse Public License"), "eupl-1.2": ("EUPL-1.2", "the EUPL", "EUPL"),
    "cddl-1.0": ("CDDL-1.0", "the CDDL", "CDDL"), "artistic-2.0": ("Artistic-2.0", "Artistic 2.0", "Artistic License"),
    "bsl-1.0": ("BSL-1.0", "BSL-1.0", "Boost Software License"), "zlib": ("Zlib", "zlib", "zlib License"),
    "unlicense": ("Unlicense", "the Unlicense", "Unlicense"), "wtfpl": ("WTFPL", "the WTFPL", "WTFPL"),
    "odbl-1.0": ("ODbL-1.0", "the ODbL", "ODbL"), "odc-by": ("ODC-By-1.0", "ODC-By", "Open Data Commons Attribution License"),
    "ofl-1.1": ("OFL-1.1", "the SIL OFL", "Open Font License"), "psf-2.0": ("PSF-2.0", "the PSF", "Python Software Foundation License"),
    "postgresql": ("PostgreSQL", "PostgreSQL", "PostgreSQL License"), "ogl-uk": ("OGL-UK-3.0", "the OGL", "Open Government Licence"),
    "busl-1.1": ("BUSL-1.1", "BUSL 1.1", "Business Source License"),
    "public-domain": (None, None, "in the public domain"), "all-rights-reserved": (None, None, "All rights reserved"),
}


def test_every_license_is_found_in_each_form(spark):
    assert set(LICENCE_FORMS) == {label for _, _, label, _ in licenses.signature_rules() if label}
    leads = ("x\n# SPDX-License-Identifier: {}\n", "It is released under {}.", "See {}.")
    want = {lead.format(name): {label} for label, names in LICENCE_FORMS.items() for lead, name in zip(leads, names) if name}
    want |= {"Licensed under MIT": {"mit"}, "SPDX-License-Identifier: Zlib OR ISC OR MIT": {"zlib", "isc", "mit"},
             "He left MIT for the Apache coast, under a boost.": set()}
    rows = spark.createDataFrame([(t, t) for t in want], "doc_id string, text string")
    # A phrase such as "CC BY" gives its own label too.
    found = {r.doc_id: (set(filter(None, r.labels.split(","))), set(filter(None, r.base_labels.split(",")))) for r in licenses.scan_licenses(rows).collect()}
    assert {t: (sorted(labels), sorted(want[t])) for t, (labels, base) in found.items() if labels - base != want[t] - base} == {}


def test_license_texts_and_denials(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n of this software and associated files",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "bsd-3-clause": "Neither the name of the Town nor the names of its contributors may be used to endorse or promote products derived from this software",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "gpl-3.0": "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "": "This map is not licensed under the GPL.", "x": "It was never released under MIT or any other name.",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(rows).collect()}
    assert all(k in r.labels.split(",") and r.score >= 0.95 for k, r in found.items() if k not in ("", "x"))
    assert [(found[k].labels, found[k].score) for k in ("", "x")] == [("", 0.0)] * 2


def test_license_finds_are_intervals_that_suppress_what_they_hold(spark):
    rows = spark.createDataFrame([
        (1, "Map: see the GNU Affero General Public License, version 3. Code is released under the MIT or ISC. GPL"),
        (2, "GNU General Public License v2; " * 40_000), (3, "no licence"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: [tuple(f) for f in r.finds] for r in licenses.scan_licenses(rows).collect()}
    assert found[1] == [(3, 7, "agpl-3.0", 0.7), (12, 4, "mit", 0.95), (16, 2, "isc", 0.85), (18, 1, "gpl", 0.7)]
    assert found[2] == [(5 * k, 5, "gpl-2.0", 0.7) for k in range(40_000)] and found[3] == found[4] == []


def rules_one_by_one(text):
    """(first word, words, label) of every find: rules by priority, each on the words that no earlier find holds."""
    words = re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", text.lower()).split()
    free, finds = [True] * len(words), []
    for _, pattern, label, _ in licenses.signature_rules():
        if "(?<=" in pattern:  # names that follow a find; the texts of this test have none
            continue
        start = 0
        while start < len(words):
            end = next((e for e in range(len(words), start, -1) if all(free[start:e])
                        and re.fullmatch(pattern, " ".join(words[start:e]))), None)
            if end:
                free[start:end] = [False] * (end - start)
                finds.append((start, end - start, label))
            start = end or start + 1
    return sorted(f for f in finds if f[2])


def test_license_finds_equal_rules_tried_one_by_one(spark):
    rng = random.Random(12)
    parts = ["GNU", "General Public License", "Affero", "Lesser", "version 2", "v3", "MIT", "license", "Apache", "2.0", "BSD", "3-clause",
             "licensed under the", "under", "river", "CC BY", "NC", "SA", "4.0", "public domain", "in the", "all rights reserved", "SPDX-License-Identifier:"]
    texts = {" ".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(150)}
    rows = spark.createDataFrame([(t, t) for t in sorted(texts)], "doc_id string, text string")
    for r in licenses.scan_licenses(rows).collect():
        assert [tuple(f)[:3] for f in r.finds] == rules_one_by_one(r.doc_id), r.doc_id


def test_fingerprints_follow_likeness(spark):
    rng = random.Random(8)
    a, b = sentence(rng, 150), sentence(rng, 150)
    half = a[: len(a) // 2] + b[: len(b) // 2]
    rows = [(1, a, half, b), (2, a, a, a.replace(" ", "\n")), (3, None, "", None), (4, "x", "y", "x"), (5, "", a, b)]
    found = {r.doc_id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, other_text string")).collect()}
    assert found[1].near_edited > 0.2 and found[1].near_other < 0.05
    assert found[2].near_edited == found[2].near_other == 1 and found[2].fingerprint == found[1].fingerprint
    assert found[3].near_edited == 1 and found[3].fingerprint == "" and found[3].n_chars == 0
    assert (found[4].near_edited, found[4].near_other, found[5].near_edited) == (0, 1, 0)


def test_fingerprints_find_passages_of_long_and_unspaced_texts(spark):
    rng = random.Random(5)
    a, b, shared = ([f"w{rng.randrange(10**9)}" for _ in range(n)] for n in (5000, 5000, 50))
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(600))
    rows = [(1, " ".join(a + shared), " ".join(b[:999] + shared + b[999:]), " ".join(b)), (2, unspaced, "水" + unspaced, unspaced[::-1])]
    found = {r.doc_id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, other_text string")).collect()}
    assert found[1].near_edited > 0 and found[1].near_other == 0
    assert found[2].near_edited > 0.97 and found[2].near_other == 0
    digits = found[1].fingerprint
    positions = [int(digits[i + 8:i + 16], 16) for i in range(0, len(digits), 16)]
    assert positions == sorted(set(positions)) and len(positions) > 2500 and positions[-1] <= 5047


def test_quality_is_learnt_from_positives_alone(spark):
    # Made-up good and bad texts; a third of the unlabelled ones are bad.
    rng = random.Random(6)
    rows = [(i, " ".join(w + "$$" for w in sentence(rng, 50).split()) if i % 3 == 0 else sentence(rng, 50) + ".") for i in range(1500)]
    docs = spark.createDataFrame(rows + [(5000, ""), (5001, None), (None, rows[1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1500) if i % 3 == 1], "doc_id long, quality int")
    assert abs(quality.train(docs, labels).prior - 2 / 3) < 0.12
    found = quality.score_quality(docs, labels).toPandas()
    held = found[found["held_out"] & (found["doc_id"] < 1500)]
    assert len(held) > 250 and (held["predicted"] == (held["doc_id"] % 3 > 0)).mean() > 0.97
    assert set(found[found["doc_id"] >= 5000]["score"]) == {0.0}
    assert quality.keep_good(docs, labels.limit(0)).count() == 1501


def test_empty_tables(docs, ranks, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (
        exact_dedup.exact_copies(none), exact_dedup.drop_exact_copies(none), simhash.near_duplicates(none),
        simhash.drop_near_duplicates(none), mixing.mix(none), mixing.mixed_documents(none), mixing.mixed_blocks(none), byte_bpe.round_trip_digests(none, ranks),
        licenses.scan_licenses(none), quality.score_quality(none, labels),
    ):
        assert found.count() == 0

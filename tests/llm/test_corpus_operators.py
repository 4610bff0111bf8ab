"""Corpus operators against brute force, round trips and expected values. All texts, personal
data, labels and vectors below are made up for the tests."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetflow.llm import (
    alignment,
    conversation_trie,
    language_model,
    licenses,
    near_vectors,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    segmentation,
    simhash,
    token_files,
    toxicity,
)
from fleetflow.llm.tokens import tokenizer_path
from fleetflow.session import checkpoint_dir

SCHEMA = "doc_id bigint, text string, source string, id string, row int, key string"
WORDS = "the of Thou wh éré and ing, on! re. ha 12 ed\tst".split(" ")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice(["", "a", "er"]) + pick.choice("   \n")
                   for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Prose of many lengths, with nulls, empty and long texts and repeated rows."""
    found = [(i, prose(i, 3 + 7 * i)) for i in range(40)]
    return [*found, (100, None), (101, ""), (102, " \n "), (103, found[9][1]), (104, found[9][1]),
            (105, prose(5, 9000)), (None, "no id here"), (7, found[7][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "host" if (i or 0) % 2 else None, "x", 5, "k") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_measures_of_texts(docs, texts, nothing):
    expected = []
    for _, text in texts:
        words = split(text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1
                   for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if split(line)]
        expected.append((len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(covered)))
    found = quality_rules.judge_documents(docs).collect()
    assert sorted(tuple(row[name] for name in quality_rules.MEASURES) for row in found) == sorted(expected)
    assert quality_rules.judge_documents(nothing).count() == 0


def test_lines_of_many_documents_are_removed_but_copies_stay(spark):
    notice, copy = "please accept all our cookies now", prose(1, 60)
    rows = [(i, f"{notice}\n{prose(i + 50, 60)}", "a", "", 0, "") for i in range(30)]
    rows += [(100 + i, copy, "a", "", 0, "") for i in range(30)]
    rows += [(200, "\n".join([notice] * 2 + ["own words"]), "a", "", 0, "")]
    kept = {r["doc_id"]: r["text"] for r in quality_rules.apply_rules(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(notice in text for text in kept.values())
    assert kept[100] == copy and 200 not in kept


def test_pages_that_are_mostly_menu_are_rejected_but_near_copies_stay(spark):
    menu = ["Home", "联系我们", *(f"Our page {i} of things" for i in range(18))]
    story = [" ".join(f"{word}{i}" for word in "they went far out and back".split()) for i in range(20)]

    def changed(i):
        return [line.replace("far", f"near{i}") if j == i % 20 else line for j, line in enumerate(story)]

    def own(i):
        return [" ".join(f"{word}{i}-{j}" for word in "only this page says so".split()) for j in range(3)]

    rows = [(i, "\n".join(menu[:10] + own(i) + menu[10:]), "menus", "", 0, "") for i in range(60)]
    rows += [(100 + i, "\n".join(changed(i)), "copies", "", 0, "") for i in range(60)]
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(len(found[i]["removed"]) == len(menu) and not found[i]["kept"]
               and not found[i]["base_failed"] for i in range(60))
    assert all(found[i]["kept"] and not found[i]["removed"] for i in range(100, 160))


def test_classifier_tells_held_out_texts_apart(spark, nothing):
    def text(i):
        words = prose(i, 40)
        return words if i % 3 else re.sub(r"(\S+)", r"\1 |", words)

    rows = [(i, text(i), "a", "", 0, "") for i in range(240)] + [(999, None, "a", "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (3, None)],
                                   "doc_id bigint, quality int")
    model = quality_classifier.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, model).collect()}
    right = [(scores[i] >= 0.7) == (i % 3 > 0) for i in range(120, 240)]
    assert sum(right) >= 0.95 * len(right) and 0 <= scores[999] <= 1
    assert quality_classifier.keep_good(docs, model).columns == docs.columns
    untrained = quality_classifier.train(nothing, labels)
    assert quality_classifier.score(docs, untrained).where("score = 0.5").count() == len(rows)


def test_classifier_tells_words_of_equal_shape_apart(spark):
    topics = ["buy cheap pills order online today best price".split(),
              "river valley farmers harvest autumn village people history".split()]

    def text(i):
        pick = random.Random(i)
        return " ".join(pick.choice(topics[i % 2] + ["and", "the", "with"]) for _ in range(40))

    docs = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, quality int")
    model = quality_classifier.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 > 0) for i in range(100, 200))


def test_fingerprints_and_groups(docs, texts, nothing):
    def expected(text):
        words = split(lowered(text))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = [(r["doc_id"], r["fingerprint"] % 2**64, r["component"])
             for r in simhash.near_duplicates(docs).collect()]
    assert Counter((a, b) for a, b, _ in found) == Counter((i, expected(t)) for i, t in texts)
    group = {i: c for i, _, c in found}
    assert group[103] == group[104] == group[9] == 9 and group[101] == group[102] == 100
    assert simhash.near_duplicates(nothing).count() == 0


def test_anchors_find_all_links_of_up_to_three_bits(spark):
    pick = random.Random(3)
    base = [pick.getrandbits(64) for _ in range(60)]
    near = [x ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))) for x in base * 4]
    values = sorted({x - 2**64 if x >> 63 else x for x in base + near})
    found = simhash.anchor_rows(spark.createDataFrame([(x,) for x in values], "fingerprint bigint"))
    homes, visits = {}, {}
    for r in found.collect():
        visits.setdefault(r["node"], set()).add(r["cell"])
        if r["home"]:
            homes.setdefault(r["node"], set()).add(r["cell"])
    for a in values:
        for b in values:
            if a != b and ((a ^ b) % 2**64).bit_count() <= 3:
                assert homes.get(a, visits[a]) & visits[b]


def test_fixed_kinds_of_personal_data():
    text = ("mail a.b@c-d.example.org, x@y or é1@b.co; hosts 10.0.0.255 10.0.0.256 1.2.3.4.5 "
            "cards 4111 1111 1111 1111; 4111 1111 1111 1112 call +49 (30) 123456-78 +1 23").encode()
    found = [(personal_data.KINDS[k], text[a:b].decode()) for a, b, k in personal_data.fixed_spans(text)]
    assert found == [
        ("email", "a.b@c-d.example.org"), ("email", "1@b.co"), ("ip", "10.0.0.255"),
        ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123456-78")]


def test_contexts_reveal_unknown_identifiers(spark, docs, nothing):
    rows = [(i, f"{prose(i, 5)} customer contact: user{i}@mail.example.com end", "a", "", 0, "")
            for i in range(8)] + [(50, "é customer contact: AB-10077 and item 20077", "a", "", 0, "")]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, SCHEMA))
    found = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert found[50] == "é customer contact: <id> and item 20077"
    assert found[3].endswith("contact: <email> end") and masked.columns == docs.columns
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_rows_without_unique_ids_are_masked_each_by_its_own_spans(spark):
    rows = [(i, f"{'pad ' * n}write to user{n}@mail.example.com now", "a", "", n, "")
            for n, i in enumerate([None, None, None, 7, 7, 8])]
    found = personal_data.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["row"], r["text"]) for r in found) == [
        (n, f"{'pad ' * n}write to <email> now") for n in range(6)]


def test_one_row_of_each_group_of_copies_stays(spark):
    one, other, third = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(5, one), (5, one), (None, one), (9, one), (None, other), (None, other), (5, third)]
    docs = spark.createDataFrame([(i, text, "a", "", 0, "") for i, text in rows], SCHEMA)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(5, one), (None, other), (5, third)])


def test_licenses(spark, nothing):
    rows = [(1, "Under the MIT License; the (MIT) license."), (2, None), (3, "mit-licensed"),
            (4, "GNU General Public License"), (4, ""),
            (5, "Licensed under the (new) Apache software License, Version 2.0")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r["doc_id"], r["n_words"], r["n_exact"], r["first_word"], r["last_word"],
                   r["exact_labels"]) for r in found.where("n_exact > 0").collect()) == [
        (1, 7, 2, 2, 5, "mit"), (4, 4, 1, 1, 1, "gpl")]
    assert found.count() == 6 and licenses.find_licenses(nothing).count() == 0


def test_notices_with_one_changed_word(spark):
    expected = {"Licensed under CC BY-NC 3.0": "cc-by-nc", "Licensed under CC BY-SA 3.0.": "cc-by-sa",
                "Licensed under CC BY-ND 4.0": "", "Distributed under the MIT license": "mit",
                "Released under the new license": "", "All rights waived": ""}
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(rows).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def encoded(texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, end] for _, text in texts]


def test_packed_pieces_hold_all_ids_without_gaps(docs, texts, nothing):
    found = packing.pack_documents(docs, tokenizer_path(), 1, capacity=512, with_ids=True).collect()
    expected = Counter((i, start // 512, zlib.crc32(np.array(ids[start:start + 512], "<u4").tobytes()))
                       for (i, _), ids in zip(texts, encoded(texts, 1), strict=True)
                       for start in range(0, len(ids), 512))
    assert Counter((r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in found) == expected
    ends = Counter()
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 512 and len(ends) <= math.ceil(sum(ends.values()) / 512) + 1
    assert packing.pack_documents(nothing, tokenizer_path(), 1).count() == 0


def test_token_files_round_trip(docs, texts, nothing):
    files = token_files.write_token_files(docs, tokenizer_path(), 2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    order = sorted(zip(texts, encoded(texts, 2), strict=True),
                   key=lambda x: (x[0][0] is not None, x[0][0] or 0))
    assert [r["id"] for r in rows] == [i for (i, _), _ in order]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [ids for _, ids in order]
    none = token_files.write_token_files(nothing, tokenizer_path(), 2)
    assert token_files.read_token_files(none).count() == 0


def test_segmentations_differ_and_decode(docs, texts, nothing):
    path = tokenizer_path(name=segmentation.MODEL_FILE)
    drawn = segmentation.sample_segmentations(docs, path)
    again = segmentation.sample_segmentations(docs.repartition(1), path)
    assert Counter(map(tuple, drawn.collect())) == Counter(map(tuple, again.collect()))
    known = Counter((i, text or "") for i, text in texts)
    read = segmentation.decode_ids(drawn.where("sample = 0"), path)
    assert Counter((r["doc_id"], r["text"]) for r in read.collect()) == known
    long = drawn.where("doc_id between 1 and 39 and doc_id <> 7")
    assert long.groupBy("doc_id").agg(F.count_distinct("ids").alias("n")).where("n < 3").count() == 0
    assert segmentation.sample_segmentations(nothing, path).count() == 0


def test_lattices_of_ever_new_words_take_bounded_memory():
    """A process that meets new words in every slice of text forgets old ones in time."""
    pick = random.Random(3)
    pieces = segmentation.vocabulary(tokenizer_path(name=segmentation.MODEL_FILE))
    tracemalloc.start()
    try:
        lattices = segmentation.Lattices(pieces)
        for _ in range((4 << 20) // segmentation.SLICE_BYTES):
            lattices.add(["▁" + "".join(pick.choices("aeinorst", k=15))
                          for _ in range(segmentation.SLICE_BYTES // 16)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 120 << 20


def test_segmentations_are_drawn_by_probability(spark):
    """Over many keys, the first and second draws follow sampling without replacement."""
    keys = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("on a hill").alias("text"))
    rows = segmentation.sample_segmentations(
        keys, tokenizer_path(name=segmentation.MODEL_FILE)).collect()
    chance = {bytes(r["ids"]): math.exp(r["log_prob"]) for r in rows}
    drawn = [Counter(bytes(r["ids"]) for r in rows if r["sample"] == n) for n in (0, 1)]
    for ids, own in chance.items():
        second = sum(p * own / (1 - p) for other, p in chance.items() if other != ids)
        for expected, found in zip((own, second), drawn, strict=True):
            assert abs(found[ids] / 6000 - expected) < 0.03
    # weighted by their inclusion, the segmentations drawn for a text stand for all of them
    total = sum(math.exp(r["log_prob"]) / r["inclusion"] for r in rows)
    assert abs(total / 6000 - 1) < 0.001


def test_language_model_scores(docs, texts, nothing):
    tokens = [[*split(lowered(text)), None] for _, text in texts]
    single = Counter(word for text in tokens for word in text)
    pairs = Counter(pair for text in tokens for pair in zip([None, *text], text, strict=False))
    used = Counter()
    for (first, _), n in pairs.items():
        used[first] += (n - 0.75) / single[first]
    total = sum(single.values()) + 0.5 * (len(single) + 1)

    def log_prob(first, word):
        own = (pairs.get((first, word), 0.75) - 0.75) / single[first]
        return math.log10(own + (1 - used[first]) * (single[word] + 0.5) / total)

    expected = sorted((len(text), sum(math.log10((single[w] + 0.5) / total) for w in text),
                       sum(map(log_prob, [None, *text], text))) for text in tokens)
    model = language_model.train(docs)
    found = sorted((r["n_tokens"], r["base_score"], r["score"])
                   for r in language_model.score(docs, model).collect())
    for (n, base, whole), row in zip(expected, found, strict=True):
        assert n == row[0] and abs(base - row[1]) < 1e-6 and abs(whole - row[2]) < 0.04 * n
    # frequent words' successors are cut into files of their own, which changes no score
    cut = language_model.train(docs, share=200)
    assert len(cut.pairs.uri) > len(single)
    again = sorted((r["n_tokens"], r["base_score"], r["score"])
                   for r in language_model.score(docs, cut).collect())
    assert np.allclose(again, found, rtol=1e-9)
    untrained = language_model.train(nothing)
    assert language_model.score(docs, untrained).count() == len(texts)


def test_language_model_training_keeps_little_on_disk(spark):
    """Word pairs are written once, in the model's own files."""
    pick = random.Random(8)
    texts = [" ".join(f"w{pick.randrange(3000)}" for _ in range(1000)) for _ in range(300)]
    pairs = {pair for text in texts for pair in zip(text.split(), text.split()[1:], strict=False)}
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))

    def size() -> int:
        return sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())

    before = size()
    language_model.train(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert 4 * len(pairs) < size() - before < 8 * len(pairs)


@pytest.fixture(params=[10_000, 16])
def batch_rows(spark, request):
    """Arrow batches that hold a whole cell, and batches that cut it."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_vector_links(spark, batch_rows):
    pick = np.random.default_rng(5)
    base = pick.normal(size=(30, 8))
    rows = [(i, (base[i % 30] + 0.08 * pick.normal(size=8)).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 8, 0),
             (204, [float("nan")] * 8, 0), (205, [1.0, 2.0], 0), (206, [], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicates(table).collect()}
    good = [r for r in rows if r[0] < 201]
    unit = near_vectors.unit_rows(np.array([np.float32(r[1]) for r in good], np.float64))
    label = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    reach = np.linalg.matrix_power(linked.astype(float), 40) > 0
    for i, row in enumerate(good):
        assert found[row[0]]["n_links"] == linked[i].sum() - 1
        assert found[row[0]]["component"] == min(good[j][0] for j in np.flatnonzero(reach[i]))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(201, 207))
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


def test_vectors_reach_all_cells_of_their_neighbours_in_small_batches():
    random = np.random.default_rng(3)
    vectors = near_vectors.unit_rows(random.normal(size=(700, 16)))
    centres = near_vectors.spherical_kmeans(vectors, 60)
    parts = list(near_vectors.cells_to_visit(vectors, centres, 0.4, 500))
    assert max(len(row) for row, _, _ in parts) <= 500
    row, cell, home = (np.concatenate(column) for column in zip(*parts, strict=True))
    assert row[home].tolist() == list(range(700))
    visited = np.zeros((700, len(centres)), bool)
    visited[row, cell] = True
    close = np.linalg.norm(vectors[:, None] - vectors, axis=2) <= 0.4
    a, b = np.nonzero(close)
    assert visited[a, cell[home][b]].all()


def test_the_number_of_cells_follows_the_largest_label(spark, monkeypatch):
    asked = []
    fitted = near_vectors.spherical_kmeans
    monkeypatch.setattr(near_vectors, "VECTORS_PER_CELL", 10)
    monkeypatch.setattr(near_vectors, "spherical_kmeans", lambda v, k: asked.append(k) or fitted(v, k))
    vectors = np.random.default_rng(4).normal(size=(100, 8)).tolist()
    table = spark.createDataFrame([(i, v, i % 5) for i, v in enumerate(vectors)],
                                  "vec_id bigint, embedding array<double>, label int")
    assert near_vectors.near_duplicates(table).count() == 100
    assert asked == [2]


PIECES = ["the", "don't", "'s", "'re", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", "é",
          "日本", "👍🏽", "龘", "<s>", "<0x41>", "<|endoftext|>", "3.14", "(foo)", "!!", "“hi”", "\x00",
          "İ", "ﬁ", "x1", "\u0085", " a", "."]


def aligned(encoders, text):
    """Numbers, links and groups of one text, token by token."""
    whole = f" {text}".encode()
    found = []
    for ids, vocabulary in ((encoders.a.encode(f" {text}", add_special_tokens=False).ids,
                             encoders.bytes_a), (encoders.b.encode(text), encoders.bytes_b)):
        names = [vocabulary.decoded(np.array([i])).tobytes() for i in ids]
        if not text or b"".join(names) != whole:
            return (0, 0, 0), [], ""
        ends = np.cumsum([len(name) for name in names]).tolist()
        found.append(list(zip(ids, [0, *ends[:-1]], ends, strict=True)))
    a, b = found
    links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
    groups, last = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(x) for x, s, e in side if last <= s and e <= cut)
                               for side in found))
        last = cut
    return (len(a), len(b), len(groups)), links, ";".join(groups)


def test_token_alignment_matches_a_walk_token_by_token(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(1, 30))) for _ in range(400)]
    texts += [None, "", "▁", "a ▁b", " ", "\n", "  x", "word " * 9000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i % 405, text, 1) for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, groups int").repartition(3)
    paths = [tokenizer_path(name=x) for x in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    encoders = alignment.Encoders(*paths)
    expected = {text: aligned(encoders, text) for text in set(texts) - {None}}
    expected[None] = expected[""]
    count = Counter(link for text in texts for link in expected[text][1])
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    wanted = sorted((i % 405, *numbers, len(links), sum(count[x] == best[x[1]] for x in links),
                     sum(count[x] for x in links), groups)
                    for i, (numbers, links, groups) in
                    enumerate(expected[text] for text in texts))
    got = alignment.align_tokens(docs, *paths)
    assert got.columns == ["doc_id", *alignment.COUNTS, "groups"]
    assert sorted(tuple(row) for row in got.collect()) == wanted
    assert alignment.align_tokens(docs.limit(0), *paths).count() == 0


@pytest.fixture(scope="module")
def conversations(spark):
    """Made-up chats that share openings, one of them very often; some have no turns."""
    pick = random.Random(4)
    rows = [(i, [(pick.choice(["user", None]), pick.choice(["hi", "", None, "ok then"]))
                 for _ in range(pick.randint(0, 5))]) for i in range(300)]
    rows += [(i, [("user", "hello"), ("bot", "héllo")]) for i in range(300, 500)]
    rows += [(500, None), (501, [("user", "hello"), ("bot", "héllo")] * 300), (None, [("a", "b")]),
             (7, rows[7][1])]
    return spark.createDataFrame([(*row, "x") for row in rows],
                                 "conv_id bigint, turns array<struct<role:string,text:string>>, "
                                 "node string").repartition(5).persist()


@pytest.mark.parametrize("shard", [3, 2048])
def test_prefix_trie_matches_a_dictionary_of_prefixes(spark, conversations, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    chats = [(row.conv_id, tuple((turn.role or "", turn.text or "") for turn in row.turns or []))
             for row in conversations.collect() if row.conv_id is not None]
    members, children, below = {}, {}, {}
    for conv, turns in chats:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    for prefix in sorted(members, key=len, reverse=True):
        mine = children.get(prefix, [])
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = (sum(below[x][0] for x in mine) or 1, saved + sum(below[x][1] for x in mine))
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    ended = Counter()
    expected = []
    for prefix, convs in members.items():
        ids = sorted(conv for conv, turns in chats if turns == prefix)
        parent = min(members[prefix[:-1]]) if prefix else -1
        text = ",".join(map(str, ids))
        ended[hashlib.sha256(text.encode()).hexdigest()] += bool(ids)
        expected.append((len(prefix), min(convs), parent, len(convs),
                         len(children.get(prefix, [])), *below[prefix]))
    trie = conversation_trie.prefix_trie(conversations)
    got = trie.nodes.fillna(-1, ["parent_conv_id"]).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert sorted(tuple(row) for row in got.collect()) == sorted(expected)
    digests = conversation_trie.digest_ends(trie.ends).select("ends_sha256").collect()
    assert Counter(row[0] for row in digests) == +ended
    assert conversation_trie.prefix_trie(conversations.limit(0)).nodes.count() == 0


def test_toxicity_learns_marked_texts_and_scores_odd_ones(spark, nothing):
    pick = random.Random(6)
    # "zork" stands for an insult; every text is made up
    texts = [(i, " ".join(pick.choices(WORDS, k=60)) + (" ZORKer" if i % 3 == 0 else " borker"))
             for i in range(600)]
    rows = [(i, text, "x", None, 1, "k") for i, text in texts]
    odd = [(900, None), (901, ""), (902, "a"), (None, "a zorking text"), (903, "fine " * 200_000),
           (903, "fine " * 5)]
    docs = spark.createDataFrame(rows + [(*row, "x", None, 1, "k") for row in odd], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    found = toxicity.score(docs, model)
    assert found.columns == ["doc_id", "score"] and found.count() == 606
    by_id = {}
    for row in found.collect():
        by_id.setdefault(row.doc_id, []).append(row.score)
    assert all((by_id[i][0] >= 0.5) == (i % 3 == 0) for i in range(400, 600))
    assert by_id[900] == by_id[901] and by_id[None][0] >= 0.5 > max(by_id[903])
    assert toxicity.score(nothing, model).count() == 0
    unknown = toxicity.train(docs, labels.limit(0))
    assert {row.score for row in toxicity.score(docs, unknown).collect()} == {0.5}

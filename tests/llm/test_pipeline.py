"""The corpus pipeline from raw documents to packed sequences. All texts are made up for the test."""

import random
import tempfile

import pytest

import corpus_pipeline
from fleetflow.llm import personal_data, quality_rules

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EXTRA = ", judged_removed string, found_spans string, host string, text_key string, removed string, row string"


def story(seed, n=80):
    """Sentences of ordinary words."""
    pick = random.Random(seed)
    words = ("river stone quiet morning walked found letter garden window evening small winter road "
             "teacher market carried slowly open letters under bridge green kitchen answered").split()
    return "\n".join(" ".join(pick.choice(words) for _ in range(8)).capitalize() + f" {seed}." for _ in range(n // 8))


def junk(seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(["BUY!!!", "###", "| click |", "WIN$$$", "FREE***"]) + str(pick.randrange(99))
                    for _ in range(60))


def write_corpus(spark, rows, labels):
    folder = tempfile.mkdtemp(prefix="corpus-test-")
    spark.createDataFrame([(*row, *["clash"] * 6) for row in rows], DOCUMENT + EXTRA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_all_stages_on_odd_documents(spark):
    good, bad = range(100), range(100, 160)
    rows = [(i, story(i), "en", "a", 1) for i in good] + [(i, junk(i), "en", "a", 1) for i in bad]
    rows += [(500, story(3), "en", "b", 1),  # a copy
             (501, story(501) + "\nwrite to jane.roe@example.org", None, None, None),
             (7, "two words", "en", "a", 1),  # shares its id with a good text
             (None, "", "en", "a", 1), (None, None, None, None, None), (None, story(900), "en", "a", 1)]
    labels = [(i, 1, 0) for i in good] + [(i, 0, None) for i in bad] + [(None, 1, 1), (8, None, None)]
    folder = write_corpus(spark, rows, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == [*DOCUMENT.replace(" bigint", "").replace(" string", "").split(", "),
                                "judged_removed", "found_spans", "host", "text_key", "removed", "row"]
        assert {r.removed for r in docs.collect()} == {"clash"}
        seen[name] = sorted((str(r.doc_id), r.text) for r in docs.collect())
    after_rules = seen["quality rules"]
    assert ("7", story(7)) in after_rules and ("7", "two words") not in after_rules
    assert [text for i, text in after_rules if i == "None"] == [story(900)]
    assert not [i for i, text in seen["quality classifier"] if "!!!" in text]
    assert {str(i) for i in good} <= {i for i, _ in seen["quality classifier"]}
    assert not [i for i, _ in seen["near duplicates"] if i == "500"]
    assert "jane.roe@example.org" not in dict(seen["personal data"])["501"]
    placed = corpus_pipeline.run(spark, folder).collect()
    assert {str(r.doc_id) for r in placed} == {i for i, _ in seen["personal data"]}


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, write_corpus(spark, [], [])).count() == 0


@pytest.mark.parametrize("share, kept", [(0.01, True), (0.05, False)])
def test_a_heading_that_few_texts_of_a_large_host_share_stays(spark, share, kept):
    n, heading = 2500, "What our readers say this week"
    own = ["\n".join(f"Page {i}-{j} has its {j}-{i} own line" for j in range(5)) for i in range(n)]
    rows = [(i, (f"{heading}\n" if i < n * share else "") + text, "en", "a", 1) for i, text in enumerate(own)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, DOCUMENT).repartition(4))
    assert found.count() == n
    assert found.where(found["text"].contains(heading)).count() == (int(n * share) if kept else 0)


def test_masking_takes_time_in_proportion_to_a_text(spark):
    text = "".join(f"ticket number {i}-{i % 97} for user{i}@example.org today\n" for i in range(100_000))
    row = spark.createDataFrame([(1, text, "en", "a", 1)], DOCUMENT)
    found = personal_data.find_personal_data(row).first()
    assert len(text) > 5_000_000 and len(found["base"]) == 100_000

"""Operators on whole tables, against brute force, exact laws and held-out labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import compression_quality, mixing, quality_rules, shards
from rillet.llm.components import connected_components
from rillet.llm.fingerprints import add_sketch, containment, likeness, merge_sketches
from rillet.llm.near_duplicates import near_duplicate_groups
from rillet.llm.repeated_lines import remove_repeated_lines
from rillet.sources.tables import table_path

SCHEMA = "doc_id long, text string, source string, quality string"


def made_up_documents(n=300):
    rng = random.Random(4)
    base = [f"w{rng.randrange(400)}" for _ in range(60)]
    rows = []
    for i in range(n):
        words = list(base) if i % 3 == 0 else [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 80))]
        for _ in range(rng.randrange(8) if i % 3 == 0 else 0):
            words[rng.randrange(60)] = f"x{rng.randrange(9)}"
        rows.append((i, " ".join(words), rng.choice(["a", "b", None]), "clash"))
    return rows + [(n, None, "a", "clash"), (n + 1, "", "b", "clash"), (n + 2, " \n ", None, "clash"), (n + 3, "W1", "b", "clash"), (n + 4, "w1", "b", "clash")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).cache()


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for i, text, *_ in made_up_documents():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents, width=2).collect()}
    assert got == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_components_of_long_chains_keep_size_estimates_short(spark):
    ids = random.Random(1).sample(range(10**6), 400)
    found = connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, min(ids)) for i in ids}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 1000


def test_shards_are_even_and_slots_gapless(documents):
    rows = shards.assign_shards(documents, 6).collect()
    assert len(rows) == documents.count()
    loads = []
    for shard in range(6):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        loads.append(sum(r["size"] for r in own))
    assert max(loads) - min(loads) < 0.05 * sum(loads) / 6


def test_copies_of_a_long_text_are_spread_over_shards(spark):
    rows = [(i, f"{i} " * 200) for i in range(3000)] + [(3000 + i, "long " * 6000) for i in range(40)]
    loads = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 6).groupBy("shard").agg(F.sum("size"), F.count("*"), F.countDistinct("slot"), F.max("slot")).collect()
    assert len(loads) == 6 and all(n == slots == last + 1 for _, _, n, slots, last in loads)
    assert max(r[1] for r in loads) < 1.02 * min(r[1] for r in loads)


def test_mix_meets_targets_and_repeats(documents):
    plan = mixing.plan_mix(documents)
    rows = plan.collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.rows * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target
        assert all(0 <= r.copies <= 2 for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(documents.repartition(7)).collect()))
    assert mixing.mix_documents(documents).count() == sum(r.rows * r.copies for r in rows)


def test_excess_over_a_source_is_shared_again():
    targets = mixing.source_targets([100, 1000, 900], [3, 1, 2], 1.5, 2)
    assert targets[0] == 200 and sum(targets) == pytest.approx(3000) and all(t <= 2 * s for t, s in zip(targets, [100, 1000, 900]))


def test_repeated_passages_are_cut_after_their_first_place(spark):
    rows = [(1, "a\nb\n\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "same\nsame\nsame"), (4, None), (5, "a\nb"), (None, "q")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("a\nb\n\nc\nd", 0), 2: ("x\ny", 4), 3: ("same\nsame\nsame", 0), 4: (None, 0), 5: ("a\nb", 0), None: ("q", 0)}


def test_long_passages_of_one_or_two_lines_are_cut(spark):
    long, half, other, short = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 26), ("c", 25), ("d", 50)))
    rows = [(1, f"{long}\n{half}\n\n{other}\n{short}"), (2, long), (3, f"x\n{half}\n{other}"), (4, half), (5, short), (6, f"new {long}"), (7, f"y\n{long}\n{long}\nz")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**{i: (text, 0) for i, text in rows}, 2: ("", 1), 3: ("x", 2), 7: ("y\nz", 2)}


def test_sketch_likeness_is_near_the_true_one(spark):
    rng = random.Random(3)
    words = [str(rng.random()) for _ in range(6000)]
    texts = (" ".join(words[:4000]), " ".join(words[2000:]))
    pair = spark.createDataFrame([texts, (None, ""), ("one", "one")], "a string, b string")
    got = [r[0] for r in add_sketch(add_sketch(pair, "a", "sa"), "b", "sb").select(likeness("sa", "sb")).collect()]
    assert got[0] == pytest.approx(1 / 3, abs=0.06) and got[1:] == [1.0, 1.0]


@pytest.fixture(scope="module")
def stored(spark, sf001):
    base = sf001.replace("sf0.01", "sf0.1")
    return base, spark.read.parquet(table_path(base, "labels")).where("quality is not null")


def test_compression_tells_held_out_labels(spark, stored):
    rows = compression_quality.document_quality(spark, stored[0]).where("held_out").join(stored[1], "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_rules_tell_labels_they_were_not_trained_on(spark, stored):
    base, labels = stored
    documents = spark.read.parquet(table_path(base, "documents"))
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    model = quality_rules.train(documents, labels.where(~unseen))
    judged = quality_rules.apply_rules(documents, model).join(labels.where(unseen), "doc_id")
    assert judged.agg(F.avg(((F.col("quality_score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_rules_learn_from_1500_labelled_documents_of_a_class(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{'gb'[i % 2]}{rng.randrange(50)}" for _ in range(12)), 1 - i % 2) for i in range(3000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality long").cache()
    documents, labels = made.select("doc_id", "text"), made.select("doc_id", "quality")
    usual, all_of_them = quality_rules.train(documents, labels), quality_rules.train(documents, labels, per_class=3000)
    assert usual.weights.tolist() == pytest.approx(all_of_them.weights.tolist(), abs=1e-6)


def test_columns_with_the_operators_own_names_stay(spark, documents):
    names = ["_covered", "_copies", "_Rules", "_words", "_shingles", "_lines", "_doc_id", "_hash", "_copy", "_source", "_x_rules", "score"]
    clashing = documents.select("doc_id", "text", "source", *[F.lit(name).alias(name) for name in names])
    model = quality_rules.train(documents, spark.createDataFrame([], "doc_id long, quality long"))
    no_labels = compression_quality.train(documents, spark.createDataFrame([], "doc_id long, quality long"))
    for changed in (remove_repeated_lines(clashing), mixing.mix_documents(clashing), quality_rules.apply_rules(clashing, model),
                    add_sketch(clashing), compression_quality.score(clashing, no_labels, "mark")):
        rows = changed.select(*names).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(names)]


def test_merged_sketches_equal_that_of_all_parts(spark):
    parts = spark.createDataFrame([(" ".join(f"a{i}" for i in range(900)), " ".join(f"b{i}" for i in range(40)))], "a string, b string")
    sketched = add_sketch(add_sketch(parts, "a", "sa"), "b", "sb").withColumn("both", merge_sketches("sa", "sb"))
    row = sketched.select("sa", "sb", "both", containment("sb", "both").alias("inside"), containment("sa", "sb").alias("apart")).first()
    low = -(2**63) + 2**61
    assert {h for h in row.sa + row.sb if h < low} == {h for h in row.both if h < low} and row.both == sorted(set(row.both))
    assert row.apart == 0 and (row.inside == 1 or min(row.sb) >= low)


def test_empty_tables(spark, documents):
    none, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality long")
    assert near_duplicate_groups(none).count() == shards.assign_shards(none).count() == mixing.plan_mix(none).count() == 0
    assert remove_repeated_lines(none).count() == 0
    assert compression_quality.score(documents, compression_quality.train(documents, labels)).where("score = 0.5").count() == documents.count()
    assert quality_rules.apply_rules(documents, quality_rules.train(documents, labels)).count() == documents.count()

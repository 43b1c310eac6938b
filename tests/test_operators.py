"""Test general-purpose operators: connected components, ranking, row numbering, joins, scaling and lemmatization."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from shelfwise.functions.words import normalize
from shelfwise.operators.components import connected_components
from shelfwise.operators.joins import lookup
from shelfwise.operators.lemmas import lemmatize
from shelfwise.operators.ranking import add_row_numbers, top_k
from shelfwise.operators.scaling import scale
from shelfwise.session import checkpoint, run_in_parallel, scratch_scope, shared_folder
from shelfwise.sources.files import matching_names
from tests.support.exports import collect_tuples


def test_connected_components_of_graph_too_large_for_one_task(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (0, 1000 + n, 999) for n in range(150)
    ]
    edges += [(0, 5000, 5000), (1, 7, 1000), (1, 1000, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "layer int, id long, other_id long")
    )
    expected = (
        {(0, n, 0) for n in chain}
        | {(0, n, 999) for n in range(999, 1150)}
        | {(1, 7, 7), (1, 1000, 7)}
    )
    assert collect_tuples(components_df) == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("edges", "n_edges", "expected"),
    [
        (
            [(3, 2), (2, 1), (4, 3), (8, 9), (5, None)],
            None,
            [(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)],
        ),
        ([(5, 5)], 1, []),
        ([], None, []),
    ],
)
def test_small_graph_is_not_grouped_into_single_task(
    spark, monkeypatch, edges, n_edges, expected
):
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *_: pytest.fail("One task got the whole graph."),
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, other_id long"), n_edges
    )
    assert collect_tuples(components_df) == expected


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_row_numbers(
        spark.range(500).selectExpr("-id AS key"), ["key"], "number", after=10
    )
    assert sorted(collect_tuples(numbered_df)) == [
        (i - 499, i + 11) for i in range(500)
    ]


def test_top_k_with_large_k_on_hot_key(spark):
    df = spark.range(9000).selectExpr("id", "id % 3 = 0 AS hot")
    ranked_df = top_k(df, ["hot"], ["id"], 1500).filter("hot")
    assert sorted(collect_tuples(ranked_df, "rank", "id")) == [
        (rank + 1, 3 * rank) for rank in range(1500)
    ]


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    totals_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("count"), F.max("id"))
    )
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_scale_handles_constant_and_missing_values(spark):
    rows = [(1, 2.0, None), (2, 2.0, None), (3, float("nan"), None)]
    scaled_df = scale(
        spark.createDataFrame(rows, "id int, a double, b double"),
        "id",
        {"a": "a", "b": "b"},
    )
    assert collect_tuples(scaled_df) == [
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
        (3, None, None, None, None),
    ]


def test_normalize_matches_unicode_lowercasing(spark):
    text = "".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    expected = re.sub(r"\s", " ", re.sub(r"[^a-z\s]", "", text.lower(), flags=re.ASCII))
    assert collect_tuples(
        spark.createDataFrame([(text,)], "text string").select(normalize("text"))
    ) == [(expected,)]


def test_lemmatize_strips_suffixes_for_in_vocabulary_lemmas_and_regular_plurals(spark):
    vocabulary = (
        "story wolf stop love box the use us try die cry wife elf singe ear".split()
    )
    vocabulary += "hop hope bath bath bathe agree she".split()
    cases = """
        stories:story wolves:wolf stopped:stop loving:love boxes:box children:child went:go used:use using:use
        tried:try died:die cries:cry flies:fly wives:wife elves:elf singing:sing hoping:hope hopping:hop
        bathing:bath agreed:agree dragons:dragon castles:castle galaxies:galaxy witches:witch unknowns:unknown
        series thing glass earring shed seed always status analysis
    """.split()
    forms, lemmas = ([case.split(":")[i] for case in cases] for i in (0, -1))
    tokens_df = spark.createDataFrame(
        [(1, vocabulary), (2, forms), (3, [])], "id int, tokens array<string>"
    )
    assert collect_tuples(lemmatize(tokens_df)) == [
        (1, vocabulary, 0),
        (2, lemmas, 25),
        (3, [], 0),
    ]


def test_lemmatize_with_custom_lookup_table(spark):
    tokens_df = spark.createDataFrame(
        [(1, ["livres", "went"])], "id int, tokens array<string>"
    )
    lemmas_df = spark.createDataFrame(
        [("livres", "livre")], "word string, lemma string"
    )
    assert collect_tuples(lemmatize(tokens_df, lemmas_df)) == [
        (1, ["livre", "went"], 1)
    ]


def test_checkpoint_writes_to_configured_directory(spark):
    file, *_ = checkpoint(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    files = checkpoint(spark.range(3).coalesce(1)).inputFiles()
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(
            spark, lambda: checkpoint(spark.range(3).coalesce(1))
        )
        files += scoped_df.inputFiles()
    assert [bool(matching_names(spark, file)) for file in files] == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))

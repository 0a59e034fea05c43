"""Rating sets and book ratings from raw text lines (all lines here are made up for the tests)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kinoflow.plans import movies, rating_sets

LINES = [
    ("ratings", "1::7::4.5::100"), ("ratings", "1::7::4.5::100"), ("ratings", "1::7::3::105::"),
    ("ratings", "2::8::5::100"), ("ratings", "2::8:: 5::100"), ("ratings", "2::8::5"), ("ratings", None),
    ("ratings", "2::8::5::100\n"),
    ("movies", "7::Old name::Drama"), ("movies", "7::Zebra::Drama|Drama||War"), ("movies", "x::Y::Z"),
    ("users", "1::F::30::4::00123"), ("users", "1::F::thirty::4::1")]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line string")


def test_rating_set_joins_details_and_keeps_distinct_lines(lines):
    rows = sorted(map(tuple, rating_sets.load_rating_set(lines).collect()), key=str)
    assert rows == [
        (1, 7, 3.0, 105, "Zebra", "Drama|Drama||War", "F", 30, 4, "00123"),
        (1, 7, 4.5, 100, "Zebra", "Drama|Drama||War", "F", 30, 4, "00123"),
        (2, 8, 5.0, 100, None, None, None, None, None, None)]


def test_strict_mode_fails_and_quarantine_names_the_reason(spark, lines, scratch):
    with pytest.raises(ValueError):
        rating_sets.load_rating_set(lines, strict=True)
    rating_sets.write_rating_set(lines, f"{scratch}/set")
    bad = spark.read.parquet(f"{scratch}/set/invalid_lines").groupBy("file", "reason").count().collect()
    assert {tuple(r) for r in bad} == {
        ("ratings", "unreadable rating", 1), ("ratings", "not 4 pieces", 2), ("ratings", "unreadable ts", 1),
        ("movies", "unreadable movie_id", 1), ("users", "unreadable age", 1)}
    assert spark.read.parquet(f"{scratch}/set/ratings").count() == 3
    assert rating_sets.load_rating_set(lines.filter("line = '2::8::5::100'"), strict=True).count() == 1


def test_separator_is_a_parameter(lines):
    piped = lines.withColumn("line", F.replace("line", F.lit("::"), F.lit("*")))
    assert rating_sets.load_rating_set(piped, sep="*").count() == 3


def test_genre_report_counts_a_repeated_genre_once(lines):
    rows = {tuple(r) for r in rating_sets.genre_audience(rating_sets.load_rating_set(lines)).collect()}
    assert rows == {("Drama", "F", 1, 2, 30.0, 3.75), ("War", "F", 1, 2, 30.0, 3.75)}


def test_factorisation_machine_beats_the_mean(spark, sf001):
    predicted = rating_sets.rating_fm_regression(spark, sf001).checkpoint()
    train = predicted.filter("part = 'train'").agg(F.min("rating"), F.max("rating")).first()
    assert predicted.filter(~F.col("prediction").between(*train) | F.col("prediction").isNull()).isEmpty()
    errors = {r["part"]: r for r in rating_sets.fm_errors(predicted).collect()}
    assert errors["train"]["model_rmse"] < errors["train"]["mean_rmse"]
    assert errors["test"]["model_rmse"] > 0


def test_every_indicator_has_a_slot_of_its_own(spark):
    rows = spark.createDataFrame([(1, ["a", "b"], 0.3), (2, ["b", "c"], 0.5), (3, ["c", "a"], 0.0)], "id long, marks array<string>, age double")
    found, slots = rating_sets.indicator_vectors(rows, ["id"])
    vectors = {r.id: r.features.toArray() for r in found.collect()}
    assert slots == 3 and [vectors[i][3] for i in (1, 2, 3)] == [0.3, 0.5, 0.0]
    assert [[vectors[a][:3] @ vectors[b][:3] for b in (1, 2, 3)] for a in (1, 2, 3)] == [[2, 1, 1], [1, 2, 1], [1, 1, 2]]


def test_linear_weights_reproduce_the_mean(spark, sf001):
    train, test = movies._train_test(spark, sf001)
    report, _ = movies.fit_rating_means(train, test)
    _, fitted = movies.fit_rating_means(train, train)
    means = fitted.agg(F.avg("rating"), F.avg("prediction")).first()
    assert means[0] == pytest.approx(means[1]) and len(report["weights"]) == 3 and report["test_rmse"] > 0

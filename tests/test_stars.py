"""Star schemas from a description: all problems at once, and nothing written if there is one."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakestrata.plans.stars import Dimension, Fact, Lookup, Source, Star, build_star, problems
from lakestrata.sources.catalog import Layers, create_layers

PLACES = Dimension("place", Source("site", [Lookup("land", {"land": "code"}, ["land_name"])]), ["id"], ["label", "land_name"])
READINGS = Fact("readings", Source("reading"), {"place": ["site"]}, ["value"], {"negative": "value < 0", "no_value": "value IS NULL"})


@pytest.fixture()
def tables(spark):
    return {
        "site": spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (2, "c", "?"), (None, "d", "x")], "id int, label string, land string"),
        "land": spark.createDataFrame([("x", "Xland"), ("x", "Aland")], "code string, land_name string"),
        "reading": spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 1.0), (9, 2.0), (None, 3.0), (1, -1.0), (2, None)], "site int, value double"),
    }


def test_star_from_a_description(spark, tmp_root, tables):
    layers = Layers(root=f"{tmp_root}/w", gold="gold_described")
    create_layers(spark, layers)
    star = build_star(Star([PLACES], READINGS), tables, layers)
    joined = star["readings"].join(star["place"], "place_key").groupBy("label", "land_name").agg(F.count("*"), F.sum("value"))
    assert {tuple(r) for r in joined.collect()} == {("b", "Xland", 2, 10.0), ("c", None, 1, 1.0), ("n/a", "n/a", 2, 5.0)}
    refused = spark.table("gold_described.readings_quarantine").collect()
    assert {(r.site, tuple(r.reasons)) for r in refused} == {(1, ("negative",)), (2, ("no_value",))}


def test_a_bad_description_writes_nothing(spark, tmp_root, tables):
    layers = Layers(root=f"{tmp_root}/w", gold="gold_refused")
    create_layers(spark, layers)
    bad = replace(READINGS, dimensions={"place": ["site", "value"], "day": ["site"]}, columns=["valu"], checks={"c": "value <", "d": "value + 1"})
    places = replace(PLACES, columns=["label", "colour"])
    lost = Dimension("readings", Source("nowhere"), [], [])
    found = "\n".join(problems(Star([places, lost], bad), tables))
    for part in ("'readings' is used more than once", "column colour", "no tables ['nowhere']", "it has no key", "column valu ", "check c", "check d is no condition", "no dimension 'day'", "does not fit the key"):
        assert part in found
    with pytest.raises(ValueError, match="colour"):
        build_star(Star([places], READINGS), tables, layers)
    assert not spark.catalog.listTables("gold_refused")

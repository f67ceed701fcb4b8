"""Trends, phrases, merged vocabulary sizes, SQL tokenizers, properties and correlations on small rows."""

import datetime
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from loomstat.plans.properties import field_types
from loomstat.plans.survey import correlations


def test_field_types_of_changing_and_broken_texts(spark):
    # Made-up properties, some broken on purpose.
    texts = ['{"k": 1, "K": "1"}', '{"k": 1.5, "o": {}, "l": [], "t": true}', '{"k": null}', "{}", None, "", '{"k": 1', '{"k": 1} x', '{"k": 1, "k": 2}', "1, 2", '1, "y": 2', "[1]", "null", '"k"', "{'k': 1}"]
    got = {(row.field, row.json_type): row.events for row in field_types(spark.createDataFrame([(text, 1) for text in texts], "props string, text int"), "props").collect()}
    assert got == {
        ("k", "number"): 2, ("K", "string"): 1, ("o", "object"): 1, ("l", "array"): 1, ("t", "boolean"): 1, ("k", "null"): 1,
        (None, "missing"): 1, (None, "broken"): 7, (None, "other"): 3,
    }


def test_correlations_leave_out_missing_answers_pair_by_pair(spark):
    draw = random.Random(6)
    value = lambda: draw.choice([None, float("nan"), -9.0, *map(float, range(8))])
    rows = [(i, value(), value(), 5.0, 1e9 + i % 7, None if i else 3.0) for i in range(300)]
    names = ["b", "a", "same", "large", "once"]
    got = correlations(spark.createDataFrame(rows, "id long, b double, a double, same double, large double, once double").repartition(4), names).collect()
    table = pd.DataFrame([row[1:] for row in rows], columns=names).astype(float).replace(-9.0, math.nan)
    assert len(got) == 10 and all(row.column_a < row.column_b for row in got)
    for row in got:
        both = table[[row.column_a, row.column_b]].dropna()
        want = None if {"same", "once"} & {row.column_a, row.column_b} else both[row.column_a].corr(both[row.column_b])
        assert row.n == len(both) and row.r == (want if want is None else pytest.approx(want))
    assert correlations(spark.createDataFrame([], "a double, b double"), ["a", "b"]).select(F.sum("n")).first()[0] in (None, 0)

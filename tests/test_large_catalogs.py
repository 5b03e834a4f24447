"""Catalogues too large to broadcast match the same templates as small ones."""

from __future__ import annotations

import random

import pytest

from logsift.functions.text import WILDCARD
from logsift.operators.matching import match_lines
from logsift.plans import catalog as cat
from logsift.plans.lines import distinct_masked_lines

CATALOG = "template_id long, log_type string, template string, st double"


def assert_same_matches(lines, catalog):
    want, got = match_lines(lines, catalog), match_lines(lines, catalog, max_templates=0)
    assert got.schema.names == want.schema.names
    rows = [sorted(map(repr, df.collect())) for df in (got, want)]
    assert rows[0] == rows[1] and rows[0]
    return want


def test_random_lines_and_templates(spark):
    rng = random.Random(3)

    def text():
        return " ".join(rng.choices(["a", "b", "c", "d", WILDCARD], [4, 2, 1, 1, 3], k=rng.randint(1, 5)))

    thresholds = [None, None, 0.0, -1.0, 0.3, 1 / 3, 0.6, 2 / 3, 1.0, 1.5, float("nan")]
    templates = [(i, rng.choice("xy"), text(), rng.choice(thresholds)) for i in range(60)] + [(60, "x", " ", None)]
    rows = [(rng.choice(["x", "y", "z", None]), line := text(), len(line.split()), i) for i in range(600)] + [("x", "", 0, 600)]
    lines = spark.createDataFrame(rows + rows[:9], "log_type string, line string, n_tokens int, weight long")
    strict = [t for t in templates if t[3] is None or t[3] > 0]
    for chosen in (templates, strict):
        found = assert_same_matches(lines, spark.createDataFrame(chosen, CATALOG))
        assert 0 < found.where("template_id is null").count() < found.count()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables(spark, data_dir, name):
    folder = data_dir(name)
    assert_same_matches(distinct_masked_lines(spark, folder), cat.catalog(spark, folder))

"""Physical plans of batch jobs: built-in expressions only, pushed-down filters, pruned scans."""

import contextlib
import io

import pytest

from rivulet.plans import delivery, meals, readings, sensors, text, users

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_word_count_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(text.word_count(spark, sf_small)).split("\n\n")[0]
    assert plan.count("HashAggregate") == 2

"""Physical-plan properties the jobs rely on at scale, read from explain()."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from feedrank.operators import features, similarity
from feedrank.plans import recommend, reports, state

from .conftest import data_dir


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_popular_list_is_a_bounded_top_n(spark):
    plan = formatted_plan(recommend.recommend_popular(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan and "Subquery" in plan


def test_feedback_scans_read_only_used_columns(spark):
    plan = formatted_plan(reports.daily_feedback_activity(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("received_at" not in s for s in schemas)
    plan = formatted_plan(state.click_totals(spark, data_dir("sf0.01")))
    assert all("ts:" not in s and "received_at" not in s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan))


def test_reaction_fold_is_a_hash_aggregate(spark):
    plan = formatted_plan(state.merge_interactions(spark, data_dir("sf0.01")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2


@pytest.mark.parametrize("job", [state.dedupe_feedback, reports.daily_feedback_activity, state.validate_feedback],
                         ids=lambda j: j.__name__)
def test_dedupe_is_a_hash_aggregate(spark, job):
    assert "SortAggregate" not in formatted_plan(job(spark, data_dir("sf0.01")))


def test_short_vectors_are_copied_to_few_blocks(spark):
    """Blocks follow the entries that vectors have, not the size of full vectors."""
    vectors = spark.range(100_000).select("id", F.array(F.lit(1)).alias("indices"), F.array(F.lit(1.0)).alias("weights"))
    sides = [vectors.withColumnRenamed("id", name) for name in ("qid", "iid")]
    assert similarity.tile_rows(*sides, features.NUM_FEATURES).count() <= 2 * 5 ** 2


def test_packed_rows_stay_small(spark):
    """A block of long vectors is several rows, which Spark can spill and send one by one."""
    full = F.sequence(F.lit(0), F.lit(999))
    vectors = spark.range(2000).select("id", full.alias("indices"), full.cast("array<double>").alias("weights"))
    sides = [vectors.withColumnRenamed("id", name) for name in ("qid", "iid")]
    rows = similarity.tile_rows(*sides, features.NUM_FEATURES, block_rows=2000)
    assert rows.agg(F.max(F.length("weights") + F.length("indices"))).first()[0] < 1.5 * similarity.ROW_BYTES


def test_length_of_a_vector_is_computed_once(spark):
    """Not again for each of its weights."""
    vectors = spark.range(1).select(F.col("id").alias("news_id"), F.array(F.lit(3.0), F.lit(4.0) + F.col("id")).alias("weights"))
    unit = features.normalized(vectors)
    plan = unit._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"lambdafunction\(\(lambda x_\d+#\d+ / SQRT", plan, re.I)
    assert [list(r.weights) for r in unit.collect()] == [[0.6, 0.8]]

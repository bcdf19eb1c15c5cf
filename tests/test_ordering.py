import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordering import dense_index, with_position


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 10_000)), min_size=1, max_size=300),
    parts=st.integers(1, 9),
)
def test_positions_equal_a_single_task_row_number(spark, values, parts):
    df = spark.createDataFrame(values, "a int, b int").repartition(parts)
    order = [F.desc_nulls_last("a"), F.asc("b")]
    got = sorted((r.position, r.a, r.b) for r in with_position(df, order).collect())
    expected = df.select(F.row_number().over(Window.orderBy(*order)).alias("p"), "a", "b").collect()
    assert [p for p, _, _ in got] == list(range(1, len(values) + 1))
    # rows equal in every ordering column may swap places, so compare the
    # ordering key at each position
    assert [(a, b) for _, a, b in got] == [(r.a, r.b) for r in sorted(expected, key=lambda r: r.p)]


def test_columns_outside_the_order_keep_every_row(spark):
    df = spark.range(600_000).select((F.col("id") % 1000).alias("key"), F.col("id").alias("payload"))
    got = with_position(df, [F.col("key")]).agg(
        F.count("*"), F.count_distinct("payload"), F.min("position"), F.max("position"), F.count_distinct("position")
    )
    assert tuple(got.first()) == (600_000, 600_000, 1, 600_000, 600_000)


def test_dense_index_starts_at_zero(spark):
    df = spark.range(0, 50, 1, 7).select((F.col("id") * 3).alias("v"))
    assert sorted(r["index"] for r in dense_index(df, [F.col("v")]).collect()) == list(range(50))


def test_command_line_runner_writes_the_result(spark, small_dir):
    from tessera.plans.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "monthly")
    main(["cards.monthly_totals", small_dir, out])
    assert spark.read.parquet(out).count() > 0

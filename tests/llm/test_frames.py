"""Test that texts are processed once, without a shuffle, in Arrow batches of bounded size."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, repeat

from cartscore.llm.frames import map_batches, sanitise_text, with_kernel_columns


def test_batch_size_is_bounded_for_long_documents(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts_df = spark.range(40, numPartitions=1).select(repeat(lit("x"), 1 << 20))
    assert (
        max(map_batches(texts_df, get_batch_sizes, "size bigint").collect()).size
        < 10 << 20
    )


def test_kernel_runs_once_and_receives_valid_utf8(spark):
    texts_df = spark.range(1).selectExpr("string(X'61FF') AS text")
    lengths_df = with_kernel_columns(
        texts_df, sanitise_text("text"), lambda t: [pc.utf8_length(t)], "n int"
    )
    filtered_df = lengths_df.filter("n > 1").select("n")
    assert filtered_df.collect() == [(2,)]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

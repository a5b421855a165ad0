"""The sorted-group scan hands each key's rows to the function exactly once, whole."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import types as T

from voltline.operators.grouped import apply_sorted_groups


def test_groups_arrive_whole_and_once(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    try:
        df = spark.range(20000).selectExpr("id % 97 as k", "id as v")
        schema = T.StructType([T.StructField(n, T.LongType()) for n in ("k", "rows", "keys", "total")])

        def summarize(p: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"k": [int(p.k.iloc[0])], "rows": [len(p)], "keys": [p.k.nunique()], "total": [int(p.v.sum())]})

        got = apply_sorted_groups(df, ["k"], summarize, schema).toPandas().sort_values("k").reset_index(drop=True)
        want = df.groupBy("k").applyInPandas(summarize, schema).toPandas().sort_values("k").reset_index(drop=True)
        assert (got["keys"] == 1).all()
        pd.testing.assert_frame_equal(got, want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

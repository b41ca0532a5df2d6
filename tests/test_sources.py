"""CSV reading: encoding detection, typed parsing and missing-value tokens."""

import pytest

from duet.functions.expressions import coerce_numeric
from duet.plans import audits, funnel


def test_numeric_parsing(spark):
    df = spark.createDataFrame([(" 7 ",), ("1e2",), ("1,000",), ("1d",), ("NaN",), ("",), (None,)], "t string")
    assert [r.v for r in df.select(coerce_numeric("t").alias("v")).collect()] == [7.0, 100.0, None, None, None,
                                                                                 None, None]
    ints = df.select(coerce_numeric("t", "int").alias("v")).collect()
    assert [r.v for r in ints] == [7, None, None, None, None, None, None]


def test_missing_column_is_reported(spark, sf0001, tmp_path):
    """A stored table without a declared column stops the jobs; the audit counts what is there."""
    spark.read.parquet(f"{sf0001}/scorecards.parquet").drop("dec_o").write.parquet(f"{tmp_path}/scorecards.parquet")
    with pytest.raises(ValueError, match="dec_o"):
        funnel.match_kpis(spark, str(tmp_path))
    assert {r.n_columns for r in audits.table_audit(spark, str(tmp_path)).collect()} == {89}
